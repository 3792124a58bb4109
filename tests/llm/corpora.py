"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from healthfeeds.scratch import local_table
from tests.support import collect_records

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "count",
    "name",
    "key",
    "size",
    "start",
    "score",
    "row",
    "copies",
    "kept",
    "rank",
)
DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, "
    + ", ".join(
        [*(f"{name} string" for name in CONFLICTING_COLUMNS), "`a.b` map<string, int>"]
    )
)

SYLLABLES = {
    "aa": "ka ko ma mi na no ta to ra ri sa su".split(),
    "bb": "sch ung ber ein ach pf tz ü ver lich".split(),
    "cc": "ра но ми ск ов ет ль ка".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 34 !!",
    "a\u00a0b\u2028c \x00 😀 é",
    "é" * 90,
]


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(
        word + rng.choice([""] * 9 + [",", "."]) for word in words
    ).capitalize()


def make_documents(spark: SparkSession, rows: Iterable[dict | str | None]) -> DataFrame:
    """Build documents with IDs from 0, plus conflicting columns and noise rows.

    The noise rows must not affect results: a null ID, a duplicate of row 0, and ID 0 with null text.
    """
    documents = [
        dict.fromkeys(CONFLICTING_COLUMNS, "mine")
        | (row if isinstance(row, dict) else {"text": row})
        | {"doc_id": doc_id, "a.b": [("c", 1)]}
        for doc_id, row in enumerate(rows)
    ]
    overrides = ({"doc_id": None}, {}, {"text": None})
    noise_rows = [first | override for first in documents[:1] for override in overrides]
    return local_table(spark, [*reversed(documents), *noise_rows], DOCUMENTS_SCHEMA)


def by_id(df: DataFrame) -> dict[int, dict]:
    """Collect rows into a dict keyed by ``doc_id``, asserting one row per document."""
    records = collect_records(df)
    assert len({row["doc_id"] for row in records}) == len(records)
    return {
        row["doc_id"]: row for row in sorted(records, key=lambda row: row["doc_id"])
    }


def texts_by_id(rows: Iterable[dict]) -> dict[int, bytes]:
    """Return UTF-8 encoded texts, keyed and sorted by ``doc_id``."""
    return dict(sorted((row["doc_id"], (row["text"] or "").encode()) for row in rows))


def numbered_texts(texts: Iterable[str | None]) -> dict[int, bytes]:
    """Return UTF-8 encoded texts, keyed by the IDs that `make_documents` assigns."""
    return {doc_id: (text or "").encode() for doc_id, text in enumerate(texts)}
