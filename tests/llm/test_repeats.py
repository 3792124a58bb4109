"""Test byte- and word-level deduplication against a brute-force sliding-window reference."""

import random
from collections import Counter
from collections.abc import Mapping, Sequence
from hashlib import sha256
from itertools import groupby, islice
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from healthfeeds.llm import queries, queries_sql
from healthfeeds.llm.arrays import mix64
from healthfeeds.llm.recompression import ParseLevel
from healthfeeds.llm.repeated_bytes import remove_repeated_bytes
from healthfeeds.llm.repeated_words import remove_repeated_words
from healthfeeds.llm.suffix_array import longest_previous_factors, sort_suffixes
from healthfeeds.llm.texts import WordSpans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents,
    numbered_texts,
    generate_text,
    texts_by_id,
)
from tests.support import assert_matches_sql, read_landed_rows


def brute_force_remove_repeats(
    texts: Mapping[int, Sequence], length: int, keep_first: bool
) -> dict[int, tuple]:
    """Return the removed spans and remaining elements for each text."""
    windows = [
        (doc_id, offset, text[offset : offset + length])
        for doc_id, text in texts.items()
        for offset in range(len(text) - length + 1)
    ]
    window_counts = Counter(window for _, _, window in windows)
    seen = set()
    removal_masks = {
        doc_id: np.zeros(len(text), bool) for doc_id, text in texts.items()
    }
    for doc_id, offset, window in windows:
        if window in seen or (not keep_first and window_counts[window] > 1):
            removal_masks[doc_id][offset : offset + length] = True
        seen.add(window)

    def apply_mask(text: Sequence, mask: np.ndarray) -> tuple:
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), mask.item)
            if is_removed
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        return spans, [
            element
            for element, is_removed in zip(text, mask, strict=True)
            if not is_removed
        ]

    return {
        doc_id: apply_mask(text, removal_masks[doc_id])
        for doc_id, text in texts.items()
    }


@pytest.fixture(scope="module")
def tangled() -> list[str | None]:
    """Build texts covering duplicates, shared passages, periodicity, a tiny alphabet and long input."""
    rng = random.Random(1)
    passage = generate_text(0, 30)
    return [
        *(
            f"{generate_text(n, 6)} {passage[: 20 + 5 * n]} {generate_text(100 + n, 6)}"
            for n in range(1, 40)
        ),
        *[generate_text(77, 60)] * 4,
        *(" ".join(rng.choices("ab", (5, 1), k=rng.randint(0, 90))) for _ in range(30)),
        *EDGE_CASE_TEXTS,
        "z" * 51,
        "y" * 50,
        "la " * 700,
        "one two three " * 5,
        passage[:25],
        passage[25:50],
        passage.replace(" ", "\n\t"),
        f"{generate_text(99, 40_000)} {passage}",
    ]


@pytest.mark.parametrize(
    ("keep_first", "bucket_suffixes"), [(True, 30), (False, 100_000)]
)
def test_remove_repeated_bytes_matches_brute_force(
    spark, tangled, keep_first, bucket_suffixes
):
    results = remove_repeated_bytes(
        make_documents(spark, tangled), 50, keep_first, bucket_suffixes
    )
    actual = {
        doc_id: (row["removed"], list(row["kept"]))
        for doc_id, row in by_id(results).items()
    }
    assert actual == brute_force_remove_repeats(numbered_texts(tangled), 50, keep_first)


def test_flagging_shorter_repeats_does_not_affect_removed_spans(spark, tangled):
    results = by_id(
        remove_repeated_bytes(make_documents(spark, tangled), 50, False, flag_length=30)
    )
    for column, *args in (
        ("removed", 50, False),
        ("later", 50, True),
        ("flagged", 30, True),
    ):
        expected = brute_force_remove_repeats(numbered_texts(tangled), *args)
        assert [row[column] for row in results.values()] == [
            spans for spans, _ in expected.values()
        ]


def test_suffix_array_dedup_removes_all_occurrences(spark, small_dir):
    texts = texts_by_id(read_landed_rows(small_dir, "documents"))
    later_repeats, shorter_repeats = (
        brute_force_remove_repeats(texts, size, keep_first=True) for size in (400, 250)
    )
    expected = {
        doc_id: {
            "doc_id": doc_id,
            "n_bytes": len(texts[doc_id]),
            "n_removed": len(texts[doc_id]) - len(kept),
            "n_spans": len(spans),
            "kept_sha256": sha256(bytes(kept)).hexdigest(),
            "n_removed_later": len(texts[doc_id]) - len(later_repeats[doc_id][1]),
            "n_repeated": len(texts[doc_id]) - len(shorter_repeats[doc_id][1]),
        }
        for doc_id, (spans, kept) in brute_force_remove_repeats(
            texts, 400, keep_first=False
        ).items()
    }
    assert by_id(queries.suffix_array_dedup(spark, small_dir)) == expected
    assert any(row["n_removed"] for row in expected.values())


def test_remove_repeated_words_matches_brute_force(spark, tangled):
    results = remove_repeated_words(
        make_documents(spark, tangled), 12, block_bytes=2000
    )
    actual = {
        doc_id: (row["removed"], row["kept"].encode().split())
        for doc_id, row in by_id(results).items()
    }
    words = {
        doc_id: tuple(text.split()) for doc_id, text in numbered_texts(tangled).items()
    }
    assert actual == brute_force_remove_repeats(words, 12, keep_first=True)


def test_remove_repeated_words_handles_hash_collisions(spark):
    # The second word is crafted to have the same hash as the first.
    colliding_words = ["responsibilities", "uyctjwwz\\g-F1+]<"]
    assert (
        len(set(WordSpans.of(pa.array(colliding_words, pa.binary())).hashes().values))
        == 1
    )
    prefix = " ".join(f"w{n}" for n in range(19))
    texts = [f"{prefix} {colliding_words[n]}" for n in (0, 1, 1, 0)]
    texts += [
        f"{generate_text(1, 3000)} {colliding_words[n]} {generate_text(2, 25)}"
        for n in (0, 1, 1)
    ]
    results = by_id(remove_repeated_words(make_documents(spark, texts), 20))
    expected = brute_force_remove_repeats(
        {n: tuple(text.split()) for n, text in enumerate(texts)}, 20, True
    )
    assert {
        n: (row["removed"], row["kept"].split()) for n, row in results.items()
    } == expected
    assert results[1]["removed"] == [] and results[5]["kept"] == colliding_words[1]


def test_substring_dedup_matches_sql(spark, small_dir):
    deduplicated = queries.substring_dedup(spark, small_dir)
    assert_matches_sql(deduplicated, queries_sql.SUBSTRING_DEDUP, small_dir)


@settings(deadline=None, database=None)
@given(st.text("ab", min_size=8, max_size=60), st.integers(1, 8))
def test_longest_previous_factors_match_brute_force(text, depth):
    data = np.frombuffer(text.encode(), np.uint8)
    starts = np.arange(len(text) - depth + 1)
    positions, lcp = sort_suffixes(data, starts, depth)
    factors, sources = longest_previous_factors(positions, lcp)
    for offset, factor, source in zip(positions, factors, sources, strict=True):
        match_lengths = [
            len(commonprefix([text[prev:], text[offset : offset + depth]]))
            for prev in range(offset)
        ]
        assert factor == max(match_lengths, default=0)
        assert not factor or match_lengths[positions[source]] == factor


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 4), min_size=12, max_size=40), st.integers(1, 12))
def test_equal_windows_share_interiors_and_a_unique_signature(segment, window_size):
    words = [*segment, 1, *segment[1:], *segment[:-1], 2]
    starts = np.arange(len(words) - window_size + 1)
    windows = [tuple(words[start : start + window_size]) for start in starts]
    base_level = ParseLevel.of(mix64(np.array(words, np.uint64)), starts, window_size)
    for level in islice(base_level.steps(), 8):
        interiors = (
            tuple(level.names[a:b])
            for a, b in zip(level.begins, level.ends, strict=True)
        )
        assert len(set(zip(windows, interiors, strict=True))) == len(set(windows))
    signatures = base_level.signatures().tolist()
    distinct_pairs = set(zip(windows, signatures, strict=True))
    assert len(distinct_pairs) == len(set(windows)) == len(set(signatures))
