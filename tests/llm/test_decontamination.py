"""Test benchmark leak detection, checking each search stage against brute force."""

import math
import pickle
import re
from collections import Counter

import numpy as np
import pytest

from healthfeeds.llm import decontamination, queries
from healthfeeds.llm.decontamination import (
    HammingMultiIndex,
    MatchConfig,
    WindowFingerprints,
    find_benchmark_leaks,
    wordless_items,
)
from healthfeeds.llm.slabs import map_slabs
from healthfeeds.scratch import local_table
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.support import read_landed_rows, collect_records, values


@pytest.mark.parametrize("size", [1, 2, 37, 255, 256, 300])
def test_window_fingerprints_match_bitwise_majority(size):
    hashes = np.random.default_rng(0).integers(0, 2**64, 900, np.uint64)
    hashes[300:700] = hashes[0]
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    majority_bits = [
        2 * bits[i : i + size].sum(axis=0) > size for i in range(901 - size)
    ]
    assert (
        WindowFingerprints(hashes).of_size(size).tobytes()
        == np.packbits(majority_bits).tobytes()
    )


@pytest.mark.parametrize("radius", [0, 3, 7, 9, 11])
def test_hamming_index_finds_all_matches_within_radius(radius):
    rng = np.random.default_rng(radius)
    codes = rng.integers(0, 2**64, 40, np.uint64)
    flip_masks = np.packbits(rng.random((4000, 64)) < (radius + 1) / 64).view(np.uint64)
    query_codes = rng.choice(codes, 4000) ^ flip_masks
    expected = np.argwhere(np.bitwise_count(query_codes[:, None] ^ codes) <= radius)
    assert len(expected) > 1000
    assert (
        HammingMultiIndex(codes, radius).within_radius(query_codes).tolist()
        == expected.tolist()
    )


@pytest.mark.parametrize("index_bytes", [900, 1 << 20])
def test_leaks_are_found_despite_case_punctuation_and_small_edits(spark, index_bytes):
    short = generate_text(1, 14)
    long = generate_text(2, 120, "bb")
    items = [
        (1, short),
        (2, long),
        (1, short),
        (None, generate_text(3, 9)),
        (4, "absent"),
        (5, None),
    ]
    benchmark_df = local_table(
        spark,
        ({"item_id": n, "text": text} for n, text in items),
        "item_id int, text string",
    )
    edited_words = long.split()
    short_words = short.split()
    edited_words[60] = "changed"
    texts = [
        f"{generate_text(10, 30_000)} {short} {generate_text(11, 5)} {short}",
        "“" + long.upper().replace(" ", " -\n") + "”",
        f"{generate_text(12, 40)} {' '.join(edited_words)} {generate_text(13, 40)}",
        generate_text(3, 9),
        " ".join(short_words[7:]),
        " ".join(short_words[:7]),
        " ".join(short_words[7:]),
        " ".join(reversed(short_words)),
        *EDGE_CASE_TEXTS,
    ]
    leaks_df = find_benchmark_leaks(
        make_documents(spark, texts), benchmark_df, index_bytes=index_bytes
    )
    actual = sorted(collect_records(leaks_df), key=lambda row: row["doc_id"])
    assert [
        (row["doc_id"], row["item_id"], row["similarity"] == 1) for row in actual
    ] == [
        (0, 1, True),
        (1, 2, True),
        (2, 2, False),
        (3, None, True),
    ]
    assert (actual[0]["start"], actual[0]["end"]) == (30_000, 30_014)


def test_edited_leaks_match_brute_force_window_search(spark):
    def generate_words(seed: int, count: int) -> list[str]:
        return re.findall(
            r"\w+", generate_text(seed, count, "cc" if seed % 2 else "aa").lower()
        )

    def vectorize(words: list[str]) -> Counter:
        counts = Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        return Counter(
            {shingle: n * len("".join(shingle)) for shingle, n in counts.items()}
        )

    def cosine(left: Counter, right: Counter) -> float:
        norm_product_sq = math.prod(
            sum(n**2 for n in vector.values()) for vector in (left, right)
        )
        return sum(n * right[shingle] for shingle, n in left.items()) / math.sqrt(
            norm_product_sq
        )

    items = [
        *(generate_words(size, size) for size in range(15, 60)),
        generate_words(1, 4) * 9,
        ["ha"] * 20,
    ]
    texts, expected = [], []
    # Build synthetic near-duplicates by substituting, inserting or deleting one word.
    for item_id, item in enumerate(items):
        size, item_vector = len(item), vectorize(item)
        for pos in (0, 2, size // 3, size // 2, size - 1):
            for inserted, num_deleted in ((["changed"], 1), (["added"], 0), ([], 1)):
                padding = generate_words(100 + len(texts), len(texts) % 4 * 3)
                text = [
                    *padding,
                    *item[:pos],
                    *inserted,
                    *item[pos + num_deleted :],
                    *padding,
                ]
                spans = (
                    (max(n, 0), min(n + size, len(text)))
                    for n in range(1 - size, len(text))
                )
                neg_score, *span = min(
                    (-cosine(vectorize(text[a:b]), item_vector), a, b) for a, b in spans
                )
                expected += [(len(texts), item_id, *span, -neg_score)] * (
                    -neg_score >= 0.8
                )
                texts.append(" ".join(text))

    rows = ({"item_id": n, "text": " ".join(item)} for n, item in enumerate(items))
    benchmark_df = local_table(spark, rows, "item_id int, text string")
    documents_df = make_documents(spark, texts)
    leaks_df = find_benchmark_leaks(
        documents_df, benchmark_df, MatchConfig(radius=None)
    )
    assert 500 < len(expected) < len(texts)
    assert (
        values(leaks_df, "doc_id", "item_id", "start", "end", "similarity") == expected
    )

    simhash_matches = values(
        find_benchmark_leaks(documents_df, benchmark_df), "doc_id", "item_id"
    )
    assert set(simhash_matches) <= {row[:2] for row in expected}
    assert len(simhash_matches) >= 0.9 * len(expected)


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(radius=None)])
def test_short_and_unsegmented_items_use_exact_matching(spark, caplog, matching):
    # Synthetic benchmark questions.
    items = [
        "小明有三个苹果，吃了一个，还剩几个？",
        "Who wrote Faust first?",
        "Xylophone",
        "?!",
        None,
    ]
    rows = ({"item_id": n, "text": text} for n, text in enumerate(items))
    benchmark_df = local_table(spark, rows, "item_id int, text string")
    texts = [f"老师问{items[0]}大家想了想", "So, who wrote FAUST first", "a xylophone!"]
    texts += ["小明有三个梨", "who wrote Faust", "first", "xylophones"]
    leaks_df = find_benchmark_leaks(
        make_documents(spark, texts), benchmark_df, matching
    )
    assert values(leaks_df, "doc_id", "item_id", "similarity") == [
        (n, n, 1) for n in range(3)
    ]
    assert values(wordless_items(benchmark_df), "item_id") == [3, 4]
    assert "2 benchmark items" in caplog.text


def test_single_scan_reads_all_index_shards_without_closure_capture(spark, monkeypatch):
    pickled_sizes = []

    def map_slabs_spy(df, step, *args):
        pickled_sizes.append(len(pickle.dumps(step)))
        return map_slabs(df, step, *args)

    monkeypatch.setattr(decontamination, "map_slabs", map_slabs_spy)
    items = [generate_text(seed, 400) for seed in range(8)]
    rows = ({"item_id": n, "text": text} for n, text in enumerate(items))
    benchmark_df = local_table(spark, rows, "item_id int, text string")
    documents_df = make_documents(spark, items)
    leaks_df = find_benchmark_leaks(documents_df, benchmark_df, index_bytes=15_000)
    assert values(leaks_df, "doc_id", "item_id") == [(n, n) for n in range(8)]
    assert len(pickled_sizes) == 1 and max(pickled_sizes) < 1000
    assert find_benchmark_leaks(documents_df, benchmark_df.limit(0)).isEmpty()


def test_leak_query_finds_documents_containing_benchmark_items(spark, sample_dir):
    def read_normalized(table: str, key: str) -> dict[int, str]:
        casefolded = {
            row[key]: row["text"].casefold()
            for row in read_landed_rows(sample_dir, table)
        }
        return {
            row_id: re.sub(r"\W+", " ", f" {text} ")
            for row_id, text in casefolded.items()
        }

    items = read_normalized("benchmark", "item_id")
    texts = read_normalized("documents", "doc_id")
    expected = sorted((d, i) for d in texts for i in items if items[i] in texts[d])
    assert expected
    assert (
        values(queries.benchmark_leaks(spark, sample_dir), "doc_id", "item_id")
        == expected
    )
