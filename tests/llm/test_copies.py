"""Test exact and near-duplicate detection against plain grouping and all-pairs comparison."""

import random
from collections.abc import Iterable, Mapping
from itertools import combinations

import xxhash

from healthfeeds.llm import queries, queries_sql
from healthfeeds.llm.exact_copies import find_exact_duplicates
from healthfeeds.llm.gray_index import find_hamming_edges
from healthfeeds.llm.near_copies import find_near_duplicates
from healthfeeds.scratch import local_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents,
    numbered_texts,
    generate_text,
    texts_by_id,
)
from tests.support import assert_matches_sql, read_landed_rows, values


def fingerprint(text: bytes) -> int:
    words = text.lower().split()
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, 1)) if words]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def near_duplicate_pairs(codes: Mapping[int, int]) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(codes, 2)
        if (codes[a] ^ codes[b]).bit_count() <= 4
    ]


def test_exact_dedup_ignores_only_whitespace(spark):
    long_text = generate_text(1, 5000)
    texts = [
        *(
            "ab cd",
            "abcd",
            " a\tb\nc\rd",
            "a bcd",
            "abcD",
            "cdab",
            "ab\u00a0cd",
            "xy z",
            "x yz",
        ),
        *("q" * size for size in (4095, 4096, 4097, 8192, 8193, 12288, 16384)),
        *(
            long_text,
            long_text.replace(" ", "\n\n"),
            long_text + "x",
            "x" + long_text[1:],
        ),
        *EDGE_CASE_TEXTS,
        *["a hot text " * 600] * 600,
    ]
    actual = by_id(
        find_exact_duplicates(make_documents(spark, texts), block_characters=4096)
    )

    groups = {}
    for doc_id, text in numbered_texts(texts).items():
        groups.setdefault(b"".join(text.split()), []).append(doc_id)
    assert list(actual) == list(range(len(texts)))
    for doc_ids in groups.values():
        keep_id = max(doc_ids, key=lambda doc_id: len(texts[doc_id] or ""))
        for doc_id in doc_ids:
            expected = [doc_id, keep_id, len(doc_ids), doc_id == keep_id]
            assert list(actual[doc_id].values()) == expected


def test_exact_dedup_query_matches_sql(spark, small_dir):
    assert_matches_sql(
        queries.exact_dedup(spark, small_dir), queries_sql.EXACT_DEDUP, small_dir
    )


def test_gray_index_preserves_components_and_prunes_dense_cluster_edges(spark):
    rng, codes = random.Random(3), set()
    for _ in range(250):
        code = rng.getrandbits(64)
        for _ in range(4):
            codes.add(code)
            code ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.choice((3, 4, 4, 5)))
            )
    codes |= {(0xABCDEF << 40) | low_bits for low_bits in range(512)}
    codes = dict(enumerate(codes))
    signed_rows = (
        {"id": i, "code": code - (code >> 63 << 64)} for i, code in codes.items()
    )

    codes_df = local_table(spark, signed_rows, "id bigint, code bigint")
    edges = values(find_hamming_edges(codes_df, radius=4, page_codes=64))
    pairs = near_duplicate_pairs(codes)
    assert connected_components(codes, edges) == connected_components(codes, pairs)
    assert len(edges) < len(pairs) / 2


def test_near_dedup_handles_edge_case_texts(spark):
    long_text = generate_text(1, 40_000)
    texts = [
        "One two",
        "oNE\nTWO",
        "Éa",
        "éa",
        long_text,
        long_text + " more",
        *EDGE_CASE_TEXTS,
    ]
    actual = by_id(find_near_duplicates(make_documents(spark, texts)))
    codes = {
        doc_id: fingerprint(text) for doc_id, text in numbered_texts(texts).items()
    }
    assert {
        doc_id: row["fingerprint"] % 2**64 for doc_id, row in actual.items()
    } == codes
    assert [row["component_id"] for row in actual.values()][:9] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        6,
        6,
    ]


def test_simhash_query_matches_brute_force(spark, small_dir):
    texts = texts_by_id(read_landed_rows(small_dir, "documents"))
    codes = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    component_ids = connected_components(codes, near_duplicate_pairs(codes))
    expected = [
        (doc_id, f"{code:016x}", component_ids[doc_id])
        for doc_id, code in codes.items()
    ]
    assert values(queries.simhash_dedup(spark, small_dir)) == expected
