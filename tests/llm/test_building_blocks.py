"""Test array helpers, rebatching and corpus-wide key aggregation against plain Python."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from healthfeeds.llm.arrays import dense_ranks, from_varints, to_varints
from healthfeeds.llm.census import KeyAggregation, take_census
from healthfeeds.llm.corpus import encode_documents, deduplicate_by_id
from healthfeeds.llm.slabs import rebatch
from healthfeeds.llm.texts import WordSpans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    numbered_texts,
    generate_text,
)
from tests.support import values

property_settings = settings(deadline=None, database=None)
PIECES = st.sampled_from(
    [b" ", b"\x0b", b"\x1f", b"\x00", b"a", b"\xc2\xa0", b"abcdefgh"]
)


@property_settings
@given(st.lists(st.lists(PIECES).map(b"".join)))
def test_word_spans_match_split_and_hash_by_content(texts):
    spans = WordSpans.of(pa.array([b"skipped", *texts], pa.binary())[1:])
    actual = [
        spans.spelled(start, end - start) for start, end in pairwise(spans.offsets)
    ]
    assert actual == [text.split() for text in texts]
    words = spans.spelled(0, len(spans.begins))
    hashes = spans.hashes().values.tolist()
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


@property_settings
@given(st.lists(st.integers(0, 2**64 - 1)), st.sampled_from(["u4", "u8", "S16"]))
def test_dense_ranks_match_numpy(numbers, key_type):
    keys = np.array(numbers * 4, np.uint64).view(key_type)
    assert (
        dense_ranks(keys).tolist() == np.unique(keys, return_inverse=True)[1].tolist()
    )


@property_settings
@given(st.lists(st.integers(0, 9)).map(sorted), st.integers(1, 5), st.integers(1, 500))
def test_rebatch_preserves_rows_without_splitting_groups(
    groups, batch_rows, target_bytes
):
    batches = pa.table({"group": groups}).to_batches(batch_rows)
    rebatched = [
        batch["group"].to_pylist()
        for batch in rebatch(batches, target_bytes, ["group"])
    ]
    assert [group for batch in rebatched for group in batch] == groups
    assert all(previous[-1] != current[0] for previous, current in pairwise(rebatched))


def test_each_block_receives_corpus_wide_totals(spark):
    texts = [
        *(generate_text(seed, 40) for seed in range(40)),
        *["hot hot"] * 40,
        *EDGE_CASE_TEXTS,
    ]

    def emit_word_counts(block):
        hashes = WordSpans.of(block["text"]).hashes().values
        return hashes, np.ones(len(hashes), np.int64)

    def sum_counts(block, lookup):
        hashes = WordSpans.of(block["text"]).hashes()
        return {"doc_id": block["doc_id"], "total": hashes.sums(lookup(hashes.values))}

    agg = KeyAggregation(
        emit_word_counts, np.add.reduceat, np.dtype(np.uint64), np.dtype(np.int64)
    )
    df = encode_documents(deduplicate_by_id(make_documents(spark, texts)))
    conf_before = spark.conf.getAll
    totals_df = take_census(
        agg, df, sum_counts, "doc_id bigint, total double", block_bytes=1
    )
    words = [text.split() for text in numbered_texts(texts).values()]
    counts = Counter(word for text in words for word in text)
    assert values(totals_df) == [
        (i, sum(map(counts.get, text))) for i, text in enumerate(words)
    ]
    assert spark.conf.getAll == conf_before


@property_settings
@given(st.lists(st.integers(0, 300) | st.integers(0, 2**63 - 1)))
def test_varints_round_trip_with_minimal_length(counts):
    encoded = to_varints(np.array(counts, np.int64))
    assert from_varints(encoded.values).tolist() == counts
    assert encoded.lengths.tolist() == [max(-(-n.bit_length() // 7), 1) for n in counts]
