"""Near-duplicate detection using SimHash (Charikar, 2002) and a Gray-order index."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from healthfeeds.llm.corpus import encode_documents, deduplicate_by_id
from healthfeeds.llm.gray_index import find_hamming_edges
from healthfeeds.llm.slabs import Columns, map_slabs
from healthfeeds.llm.storage import store
from healthfeeds.operators.components import connected_components
from healthfeeds.operators.joins import lookup_join

SEED = 42

_VOTE_BATCH_SIZE = 1 << 15


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return each document's 64-bit ``fingerprint`` and near-duplicate ``component_id``.

    Documents are linked if the Hamming distance between their fingerprints is at most ``radius``.
    ``component_id`` is the smallest document ID in the connected component. Texts without words
    have fingerprint 0, which is matched like any other. Fingerprints are deduplicated before
    indexing.
    """

    def compute_fingerprints(slab: pa.RecordBatch) -> Columns:
        fingerprints = [
            simhash(text, shingle_words) for text in slab["text"].to_pylist()
        ]
        return {
            "doc_id": slab["doc_id"],
            "code": np.array(fingerprints, np.uint64).view(np.int64),
        }

    fingerprints_df = map_slabs(
        encode_documents(deduplicate_by_id(documents)),
        compute_fingerprints,
        "doc_id bigint, code bigint",
    )
    fingerprints_df = store(fingerprints_df, "fingerprints")
    distinct_df = store(
        fingerprints_df.groupBy("code").agg(F.min("doc_id").alias("id")), "codes"
    )

    components_df = store(
        connected_components(find_hamming_edges(distinct_df, radius)), "linked"
    )
    min_ids_df = components_df.groupBy("component").agg(F.min("node").alias("smallest"))
    membership_df = lookup_join(
        components_df, min_ids_df, ["component"]
    ).withColumnRenamed("node", "id")
    component_lookup_df = distinct_df.join(membership_df, "id", "left")
    return lookup_join(fingerprints_df, component_lookup_df, ["code"]).select(
        "doc_id",
        col("code").alias("fingerprint"),
        coalesce("smallest", "id").alias("component_id"),
    )


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a fingerprint from the bits set in more than half of the shingles' XXH64 hashes.

    Only ASCII letters are lower-cased. A text shorter than one shingle counts as a single shingle.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[offset : offset + _VOTE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)), "little")
