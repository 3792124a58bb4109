"""Corpus-wide aggregation for keys that occur about once per word.

Exploding to one row per occurrence would be many times larger than the text. Instead, rows are
packed into blocks, and each block pre-aggregates its occurrences and sends its distinct keys, as
arrays, to range-partitioned shards. Each shard merges the partial aggregates and returns the totals
in request order. Even a hot key costs only one entry per block, and positions are never shuffled.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from healthfeeds.llm.arrays import (
    RaggedArray,
    changes,
    dense_ranks,
    from_varints,
    leading_bits,
    argsort_uniform,
    to_varints,
)
from healthfeeds.llm.slabs import Columns, repartition_by_keys, group_starts, map_slabs
from healthfeeds.llm.storage import store
from healthfeeds.operators.joins import union_by_name

BLOCK_BYTES = 1 << 20

# Number of full blocks per shard, which bounds the distinct keys that a shard holds.
BLOCKS_PER_SHARD = 4

_BLOCKS_PER_FILE = 4

# Maps the keys emitted for a block, in any order, to their corpus-wide totals.
Lookup = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class KeyAggregation:
    """Definition of a corpus-wide aggregation by key.

    ``tally`` returns a block's keys and their values. Keys are unsigned integers or byte strings
    of at least four bytes, uniformly distributed over their type. ``combine`` reduces runs of
    values, like `numpy.ufunc.reduceat`, and must be commutative and associative.
    """

    tally: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray]
    key_type: np.dtype
    value_type: np.dtype

    def encode(self, values: RaggedArray) -> pa.Array:
        """Serialize rows of values into a binary column for the shuffle."""
        return values.to_arrow()

    def decode(self, column: pa.Array) -> np.ndarray:
        """Deserialize a column written by `encode`, concatenating the values of all rows."""
        return RaggedArray.of(column, self.value_type).values

    def _reduce(
        self, keys: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        order = argsort_uniform(keys)
        keys = keys[order]
        starts = np.flatnonzero(changes(keys))
        totals = self.combine(values.take(order, axis=0), starts)
        return keys[starts], totals.astype(self.value_type.base, copy=False)

    def ask(self, block: pa.RecordBatch, num_shards: int) -> Columns:
        """Pre-aggregate a block by key and return one request row per destination shard."""
        keys, values = self._reduce(*self.tally(_deserialize_batch(block)))
        shard_ids = (leading_bits(keys) * num_shards >> 32).view(np.int64)
        starts = np.flatnonzero(changes(shard_ids))
        offsets = np.append(starts, len(keys))
        return {
            "block": np.full(len(starts), block["block"][0].as_py()),
            "shard": shard_ids[starts],
            "keys": RaggedArray(keys, offsets).to_arrow(),
            "values": self.encode(RaggedArray(values, offsets)),
        }

    def answer(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Aggregate the first copy of each shard's requests, then yield totals for the second."""
        chunks = (
            batch[start:end]
            for batch in batches
            for start, end in pairwise(
                [*group_starts(batch, ["shard", "answering"]), len(batch)]
            )
        )
        for _, shard_chunks in groupby(chunks, lambda chunk: chunk["shard"][0].as_py()):
            keys = np.empty(0, self.key_type)
            totals = np.empty(0, self.value_type)
            for chunk in shard_chunks:
                request_keys = RaggedArray.of(chunk["keys"], self.key_type)
                if chunk["answering"][0].as_py():
                    matched_totals = totals.take(
                        np.searchsorted(keys, request_keys.values), axis=0
                    )
                    response = self.encode(
                        RaggedArray(matched_totals, request_keys.offsets)
                    )
                    yield chunk.select(["block", "shard"]).append_column(
                        "totals", response
                    )
                else:
                    values = self.decode(chunk["values"])
                    keys, totals = self._reduce(
                        np.concatenate([keys, request_keys.values]),
                        np.concatenate([totals, values]),
                    )


class CountAggregation(KeyAggregation):
    """Aggregation of 64-bit counts, varint-encoded for the shuffle because most are small."""

    def encode(self, values: RaggedArray) -> pa.Array:
        packed = to_varints(values.values.ravel())
        width = math.prod(self.value_type.shape)
        return RaggedArray(
            packed.values, packed.offsets[values.offsets * width]
        ).to_arrow()

    def decode(self, column: pa.Array) -> np.ndarray:
        return from_varints(RaggedArray.of(column).values).reshape(
            -1, *self.value_type.shape
        )


def take_census(
    census: KeyAggregation,
    rows: DataFrame,
    step: Callable[[pa.RecordBatch, Lookup], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
    passes: int = 1,
) -> DataFrame:
    """Apply ``step`` to each block of ``rows``, passing it a lookup of the corpus-wide totals.

    Shards are processed sequentially in ``passes`` groups. Each pass recomputes the per-block
    aggregates, and only one pass's keys are on disk at a time.
    """
    blocks = map_slabs(rows, _serialize_batch, "size bigint, rows binary", block_bytes)
    blocks = blocks.withColumn("block", monotonically_increasing_id())
    blocks = store(blocks, "blocks", _BLOCKS_PER_FILE)
    total_bytes = blocks.agg(F.sum("size")).first()[0] or 0
    num_shards = total_bytes // (BLOCKS_PER_SHARD * block_bytes) + 1

    requests = map_slabs(
        blocks,
        lambda block: census.ask(block, num_shards),
        "block bigint, shard bigint, keys binary, values binary",
        slab_bytes=1,
    )

    def resolve_requests(pass_requests: DataFrame) -> DataFrame:
        # Each shard reads its requests twice (aggregate, then look up) to avoid buffering them.
        return (
            repartition_by_keys(pass_requests, ["shard"], num_shards // passes)
            .withColumn("answering", explode(lit([False, True])))
            .withColumn("values", when(~col("answering"), col("values")))
            .sortWithinPartitions("shard", "answering")
            .mapInArrow(census.answer, "block bigint, shard bigint, totals binary")
        )

    if min(passes, num_shards) > 1:
        requests_by_pass = (
            requests.filter(col("shard") % passes == i) for i in range(passes)
        )
        responses = union_by_name(
            [store(resolve_requests(df), "totals") for df in requests_by_pass]
        )
    else:
        responses = resolve_requests(requests)
    responses = (
        responses.repartition("block")
        .groupBy("block")
        .agg(sort_array(collect_list(struct("shard", "totals"))).alias("answers"))
        .select("block", "answers.totals")
    )

    def apply_step(block: pa.RecordBatch) -> Columns:
        totals = census.decode(block["totals"].flatten())
        return step(
            _deserialize_batch(block),
            lambda keys: totals.take(dense_ranks(keys), axis=0),
        )

    return map_slabs(
        blocks.join(responses, "block", "left"), apply_step, schema, slab_bytes=1
    )


def _serialize_batch(slab: pa.RecordBatch) -> Columns:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, slab.schema, options=options) as writer:
        writer.write_batch(slab)
    return {"size": [slab.nbytes], "rows": [sink.getvalue().to_pybytes()]}


def _deserialize_batch(block: pa.RecordBatch) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(
        block["rows"][0].as_py(), options=options
    ).read_next_batch()
