"""Apply a vectorised transform to a DataFrame in size-bounded Arrow batches (slabs)."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from healthfeeds.llm.arrays import RaggedArray, changes

# A transform needs dozens of bytes of working memory per byte of input.
BATCH_BYTES = 1 << 19
_ROW_BYTES = 64

# A transform takes a record batch and returns its output columns by name.
Columns = Mapping[str, Sequence | np.ndarray | pa.Array]
BatchTransform = Callable[[pa.RecordBatch], Columns]


def map_slabs(
    df: DataFrame,
    transform: BatchTransform,
    schema: str,
    slab_bytes: int = BATCH_BYTES,
    together: Sequence[str] = (),
    tasks: int = 1,
) -> DataFrame:
    """Apply ``transform`` to batches holding about ``slab_bytes`` of binary data each.

    If ``together`` names integer key columns, the data is shuffled into at least ``tasks``
    partitions, with equal keys contiguous in one batch. The caller must ensure groups are small.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    if together:
        df = repartition_by_keys(df, together, tasks).sortWithinPartitions(*together)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, slab_bytes, together):
            yield from pa.Table.from_pydict(transform(batch), arrow_schema).to_batches()

    return df.mapInArrow(map_partition, spark_schema)


def repartition_by_keys(df: DataFrame, keys: Sequence[str], tasks: int) -> DataFrame:
    """Repartition by ``keys``, using ``tasks`` partitions if that exceeds the session default."""
    default_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartition(tasks, *keys)
        if tasks > default_partitions
        else df.repartition(*keys)
    )


def rebatch(
    batches: Iterable[pa.RecordBatch], slab_bytes: int, together: Sequence[str] = ()
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows in order. A batch exceeds ``slab_bytes`` by at most its last row or group."""
    remainder = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*remainder, batch]) if remainder else batch
        byte_offsets = np.arange(len(combined)) * _ROW_BYTES
        for column in combined.columns:
            if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
                byte_offsets += RaggedArray.of(column).offsets[:-1]
        boundaries = (
            group_starts(combined, together) if together else np.arange(len(combined))
        )
        boundaries = boundaries[changes(byte_offsets[boundaries] // slab_bytes)]
        yield from (combined[begin:end] for begin, end in pairwise(boundaries))
        remainder = [combined[boundaries[-1] :]]
    yield from remainder


def group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the index of the first row in each run of equal ``keys``."""
    return np.flatnonzero(changes(*to_numpy_columns(batch, *keys)))


def to_numpy_columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert non-null numeric or boolean columns to NumPy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]
