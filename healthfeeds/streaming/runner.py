"""Run streaming queries in micro-batches with exactly-once semantics."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from healthfeeds import filesystem, scratch
from healthfeeds.operators.joins import union_by_name

BatchHandler = Callable[[DataFrame, str], None]


def run_stream(
    stream: DataFrame, folder: str, handler: BatchHandler, every: str | None = None
) -> None:
    """Call ``handler(batch, load_id)`` on all data that arrived since the last run, then stop.

    If ``every`` is set, such as ``"1 hour"``, keep running at that trigger interval instead. A
    micro-batch replayed after a restart has the same load ID, so tables that have already
    committed it skip it.
    """
    spark = stream.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        # The streaming session disables adaptive query execution, which skewed joins depend on.
        # The union rebinds the batch to the caller's session without moving any data.
        rows = scratch.local_table(spark, [], batch.schema).union(batch)
        with scratch.scope(spark):
            handler(rows, f"batch-{batch_id}-{query_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .option("checkpointLocation", filesystem.join(folder, "checkpoint"))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_streams(
    streams: Sequence[DataFrame],
    folder: str,
    handler: Callable[..., None],
    every: str | None = None,
) -> None:
    """Like `run_stream`, for several inputs on one checkpoint. ``handler`` gets a batch of each."""
    prefixed_columns = [
        [f"_{i}_{name}" for name in stream.columns] for i, stream in enumerate(streams)
    ]
    combined = union_by_name(
        stream.toDF(*prefixed_columns[i]).withColumn("input", lit(i))
        for i, stream in enumerate(streams)
    )

    def select_input(batch: DataFrame, i: int) -> DataFrame:
        return (
            batch.filter(col("input") == i)
            .select(*prefixed_columns[i])
            .toDF(*streams[i].columns)
        )

    def process_batch(batch: DataFrame, load_id: str) -> None:
        # A micro-batch scan cannot be pruned, so materialize it once, partitioned by input.
        materialized = scratch.materialize(batch, "batch", ["input"])
        handler(*(select_input(materialized, i) for i in range(len(streams))), load_id)

    run_stream(combined, folder, process_batch, every)
