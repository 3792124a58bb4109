"""Remove byte or word spans from documents."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct

from healthfeeds.llm.storage import store

# Positions are zero-based and ``end`` is exclusive.
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Add a sorted ``spans`` array to each text, or null if it has no spans.

    The array size is bounded by the text length. The spans table is never broadcast because it
    grows with the corpus and is many times larger than Spark estimates from its file size.
    """
    span = struct("start", "end", *spans.drop("doc_id", "start", "end").columns)
    sorted_spans = sort_array(collect_list(span)).alias("spans")
    spans_by_document = store(spans.groupBy("doc_id").agg(sorted_spans), "spans")
    return texts.join(spans_by_document.hint("merge"), "doc_id", "left")


def cut_out(
    content: Sequence, spans: Sequence[Mapping[str, int]] | None
) -> tuple[list[dict[str, int]], list[Sequence]]:
    """Merge sorted ``spans`` that overlap or touch; return them and the remaining segments."""
    merged = []
    for span in spans or ():
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append({"start": span["start"], "end": span["end"]})
    begins = [0, *(interval["end"] for interval in merged)]
    ends = [*(interval["start"] for interval in merged), len(content)]
    return merged, [content[begin:end] for begin, end in zip(begins, ends, strict=True)]
