"""Parse X12 834 enrollment files into transactions and members.

A line holds one segment: elements delimited by ``*``, then a terminator. ``ST`` opens a transaction
and ``SE`` closes it. Lines are ordered by ``line_id`` within their ``file_name``, and one file may
be as large as the whole table, so nothing here sorts a file in one task.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    left,
    length,
    lit,
    max_by,
    shiftright,
    split,
    struct,
    substring_index,
    when,
)

from healthfeeds.functions.documents import to_json_document
from healthfeeds.functions.text import first_matching_reason, trim_whitespace
from healthfeeds.operators.joins import lookup_join
from healthfeeds.operators.ordering import (
    max_before,
    min_after,
    with_row_numbers,
    sum_before,
    with_running_aggregates,
)

OPENING_TAG = "ST"
CLOSING_TAG = "SE"

# Prefixes of the segments whose last element is the subscriber id or the network code.
MEMBER_SEGMENT = "NM1*IL"
NETWORK_SEGMENT = "REF*ZZ"

# Transactions are pre-aggregated within blocks of 2**14 line ids.
BLOCK_BITS = 14


def parse_segments(lines: DataFrame) -> DataFrame:
    """Split each line into elements, and add its position and transaction membership."""
    is_opening = _has_tag(OPENING_TAG)
    is_closing = _has_tag(CLOSING_TAG)
    segments = with_running_aggregates(
        _with_segment(lines),
        ["file_name"],
        "line_id",
        {
            "position": sum_before(lit(1)),
            "earlier_openings": sum_before(is_opening.cast("int")),
            "last_opening": max_before(_line_id_if(is_opening)),
            "last_closing": max_before(_line_id_if(is_closing)),
            "next_opening": min_after(_line_id_if(is_opening)),
            "next_closing": min_after(_line_id_if(is_closing)),
        },
    )
    closes_next = col("next_closing") == least("next_opening", "next_closing")
    still_open = col("last_opening") == greatest("last_opening", "last_closing")
    in_transaction = (
        (is_opening | still_open) & (is_closing | closes_next)
    ).eqNullSafe(True)
    return segments.select(
        "line_id",
        "file_name",
        "position",
        "tag",
        split("segment", r"\*").alias("elements"),
        (col("earlier_openings") + is_opening.cast("int")).alias("transaction_no"),
        in_transaction.alias("in_transaction"),
    )


def transactions(lines: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Return one row per transaction, from ``ST`` to its ``SE``, or else the next ``ST`` or EOF.

    ``end_line_id`` is null for an unclosed transaction. If there are multiple member or network
    segments, the last is used; ``member_line_id`` and ``network_line_id`` identify those lines.

    Lines are aggregated per block first. Only the lines before a block's first ``ST``, and its last
    transaction, can cross a block boundary, so only these two rows per block are merged per file.
    """
    prefix, last_element = (substring_index("segment", "*", count) for count in (2, -1))
    is_member = prefix == MEMBER_SEGMENT
    is_network = prefix == NETWORK_SEGMENT
    fragments = _with_segment(lines).withColumns(
        {
            "start_line_id": _line_id_if(_has_tag(OPENING_TAG)),
            "end_line_id": _line_id_if(_has_tag(CLOSING_TAG)),
            "segment_count": lit(1),
            "member_count": is_member.cast("int"),
            "subscriber_id": when(is_member, last_element),
            "network_code": when(is_network, last_element),
            "member_line_id": _line_id_if(is_member),
            "network_line_id": _line_id_if(is_network),
        }
    )
    block_fragments = _merge_transaction_fragments(
        fragments, shiftright("line_id", block_bits)
    )
    last_start = F.max("start_line_id").over(Window.partitionBy("file_name", "block"))
    merged = _merge_transaction_fragments(
        block_fragments, _line_id_if(col("start_line_id") < last_start)
    )
    return merged.filter(isnotnull("start_line_id")).drop("block", "line_id")


def filter_member_lines(lines: DataFrame) -> DataFrame:
    """Keep only the lines needed to extract members, typically less than half of a file."""
    prefixes = map(
        re.escape, (OPENING_TAG, CLOSING_TAG, MEMBER_SEGMENT, NETWORK_SEGMENT)
    )
    return lines.filter(col("line").rlike(rf"^\s*+(?:{'|'.join(prefixes)})"))


def with_outcome(transactions_df: DataFrame, networks: DataFrame) -> DataFrame:
    """Add ``network`` and ``outcome`` to `transactions`. Only 'loaded' ones produce a member."""
    outcome = first_matching_reason(
        {
            "unclosed": isnull("end_line_id"),
            "no_network": isnull("network_code"),
            "unknown_network": isnull("network"),
        },
        otherwise="loaded",
    )
    return lookup_join(transactions_df, networks, ["network_code"]).withColumn(
        "outcome", outcome
    )


def get_loaded_members(transactions_df: DataFrame, networks: DataFrame) -> DataFrame:
    """Return one member per closed transaction with a known network, keeping duplicate subscribers."""
    closed = transactions_df.filter(isnotnull("end_line_id"))
    return lookup_join(closed, networks, ["network_code"], "inner").select(
        "start_line_id",
        "end_line_id",
        "file_name",
        coalesce("subscriber_id", lit("")).alias("subscriber_id"),
        "network",
    )


def members(lines: DataFrame, networks: DataFrame) -> DataFrame:
    """Extract members from the lines of enrollment files. See `get_loaded_members`."""
    return get_loaded_members(transactions(filter_member_lines(lines)), networks)


def build_member_table(members_df: DataFrame, organization_id: Column) -> DataFrame:
    """Build the member table rows, with a placeholder deductible of zero."""
    return members_df.select(
        "start_line_id",
        "subscriber_id",
        organization_id.cast("bigint").alias("org_id"),
        to_json_document(struct("network")).alias("additional_info"),
        lit(0).cast("decimal(18,2)").alias("deductible_value"),
    )


def find_network_changes(lines: DataFrame, networks: DataFrame) -> DataFrame:
    """Find subscribers who joined, left or changed network between consecutive full files."""
    files = with_row_numbers(
        lines.select("file_name").distinct(), ["file_name"], "file_no"
    )
    members_df = members(lines, networks).filter(col("subscriber_id") != "")

    def get_latest_network(step: int) -> Column:
        return max_by("network", when(col("step") == step, col("start_line_id")))

    # A member counts as new for their own file (step 0) and as old for the next one (step 1).
    changes = (
        lookup_join(members_df, files, ["file_name"], "inner")
        .withColumn("step", explode(lit([0, 1])))
        .groupBy((col("file_no") + col("step")).alias("file_no"), "subscriber_id")
        .agg(
            get_latest_network(1).alias("old_network"),
            get_latest_network(0).alias("new_network"),
        )
        .filter((col("file_no") > 0) & ~equal_null("old_network", "new_network"))
    )
    movement_conditions = {
        "joined": isnull("old_network"),
        "left": isnull("new_network"),
    }
    return lookup_join(changes, files, ["file_no"], "inner").select(
        "file_name",
        "subscriber_id",
        "old_network",
        "new_network",
        first_matching_reason(movement_conditions, "moved").alias("movement"),
    )


def _with_segment(lines: DataFrame) -> DataFrame:
    text = trim_whitespace("line")
    segment = left(text, length(text) - 1)
    return lines.select("line_id", "file_name", segment.alias("segment")).withColumn(
        "tag", substring_index("segment", "*", 1)
    )


def _has_tag(tag: str) -> Column:
    return col("tag") == tag


def _line_id_if(condition: Column) -> Column:
    return when(condition, col("line_id"))


def _merge_transaction_fragments(fragments: DataFrame, block: Column) -> DataFrame:
    """Merge each transaction's fragments within a block, dropping those between transactions."""
    block_window = Window.partitionBy("file_name", "block").orderBy("line_id")
    running_window, preceding_window = (
        block_window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    latest_boundaries = {
        "start_line_id": F.max("start_line_id").over(running_window),
        "closed_at": F.max("end_line_id").over(preceding_window),
    }
    return (
        fragments.withColumn("block", block)
        .withColumns(latest_boundaries)
        .filter(isnull("closed_at") | (col("closed_at") < col("start_line_id")))
        .groupBy("file_name", "block", "start_line_id")
        .agg(
            F.min("line_id").alias("line_id"),
            F.max("end_line_id").alias("end_line_id"),
            F.sum("segment_count").alias("segment_count"),
            F.sum("member_count").alias("member_count"),
            max_by("subscriber_id", "member_line_id").alias("subscriber_id"),
            max_by("network_code", "network_line_id").alias("network_code"),
            F.max("member_line_id").alias("member_line_id"),
            F.max("network_line_id").alias("network_line_id"),
        )
    )
