"""Split the top-level arrays of very large JSON documents into elements, in parallel.

Spark's JSON reader would load such a document as a single row. Instead, a first pass computes each
byte range's change in nesting depth and whether it enters or leaves a string. A prefix sum gives
each range its starting state, and a second pass extracts the elements that begin in it. No task
holds more than one range plus one element, and Spark's JSON parser still does the parsing.
"""

import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, first, isnotnull

from healthfeeds.errors import MalformedFileError
from healthfeeds.filesystem import FileInfo
from healthfeeds.functions.text import trim_to_null
from healthfeeds.operators.joins import lookup_join
from healthfeeds.scratch import materialize, materialize_summary
from healthfeeds.task_files import read_range
from healthfeeds.tasks import byte_ranges, range_size, run_step, spread_ranges

# A range's elements are held as text. Its tokens need 10x the memory, so they are scanned by block.
_MAX_RANGE_BYTES = 8 << 20
_BLOCK_BYTES = 512 << 10
_LOOKAROUND_BYTES = 4 << 10
_QUOTE, _COMMA, _ARRAY_START = b'",['
_DEPTH_STEPS = np.zeros(256, np.int8)
_DEPTH_STEPS[list(b"[{")], _DEPTH_STEPS[list(b"]}")] = 1, -1
_IS_MARK = np.isin(np.arange(256), list(b'"[]{},'))
_MEMBER_NAME = re.compile(rb'[{,]\s*("(?:[^"\\]|\\.)*+")\s*:\s*\Z')


def split_json_arrays(
    spark: SparkSession, files: Sequence[FileInfo], range_bytes: int | None = None
) -> DataFrame:
    """Return each element's JSON ``text`` with its ``path``, ``array_name`` and ``position``.

    Each file must be one uncompressed JSON object. A truncated file raises `MalformedFileError`.
    """
    range_bytes = range_bytes or min(range_size(spark, files), _MAX_RANGE_BYTES)
    range_states = _starting_states(byte_ranges(spark, files, range_bytes))
    schema = "path string, start bigint, run bigint, serial bigint, opens string, text string"
    elements = materialize(
        run_step(
            spread_ranges(range_states, files, range_bytes), _extract_elements, schema
        ),
        "elements",
    )

    # A run is the part of one array within one range. Only the first run has the array's name.
    run_keys = ["path", "start", "run"]
    file_window = Window.partitionBy("path").orderBy("start", "run")
    array_window = Window.partitionBy("path", "array_no").orderBy("start", "run")
    runs = (
        elements.groupBy(*run_keys)
        .agg(
            F.max("opens").alias("opens"),
            count("*").alias("size"),
            F.max("serial").alias("last"),
        )
        .withColumn("array_no", count("opens").over(file_window))
        .select(
            *run_keys,
            first("opens").over(array_window).alias("array_name"),
            (F.sum("size").over(array_window) - 1 - col("last")).alias("shift"),
        )
    )
    return (
        lookup_join(elements, materialize_summary(runs), run_keys, "inner")
        .select(
            "path",
            "array_name",
            (col("serial") + col("shift")).alias("position"),
            trim_to_null("text").alias("text"),
        )
        .filter((col("array_name") != "") & isnotnull("text"))
    )


def _starting_states(ranges: DataFrame) -> DataFrame:
    """Return each range with the nesting ``depth`` and ``in_string`` flag at its first byte."""
    schema = """path string, size bigint, start bigint, end bigint,
        quotes bigint, if_outside bigint, if_inside bigint"""
    file_window = Window.partitionBy("path").orderBy("start")
    quotes = col("quotes")
    depth_change = col("change")
    states = materialize_summary(
        run_step(ranges, _summarize_range, schema)
        .withColumn("all_quotes", F.sum(quotes).over(file_window))
        .withColumn("in_string", (col("all_quotes") - quotes).bitwiseAND(1) == 1)
        .withColumn("change", expr("IF(in_string, if_inside, if_outside)"))
        .withColumn("depth", F.sum(depth_change).over(file_window) - depth_change)
    )
    is_unclosed = (col("depth") + depth_change != 0) | (
        col("all_quotes").bitwiseAND(1) == 1
    )
    if truncated := states.filter((col("end") == col("size")) & is_unclosed).first():
        raise MalformedFileError(f"{truncated.path} is not a complete JSON document")
    return states.select("path", "size", "start", "end", "in_string", "depth")


@dataclass(frozen=True)
class _Marks:
    """The structural tokens of a byte range: unescaped quotes, brackets and commas."""

    offsets: np.ndarray
    signs: np.ndarray

    @classmethod
    def read(cls, path: str, start: int, end: int) -> "_Marks":
        data = read_range(path, start, end)
        if _is_escaped(path, start):
            data = b" " + data[1:]
        masked = np.frombuffer(
            data.replace(rb"\\", b"  ").replace(rb"\"", b"  "), np.uint8
        )
        indices = np.flatnonzero(_IS_MARK[masked])
        return cls(indices + start, masked[indices])

    @property
    def quotes(self) -> int:
        return int(np.count_nonzero(self.signs == _QUOTE))

    @property
    def depth_change(self) -> int:
        return int(_DEPTH_STEPS[self.signs].sum())

    def outside_strings(self, starts_in_string: bool) -> "_Marks":
        is_quote = self.signs == _QUOTE
        return self._where(
            (np.logical_xor.accumulate(is_quote) == starts_in_string) & ~is_quote
        )

    def separators(self, depth: int) -> "_Marks":
        """Return the brackets of top-level values and the commas between their direct children."""
        deltas = _DEPTH_STEPS[self.signs]
        return self._where(
            depth + np.cumsum(deltas, dtype=np.int64) + (deltas < 0) == 2
        )

    def _where(self, chosen: np.ndarray) -> "_Marks":
        return _Marks(self.offsets[chosen], self.signs[chosen])


def _iter_blocks(path: str, start: int, end: int) -> Iterator[_Marks]:
    for block_start in range(start, end, _BLOCK_BYTES):
        yield _Marks.read(path, block_start, min(block_start + _BLOCK_BYTES, end))


def _summarize_range(path: str, size: int, start: int, end: int) -> dict[str, list]:
    quote_count = delta_if_outside = delta_if_inside = 0
    for tokens in _iter_blocks(path, start, end):
        has_odd_quotes = bool(quote_count & 1)
        delta_if_outside += tokens.outside_strings(has_odd_quotes).depth_change
        delta_if_inside += tokens.outside_strings(not has_odd_quotes).depth_change
        quote_count += tokens.quotes
    return {
        "path": [path],
        "size": [size],
        "start": [start],
        "end": [end],
        "quotes": [quote_count],
        "if_outside": [delta_if_outside],
        "if_inside": [delta_if_inside],
    }


def _extract_elements(
    path: str, size: int, start: int, end: int, in_string: bool, depth: int
) -> dict:
    """Extract the text between each opening bracket or comma in range and the next separator."""
    separators, in_string, depth = _scan(path, start, end, in_string, depth)
    deltas = _DEPTH_STEPS[separators.signs]
    start_indices = np.flatnonzero(deltas >= 0)
    bounds = separators.offsets
    if len(deltas) and deltas[-1] >= 0:
        bounds = np.append(bounds, _next_separator(path, size, end, in_string, depth))

    data = read_range(path, start, int(bounds.max(initial=start)))
    array_names = [None] * len(bounds)
    for i in np.flatnonzero(deltas > 0):
        array_names[i] = (
            _member_name(path, int(bounds[i]))
            if separators.signs[i] == _ARRAY_START
            else ""
        )
    spans = zip(
        bounds[start_indices] - start + 1,
        bounds[start_indices + 1] - start,
        strict=True,
    )
    return {
        "path": pa.repeat(path, len(start_indices)),
        "start": np.full(len(start_indices), start),
        "run": np.cumsum(deltas > 0)[start_indices],
        "serial": start_indices,
        "opens": pa.array(array_names, pa.string()).take(start_indices),
        "text": [data[lo:hi].decode(errors="replace") for lo, hi in spans],
    }


def _scan(
    path: str, start: int, end: int, in_string: bool, depth: int
) -> tuple[_Marks, bool, int]:
    """Return the separators in a byte range and the scanner state at its end."""
    offsets, chars = [], []
    for tokens in _iter_blocks(path, start, end):
        unquoted = tokens.outside_strings(in_string)
        separators = unquoted.separators(depth)
        offsets.append(separators.offsets)
        chars.append(separators.signs)
        in_string = in_string != bool(tokens.quotes & 1)
        depth = depth + unquoted.depth_change
    return _Marks(np.concatenate(offsets), np.concatenate(chars)), in_string, depth


def _next_separator(
    path: str, size: int, offset: int, in_string: bool, depth: int
) -> int:
    lookahead = _LOOKAROUND_BYTES
    while offset < size:
        end = min(offset + lookahead, size)
        separators, in_string, depth = _scan(path, offset, end, in_string, depth)
        if len(separators.offsets):
            return int(separators.offsets[0])
        offset = end
        lookahead = min(2 * lookahead, _BLOCK_BYTES)
    return size


def _is_escaped(path: str, offset: int) -> bool:
    """Return whether an odd number of backslashes immediately precedes ``offset``."""
    cursor = offset
    while cursor > 0:
        preceding = read_range(path, max(cursor - _LOOKAROUND_BYTES, 0), cursor)
        stripped = preceding.rstrip(b"\\")
        cursor -= len(preceding) - len(stripped)
        if stripped:
            break
    return bool((offset - cursor) & 1)


def _member_name(path: str, value_start: int) -> str:
    """Return the JSON key that precedes a value, skipping any amount of whitespace."""
    lookbehind = _LOOKAROUND_BYTES
    while True:
        preceding = read_range(path, max(value_start - lookbehind, 0), value_start)
        if key_match := _MEMBER_NAME.search(preceding):
            return json.loads(key_match[1].decode(errors="replace"), strict=False)
        if lookbehind >= value_start or preceding.rstrip()[-1:] not in (b"", b":"):
            raise MalformedFileError(
                f"{path} has an array without a name at byte {value_start}"
            )
        lookbehind *= 2
