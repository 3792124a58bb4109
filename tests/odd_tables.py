"""Fuzzed copies of the sample tables. Values guaranteed by the data contract are preserved."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from healthfeeds.schemas import TABLES

# Columns that are always populated in a landed table, in addition to its first column.
NON_NULL_COLUMNS = set(
    "file_name network feed modified_at tenant resource_type last_updated kind sheet".split()
)

# Synthetic strings that are deliberately malformed, or borderline for an expected format.
EDGE_CASE_TEXTS = (
    *(
        "",
        " ",
        "\t\r\n",
        "NA",
        "N/A",
        "nan",
        "null",
        " NA",
        "west",
        "BROKER",
        "Pending ",
        "True",
    ),
    *(
        "0",
        "000",
        "1",
        "1.",
        "7.00",
        "7.5",
        "-1",
        "+1",
        "1e3",
        "٣",
        "9" * 25,
        "-0",
        "0.005",
    ),
    *(
        "-0.005",
        "999999999999.995",
        "1234567890",
        "1,000.00",
        "12.5€",
        "5😀",
        "1\n",
        " 1",
    ),
    *(
        "2024-02-29",
        "2023-02-29",
        "2024-6-1",
        "0001-01-01",
        "1582-10-10",
        "2024-06-30T00:00:00",
    ),
    *("02/29/2024", "02/30/2024", "2/3/2024", "13/01/2024", " 01/15/2024\t"),
    *("1-2", "1 - 2", "1-2 mg x", "-1-2", "1-2-3", "1 F-2KG", "1.5  mL", " 5 mL", "5 "),
    *(
        "Ünïcödé ÉÑ",
        "日本語",
        'say "hi", ok',
        '"',
        "a\\",
        'a\\"}],[{',
        "two\r\nlines",
        "A&B+C,D",
    ),
)
EDGE_CASE_SEGMENTS = (
    *(
        "",
        "~",
        " ",
        "ST~",
        "SE~",
        "ST*834*1",
        " SE*1*1~\r",
        "STX*1~",
        "st*834~",
        "ST",
        "SE",
    ),
    *(
        "NM1*IL~",
        "NM1*IL*~",
        "NM1*ILX*1*9~",
        "REF*ZZ~",
        "REF*ZZ*~",
        "REF*ZZ*NOR😀",
        "\x0bST*1~",
    ),
)


def write_fuzzed_copy(
    source: str, target: Path, seed: int = 1, fuzz_rate: float = 0.07
) -> str:
    """Write shuffled copies of the tables, mutating about ``fuzz_rate`` of their values."""
    rng = random.Random(seed)
    for name in TABLES:
        table = pq.read_table(f"{source}/{name}.parquet")
        columns = table.to_pydict()
        for field in list(table.schema)[1:]:
            values = columns[field.name]
            if field.name == "line":
                values[:] = (
                    rng.choice(EDGE_CASE_SEGMENTS) if rng.random() < fuzz_rate else v
                    for v in values
                )
            elif field.name not in NON_NULL_COLUMNS and (
                name != "control_sheets" or field.name == "code"
            ):
                values[:] = _fuzz_column(values, field.type, rng, fuzz_rate)
        shuffled = pa.table(columns, table.schema).take(
            rng.sample(range(len(table)), len(table))
        )
        pq.write_table(shuffled, target / f"{name}.parquet")
    return str(target)


def _fuzz_column(
    values: list, dtype: pa.DataType, rng: random.Random, fuzz_rate: float
) -> list:
    """Fuzz a column, first injecting a few hot values to create duplicate keys and skew."""
    hot_values = rng.choices([value for value in values if value] or [None], k=3)
    skewed_values = (
        rng.choice(hot_values) if rng.random() < fuzz_rate else value
        for value in values
    )
    return [_fuzz_value(value, dtype, rng, fuzz_rate) for value in skewed_values]


def _fuzz_value(
    value: object, dtype: pa.DataType, rng: random.Random, fuzz_rate: float
) -> object:
    variants = [None]
    if pa.types.is_string(dtype):
        text = value or ""
        variants += [
            "",
            f" {text}\t",
            text.upper(),
            f"0{text}.0",
            *rng.choices(EDGE_CASE_TEXTS, k=4),
        ]
    elif pa.types.is_floating(dtype):
        variants += [0.0, -1.0, math.nan, math.inf]
    elif pa.types.is_struct(dtype) and value is not None:
        value = {
            f.name: _fuzz_value(value[f.name], f.type, rng, fuzz_rate / 2)
            for f in dtype
        }
    elif pa.types.is_list(dtype) and value is not None:
        value = [
            _fuzz_value(item, dtype.value_type, rng, fuzz_rate / 2) for item in value
        ]
        variants += [[], [None, *value], value + value[:2], value[::-1]]
    return rng.choice(variants) if rng.random() < fuzz_rate else value
