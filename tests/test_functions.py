"""Test column parsing functions with edge cases for each format."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, concat_ws

from healthfeeds.functions import dates, measures, text
from healthfeeds.plans.directory import clean_organization_name
from healthfeeds.scratch import local_table
from tests.support import collect_records


def make_range(low, low_unit, high, high_unit, **extra_fields):
    return {
        "low": {"value": low, "unit": low_unit},
        "high": {"value": high, "unit": high_unit},
    } | extra_fields


PARSER_CASES = {
    text.as_id: {
        " 007.0": "7",
        "000": "0",
        "\t12.000\r\n": "12",
        "9" * 40: "9" * 40,
        **dict.fromkeys(["", "7.", "7.5", "-7", "7 7", "٧", "\x0b7", "UNKNOWN"]),
    },
    text.as_integer: {
        " -12\n": -12,
        "999999999": 999999999,
        **dict.fromkeys(["1234567890", "+1", "1.0", "1e2", "-"]),
    },
    text.as_number: {
        "\t0.5 ": 0.5,
        "-3": -3.0,
        **dict.fromkeys([".5", "5.", "NaN", "1d", "1e3"]),
    },
    text.as_money: {
        "1.005": Decimal("1.01"),
        "-1.005\r": Decimal("-1.01"),
        "1.004999999999": Decimal("1.00"),
        "999999999999.995": Decimal("1000000000000.00"),
        **dict.fromkeys(["1,000.00", "$5", "1234567890123"]),
    },
    text.without_tokens: {
        " NA": " NA",
        "Null": "Null",
        **dict.fromkeys(["", *text.NULL_TOKENS]),
    },
    text.folded: {" ÉCOLE St\t": "école st", " \n": None},
    dates.as_iso_date: {
        " 2024-02-29\n": date(2024, 2, 29),
        **dict.fromkeys(
            ["2023-02-29", "2024-2-9", "2024-02-29T00:00", "0000-01-01", "02/29/2024"]
        ),
    },
    dates.as_us_date: {
        "\t02/29/2024 ": date(2024, 2, 29),
        **dict.fromkeys(["02/30/2024", "2/9/2024", "29/02/2024", "2024-02-29"]),
    },
    dates.date_from_file_name: {
        "med_oon_extract_20240430.txt": date(2024, 4, 30),
        "a___20240430_resend.txt.gz": date(2024, 4, 30),
        "a_b_c_20240430": date(2024, 4, 30),
        **dict.fromkeys(
            [
                "a_b_20240430.txt",
                "a.b_c_d_20240430",
                "a_b_c_20240431",
                "a_b_c_202404301",
            ]
        ),
    },
    measures.split_quantity: {
        "0.5 mL each": {"value": 0.5, "unit": "mL"},
        "72": {"value": 72.0, "unit": None},
        "1  mL": {"value": 1.0, "unit": None},
        **dict.fromkeys([" 1 mL", "0.5mL"]),
    },
    measures.lab_range: {
        "70-99.5 mg/dL fasting": make_range(70.0, "mg/dL", 99.5, "mg/dL"),
        "1-2": make_range(1.0, None, 2.0, None),
        **dict.fromkeys(["70 - 99", "-1-2", "1-2-3", "1-2mg", "<5"]),
    },
    measures.vital_range: {
        "97 °F - 99F": make_range(97.0, "°F", 99.0, "F", text="97 °F - 99F"),
        "150cm-190-tall": make_range(150.0, "cm", 190.0, None, text="150cm-190-tall"),
        **dict.fromkeys(["normal", "50 kg - 90 kg", "-1-2", "60-"]),
    },
    clean_organization_name: {" A&B+C,D": " AandBplusC D"},
}


def read(spark, parser, inputs):
    input_df = local_table(
        spark, ({"cell": raw_value} for raw_value in inputs), "cell string"
    )
    return {
        row["cell"]: row["value"]
        for row in collect_records(input_df.withColumn("value", parser("cell")))
    }


@pytest.mark.parametrize(
    "function", PARSER_CASES, ids=lambda function: function.__name__
)
def test_parser_handles_edge_cases(spark, function):
    expected = PARSER_CASES[function] | {None: None}
    assert read(spark, function, expected) == expected


def test_padding_does_not_truncate(spark):
    def pad_left_and_right(column):
        return array(text.pad_left(column, 3), text.pad_right(column, 3))

    assert read(spark, pad_left_and_right, ["1", "1234"]) == {
        "1": ["001", "100"],
        "1234": ["1234", "1234"],
    }


def test_split_money_treats_last_character_as_currency(spark):
    def format_money(column):
        return concat_ws(" in ", *measures.split_money(column))

    expected = {
        "120.50$": "120.50 in $",
        "120.55": "120.50 in 5",
        "7😀": "7.00 in 😀",
        "$": "$",
    }
    assert read(spark, format_money, expected) == expected
