"""Tests that files from standard library writers round-trip exactly, regardless of input splits."""

import gzip
import json
import os
import random
import tracemalloc

import pytest

from healthfeeds import filesystem
from healthfeeds.errors import MalformedFileError
from healthfeeds.schemas import ROSTER_COLUMNS
from healthfeeds.sources import json_arrays
from healthfeeds.sources.json_arrays import split_json_arrays
from healthfeeds.sources.price_files import read_price_arrays
from healthfeeds.sources.rosters import read_rosters
from healthfeeds.sources.tables import read_table
from tests.partner_files import write_csv, write_zip
from tests.support import values

# Synthetic tokens used to build edge-case field values and JSON strings.
EDGE_CASE_TOKENS = [
    '"',
    '""',
    ",",
    "\n",
    "\r",
    "\\",
    '\\"',
    " ",
    "[",
    "]}",
    "{",
    ":",
    "#",
    "é",
    "NA",
    "007",
]


def make_edge_case_string(rng):
    return "".join(rng.choices(EDGE_CASE_TOKENS, k=rng.randrange(1, 7)))


@pytest.mark.parametrize(
    ("range_bytes", "indent"), [(None, None), (173, None), (401, 2)]
)
def test_json_arrays_are_split_into_elements(spark, tmp_path, range_bytes, indent):
    rng = random.Random(6)
    document = {
        "title": '"decoy": [1, 2]',
        "first": [
            {
                make_edge_case_string(rng): [
                    make_edge_case_string(rng),
                    {"first": [1, 2]},
                ]
            }
            for _ in range(60)
        ],
        "nested": {"inner": [1, 2], "more": 3},
        "empty": [],
        "second": [
            None,
            1.5,
            "\\" * 301,
            [[], {}],
            *(make_edge_case_string(rng) + "😀" for _ in range(60)),
        ],
    }
    (tmp_path / "a.json").write_bytes(
        json.dumps(document, indent=indent, ensure_ascii=False).encode()
    )
    elements_df = split_json_arrays(
        spark, filesystem.list_files(spark, tmp_path), range_bytes
    )
    actual = [
        (*element_key, json.loads(text))
        for _, *element_key, text in values(elements_df)
    ]
    assert actual == [
        (name, i, item)
        for name in ("first", "second")
        for i, item in enumerate(document[name])
    ]


@pytest.mark.parametrize("block_bytes", [1, 7])
def test_range_parsing_is_independent_of_block_size(tmp_path, monkeypatch, block_bytes):
    rng, path = random.Random(6), tmp_path / "a.json"
    items = [
        {make_edge_case_string(rng): [make_edge_case_string(rng), {}]}
        for _ in range(40)
    ]
    size = path.write_bytes(json.dumps({"items": items}).encode())
    expected_summary = json_arrays._summarize_range(str(path), size, 100, size - 100)

    monkeypatch.setattr(json_arrays, "_BLOCK_BYTES", block_bytes)
    assert (
        json_arrays._summarize_range(str(path), size, 100, size - 100)
        == expected_summary
    )
    texts = json_arrays._extract_elements(str(path), size, 0, size, False, 0)["text"]
    assert list(map(json.loads, texts)) == items


def test_range_parsing_has_bounded_memory_overhead(tmp_path):
    path = tmp_path / "a.json"
    item = {"npi": [str(i) for i in range(300)]}
    size = path.write_bytes(json.dumps({"items": [item] * 4000}).encode())
    tracemalloc.start()
    try:
        json_arrays._summarize_range(str(path), size, 0, size)
        texts = json_arrays._extract_elements(str(path), size, 0, size, False, 0)[
            "text"
        ]
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert texts[0] == json.dumps(item) and len(texts) == 4000
    assert peak_bytes < 3 * size


def test_array_name_is_parsed_across_long_whitespace(spark, tmp_path):
    padding = " " * 5000
    (tmp_path / "a.json").write_text(
        f'{{{padding}"fir\\u0073t"{padding}:{padding}[1, 2]}}'
    )
    elements_df = split_json_arrays(spark, filesystem.list_files(spark, tmp_path))
    assert values(elements_df, "array_name", "text") == [("first", "1"), ("first", "2")]


def test_price_arrays_read_numeric_ids_as_strings_and_keep_malformed_records(
    spark, tmp_path
):
    rate = {"provider_references": [7], "negotiated_prices": [{"negotiated_rate": 5}]}
    document = {
        "in_network": [
            {"name": "", "negotiated_rates": [rate]},
            {"negotiated_rates": "none"},
        ],
        "provider_references": [
            {"provider_group_id": 7, "provider_groups": [{"npi": [12]}]}
        ],
    }
    (tmp_path / "a.json.gz").write_bytes(gzip.compress(json.dumps(document).encode()))
    arrays = read_price_arrays(spark, {"east": filesystem.list_files(spark, tmp_path)})

    select_exprs = [
        "position",
        "name",
        "negotiated_rates.provider_references",
        "isnull(malformed)",
    ]
    assert values(arrays["in_network"], *select_exprs) == [
        (0, "", [["7"]], True),
        (1, None, None, False),
    ]
    references = values(
        arrays["provider_references"], "file_name", "provider_groups.npi"
    )
    assert references == [("a.json.gz", [["12"]])]


@pytest.mark.parametrize("name", ["cut.json", "cut.json.gz"])
def test_truncated_price_file_raises(spark, tmp_path, name):
    # Deliberately corrupt the file by truncating it.
    content = b'{"in_network": [{"name": "a"}, {"name": "b"}]}'
    (tmp_path / name).write_bytes(
        (gzip.compress(content) if name.endswith(".gz") else content)[:-9]
    )
    with pytest.raises(MalformedFileError):
        read_price_arrays(spark, {"east": filesystem.list_files(spark, tmp_path)})


def test_read_rosters_selects_matching_zip_member_and_trims_fields(spark, tmp_path):
    content = ' "Lee,  Ann" \t \t007\r\n\n日本\n' + "\t" * 16
    write_zip(tmp_path / "may.v2.zip", decoy="x\n", may=content)
    records = read_rosters(spark, filesystem.list_files(spark, tmp_path))
    assert values(records.overlong, "batch_index", "record") == [(3, "\t" * 16)]
    assert values(records.rows, "file_name", "batch_index", *ROSTER_COLUMNS[:3]) == [
        ("may.v2.zip", 0, '"Lee,  Ann"', None, "007"),
        ("may.v2.zip", 1, None, None, None),
        ("may.v2.zip", 2, "日本", None, None),
    ]


def test_archive_missing_expected_member_raises(spark, tmp_path):
    write_zip(tmp_path / "june.zip", may="x\n")
    with pytest.raises(MalformedFileError, match="no member june.txt"):
        read_rosters(spark, filesystem.list_files(spark, tmp_path))
