"""Tests for patching JSON text in place and for extracting and remapping its references."""

import json

import pytest
from hypothesis import strategies as st
from pyspark.sql.functions import create_map, lit
from healthfeeds.functions.references import (
    remap_references,
    references,
    unlink_references,
)
from healthfeeds.scratch import local_table
from tests.support import values

SPECIAL_CHAR_TEXT = st.text('a"\\[]{},: \né', max_size=5)
ANY_JSON = st.recursive(
    st.none() | st.booleans() | st.integers() | SPECIAL_CHAR_TEXT,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(SPECIAL_CHAR_TEXT, children, max_size=3),
    max_leaves=8,
)


def test_extracts_and_remaps_only_valid_relative_references(spark):
    template = (
        r'{"note":"see \"reference\":\"Goal/1\"","x\"reference":"Goal/1","reference" : "%s",'
        r'"deep":[{"reference":"%s/_history/2"},{"reference":"Goal/12"},{"reference":"#1"},'
        r'{"reference":"https://a.example/Goal/1"}],"n":1.50}'
    )
    df = local_table(
        spark, [{"text": template % (r"Goal\/1", "Goal/1")}], "text string"
    )
    reference_map = create_map(lit("Goal/1"), lit("Goal/$1"))
    remaining_refs = references(unlink_references("text"))
    result_df = df.select(
        references("text"), remap_references("text", reference_map), remaining_refs
    )
    assert values(result_df) == [
        (["Goal/1", "Goal/12"], template % ("Goal/$1", "Goal/$1"), [])
    ]
