"""Test that per-group sampling matches a full sort without ranking a whole group in one task."""

from collections import Counter

from healthfeeds.llm.sampling import sample_per_group, prefilter_sample
from tests.support import collect_records, values

LANGUAGES = "CASE WHEN id < 5 THEN 'rare' WHEN id < 10 THEN NULL ELSE 'hot' END AS lang"


def test_sample_per_group_selects_lowest_hashes(spark):
    df = spark.range(30_000, numPartitions=7).selectExpr("id AS doc_id", LANGUAGES)
    hashed_ids = values(df.filter("lang = 'hot'"), "xxhash64(doc_id)", "doc_id")
    expected = sorted([*range(5), *(doc_id for _, doc_id in sorted(hashed_ids)[:100])])
    assert values(sample_per_group(df, ["lang"], 100), "doc_id") == expected


def test_prefilter_downsamples_hot_key_before_ranking(spark):
    df = spark.range(30_000).selectExpr("id AS doc_id", LANGUAGES)
    group_sizes = Counter(
        row["lang"] for row in collect_records(prefilter_sample(df, ["lang"], 100))
    )
    assert group_sizes.keys() == {"rare", "hot"}
    assert group_sizes["rare"] == 5 and 100 <= group_sizes["hot"] < 250
