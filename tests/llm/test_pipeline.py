"""Test pipeline stages on injected bad documents, and every operator on an empty table."""

from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from healthfeeds.llm import queries
from healthfeeds.llm.storage import store
from healthfeeds.scratch import local_table, get_checkpoint_folder
from tests.llm.corpora import make_documents, generate_text
from tests.support import collect_records, values

BENCHMARK_ITEM = generate_text(1000, 25)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    """Create a data directory with one benchmark item and empty documents and labels tables."""
    folder = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": make_documents(spark, []),
        "labels": local_table(spark, [], "doc_id bigint, quality int, toxic int"),
        "benchmark": local_table(
            spark, [{"item_id": 0, "text": BENCHMARK_ITEM}], "item_id int, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_each_stage_drops_only_expected_documents(spark, corpus_dir):
    clean = [
        generate_text(0, 20_000),
        *(generate_text(seed, 150) for seed in range(1, 60)),
    ]
    injected = [None, "1 2 3", "καλημέρα κόσμε " * 40, clean[1], clean[0] + " ka"]
    injected.append(f"{generate_text(70, 50)} {BENCHMARK_ITEM}")
    rows = [{"text": text, "lang": "aa", "source": "web"} for text in clean]
    docs = original = make_documents(spark, [*rows, *injected])

    remaining_ids = set(range(66))
    *filters, (_, mix) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        filters, [{60, 61, 62}, {63}, {64}, {65}], strict=True
    ):
        docs = store(stage(spark, docs, corpus_dir), name)
        remaining_ids = remaining_ids - dropped_ids
        assert docs.dtypes == original.dtypes
        assert values(docs, "doc_id") == sorted(remaining_ids)

    mixed = collect_records(mix(spark, docs, corpus_dir))
    copy_counts = Counter(row["doc_id"] for row in mixed)
    assert set(copy_counts) == remaining_ids and set(copy_counts.values()) == {1, 2}
    assert all(
        row["text"] == clean[row["doc_id"]] and row["copies"] == "mine" for row in mixed
    )


def test_pipeline_cleans_up_intermediate_checkpoints(spark, corpus_dir):
    checkpoint_dir = Path(get_checkpoint_folder(spark))
    existing_paths = set(checkpoint_dir.iterdir())
    assert corpus_pipeline.run(spark, corpus_dir).collect() == []
    (output_path,) = set(checkpoint_dir.iterdir()) - existing_paths
    assert output_path.name.startswith("source_mixing")


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_scores,
        queries.language_id,
        queries.cross_entropy_scores,
        queries.exact_dedup,
        queries.suffix_array_dedup,
        queries.benchmark_leaks,
        queries.simhash_dedup,
        queries.substring_dedup,
        queries.source_mix,
        queries.toxicity_scores,
        queries.phrase_collocations,
        queries.filter_interactions,
    ],
)
def test_empty_input_returns_no_rows(spark, corpus_dir, query):
    assert query(spark, corpus_dir).collect() == []
