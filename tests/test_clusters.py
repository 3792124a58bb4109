"""Test clustering and near-duplicate detection against brute-force pairwise comparison."""

import random
import re
from collections import defaultdict
from datetime import date
from itertools import combinations, pairwise
from unittest.mock import patch

import pytest

from healthfeeds.operators import components
from healthfeeds.operators.components import connected_components
from healthfeeds.operators.similarity import (
    MISS_RATE,
    compute_lsh_params,
    build_similarity_edges,
    find_similar_pairs,
)
from healthfeeds.queries.rates import provider_affiliation_clusters
from healthfeeds.queries.store import (
    master_member_index,
    near_duplicate_organizations,
    organization_duplicate_clusters,
    patient_identity_clusters,
)
from healthfeeds.queries.store_sql import MEMBER_REGISTRY_APPEND
from healthfeeds.scratch import materialize_with_count, local_table
from tests.support import assert_same_rows, read_landed_rows, run_sql, settings, values


def find_connected_components(nodes, edges) -> dict[object, set]:
    """Map each node to the set of nodes in its connected component."""
    clusters = {node: {node} for node in nodes}
    for edge in edges:
        small, large = sorted((clusters[node] for node in edge), key=len)
        if small is not large:
            large |= small
            clusters.update(dict.fromkeys(small, large))
    return clusters


def stored(data_dir, resource_type) -> dict[int, dict]:
    rows = read_landed_rows(data_dir, "stored_resources")
    return {
        row["resource_id"]: row for row in rows if row["resource_type"] == resource_type
    }


def build_expected_cluster_rows(resources, edges):
    for resource_id, cluster in find_connected_components(resources, edges).items():
        yield {
            "resource_id": resource_id,
            "tenant": resources[resource_id]["tenant"],
            "cluster_id": min(cluster),
            "cluster_size": len(cluster),
        }


def identities(patient) -> set[tuple]:
    dob_text = (patient["birth_date"] or "").strip(" \t\r\n")
    try:
        dob = (
            date.fromisoformat(dob_text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", dob_text)
            else None
        )
    except ValueError:
        dob = None
    raw_contacts = (
        (entry or {}).get("value") or "" for entry in patient["telecoms"] or []
    )
    contacts = (value.strip(" \t\r\n").lower() for value in raw_contacts)
    return {
        (patient["tenant"], dob, c)
        for c in contacts
        if dob and c.strip("0") and c != "nan"
    }


def get_expected_match_pairs(organizations) -> dict[tuple, float]:
    trigrams = {}
    for resource_id, row in sorted(organizations.items()):
        name = (row["name"] or "").lower().replace("&", "and").replace("+", "plus")
        name = re.sub("[ ,]+", " ", name).strip(" \t\r\n")
        trigrams[resource_id] = {
            (row["tenant"], name[i : i + 3]) for i in range(len(name) - 2)
        }
    pairs = combinations(
        (resource_id for resource_id in trigrams if trigrams[resource_id]), 2
    )
    scores = {
        (a, b): len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b])
        for a, b in pairs
    }
    return {pair: score for pair, score in scores.items() if score >= 0.8}


@pytest.mark.parametrize("slab_edges", [60, 10_000])
def test_connected_components_on_chain_star_and_random_edges(spark, slab_edges):
    rng = random.Random(2)
    edges = [
        *pairwise(rng.sample(range(400), 400)),
        *((1000, leaf) for leaf in range(1001, 1300)),
    ]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2200, 2400)) for _ in range(200)
    ]
    rows = (
        {"source": a, "target": b} for a, b in [*edges, *edges[:9], (7, 7), (8, None)]
    )
    labels_df = connected_components(
        local_table(spark, rows, "source long, target long"), slab_edges
    )

    actual = defaultdict(list)
    for node, component in values(labels_df):
        actual[component].append(node)
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert set(map(tuple, actual.values())) == {
        tuple(sorted(nodes)) for nodes in expected.values()
    }


def test_patient_clusters(spark, any_dir):
    patients = stored(any_dir, "Patient")
    keys = {
        resource_id: identities(patient) for resource_id, patient in patients.items()
    }
    edges = [
        (a, b) for a, b in combinations(patients, 2) if not keys[a].isdisjoint(keys[b])
    ]
    assert edges
    assert_same_rows(
        patient_identity_clusters(spark, any_dir),
        build_expected_cluster_rows(patients, edges),
    )


def test_provider_clusters(spark, any_dir):
    groups = [
        g
        for row in read_landed_rows(any_dir, "provider_refs")
        for g in row["provider_groups"] or []
        if g
    ]
    edges = {
        (("npi", npi), ("tin", g["tin"]))
        for g in groups
        for npi in g["npi"] or []
        if npi
    }
    clusters = find_connected_components(
        {node for edge in edges for node in edge},
        (edge for edge in edges if edge[1][1]),
    )
    expected = []
    for provider in {provider for provider, _ in edges}:
        npis = [identifier for kind, identifier in clusters[provider] if kind == "npi"]
        counts = {
            "npi_count": len(npis),
            "tin_count": len(clusters[provider]) - len(npis),
        }
        expected.append({"npi": provider[1], "cluster_npi": min(npis)} | counts)
    assert_same_rows(provider_affiliation_clusters(spark, any_dir), expected)


def test_near_duplicates_have_no_false_positives_and_high_recall(spark, any_dir):
    organizations = stored(any_dir, "Organization")
    expected = get_expected_match_pairs(organizations)
    rows = values(near_duplicate_organizations(spark, any_dir))
    actual = {(left, right): similarity for left, right, _, similarity in rows}

    assert len(actual) == len(rows)
    assert actual.items() <= expected.items()
    missed_scores = [expected[pair] for pair in expected.keys() - actual.keys()]
    assert 1.0 not in missed_scores
    assert len(missed_scores) <= 0.05 * sum(score < 1 for score in expected.values())
    clusters_df = organization_duplicate_clusters(spark, any_dir)
    assert_same_rows(clusters_df, build_expected_cluster_rows(organizations, actual))


def test_tiling_finds_all_pairs_with_skewed_buckets_and_duplicates(spark):
    names = ["saint example regional medical centre"] * 25
    names += [f"{names[0]} {suffix}" for suffix in range(20)] * 2 + [
        "ab",
        "ab",
        None,
        "abc",
    ]
    organizations = {i: {"tenant": "t", "name": name} for i, name in enumerate(names)}
    rows = ({"tenant": "t", "id": i, "text": name} for i, name in enumerate(names))
    names_df = local_table(spark, rows, "tenant string, id long, text string")
    actual = values(
        find_similar_pairs(names_df, ["tenant"], 0.8, tile_rows=4),
        "left_id",
        "right_id",
    )
    assert actual == sorted(get_expected_match_pairs(organizations))


def test_small_graph_converges_in_one_pass_regardless_of_partition_count(spark):
    chain_df = spark.range(300).selectExpr("id AS source", "id + 1 AS target")
    with (
        settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}),
        patch.object(
            components, "_choose_names", wraps=components._choose_names
        ) as labeling_spy,
    ):
        labels = values(connected_components(chain_df), "component")
    assert (len(labels), len(set(labels)), labeling_spy.call_count) == (301, 1, 1)
    assert connected_components(chain_df.limit(0)).isEmpty()


def test_numbered_store_names_form_one_cluster_with_sparse_edges(spark):
    name_expr = (
        "'saint example regional medical centre pharmacy and drug store no ' || id"
    )
    names_df = spark.range(2000).selectExpr(
        "'t' AS tenant", "id", f"{name_expr} AS text"
    )
    edges_df, edge_count = materialize_with_count(
        build_similarity_edges(names_df, ["tenant"], 0.8), "links"
    )
    assert edge_count < 30 * 2000
    assert values(
        connected_components(edges_df).groupBy("component").count(), "count"
    ) == [2000]


def test_master_member_has_latest_non_empty_value_per_field(spark, workspace, odd_dir):
    members_df = master_member_index(spark, odd_dir, workspace.root)
    patients = stored(odd_dir, "Patient")
    clusters = defaultdict(list)
    registry = {
        row["patient_id"]: row
        for row in run_sql(MEMBER_REGISTRY_APPEND, odd_dir).to_pylist()
    }
    crosswalk = values(workspace.member_crosswalk.read(), "patient_id", "member_id")
    clusters_df = patient_identity_clusters(spark, odd_dir)
    assert crosswalk == values(clusters_df, "resource_id", "cluster_id")
    for patient_id, member_id in crosswalk:
        clusters[member_id].append(patient_id)

    expected = []
    for member_id, patient_ids in clusters.items():
        patient_ids.sort(
            key=lambda pid: (patients[pid]["last_updated"], pid), reverse=True
        )
        member = {"member_id": member_id, "tenant": patients[member_id]["tenant"]}
        member |= {
            "patient_count": len(patient_ids),
            "latest_patient_id": patient_ids[0],
        }
        for field in ("first_name", "last_name", "email", "phone", "birth_date"):
            member[field] = next(
                (registry[pid][field] for pid in patient_ids if registry[pid][field]),
                None,
            )
        expected.append(member)
    assert_same_rows(members_df, expected)


@pytest.mark.parametrize("text_count", [0, 100, 10**9])
def test_lsh_params_bound_miss_rate_for_any_input_size(text_count):
    bands, rows_per_band = compute_lsh_params(text_count, 0.8)
    assert (1 - 0.8**rows_per_band) ** bands <= MISS_RATE
