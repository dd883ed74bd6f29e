"""Tests for the operators that handle large, skewed tables and for their query plans."""

import random
import re
import statistics
from itertools import accumulate, pairwise
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from hinterland import grow_catchments
from hinterland.operators import audits, competition, graph, growth
from hinterland.operators.graph import connected_components, summarize_forest
from hinterland.operators.joins import join_lookup, with_group_aggregates
from hinterland.operators.ordering import (
    compute_group_medians,
    with_previous_value,
    with_running_total,
)
from hinterland.queries import assignment, cleaning, inputs
from hinterland.runtime import (
    ROWS_PER_TASK,
    materialize,
    new_scratch_path,
    get_shared_dir,
)
from tests.support import (
    assert_same_rows,
    index_by_id,
    on_sphere,
    find_connected_components,
    make_places_df,
    settings,
)

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": False}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows have key 0 and a quarter have a null key."""
    key = F.expr("CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN 1 + id % 97 END")
    return spark.range(2000).withColumn("key", key)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, large_scale, skewed, how):
    lookup_df = spark.range(100).selectExpr("int(id % 50) AS key", "id AS value")
    assert_same_rows(
        join_lookup(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


def test_salting_spreads_hot_keys_across_partitions(spark, large_scale, skewed):
    with settings(spark, NO_COALESCE_SETTINGS):
        joined_df = join_lookup(skewed, spark.range(50).toDF("key"), ["key"], "left")
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 2000 and max(partition_sizes) < 500


def test_lookup_is_broadcast_only_within_size_threshold(spark, skewed, plan_of):
    def get_join_plan(text_length):
        lookup_df = spark.range(10).selectExpr(
            "id AS key", f"array(repeat('x', {text_length})) AS texts"
        )
        return plan_of(join_lookup(skewed, lookup_df, ["key"]))

    broadcast_conf = {
        "spark.hinterland.broadcastBytes": 5000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, broadcast_conf):
        assert "BroadcastHashJoin" in get_join_plan(10)
        assert "Broadcast" not in get_join_plan(1000)


def test_group_aggregates_use_window_only_when_table_fits_in_one_task(
    spark, skewed, plan_of
):
    materialized = materialize(skewed.dropna())
    window_df = with_group_aggregates(materialized, ["key"], total=F.sum("id"))
    with settings(spark, {ROWS_PER_TASK.key: 100}):
        no_window_df = with_group_aggregates(materialized, ["key"], total=F.sum("id"))
    assert "Window" in plan_of(window_df) and "Window" not in plan_of(no_window_df)
    assert_same_rows(no_window_df.select(*window_df.columns), window_df)


def test_running_totals_continue_across_partitions(spark, skewed):
    with settings(spark, NO_COALESCE_SETTINGS):
        rows = with_running_total(skewed.dropna(), ["key"], ["id"], "id").collect()
    hot_key_totals = sorted(
        (row.id, row.running_total, row.group_total) for row in rows if row.key == 0
    )
    ids = range(0, 2000, 2)
    assert hot_key_totals == [
        (i, running_total, sum(ids)) for i, running_total in zip(ids, accumulate(ids))
    ]


def test_medians_are_exact_for_small_and_large_groups(spark):
    rng = random.Random(1)
    groups = {
        n: [(rng.random(), float(rng.randrange(3))) for _ in range(n)]
        for n in range(1, 40)
    }
    df = spark.createDataFrame(
        [(n, *v) for n in groups for v in groups[n]], ["key", "a", "b"]
    )
    with settings(spark, {ROWS_PER_TASK.key: 5, **NO_COALESCE_SETTINGS}):
        medians = index_by_id(compute_group_medians(df, ["key"], ["a", "b"]), "key")
    for n, values in groups.items():
        assert medians[n] == pytest.approx(
            (n, n, *map(statistics.median, zip(*values)))
        )


def test_previous_values_cross_block_boundaries(spark, skewed):
    order_col = F.col("id")
    result_df = with_previous_value(
        skewed.where("key = 0"), ["key"], order_col, F.shiftright("id", 4), order_col
    )
    assert {r.id: r.previous for r in result_df.collect()} == {
        current_id: previous_id
        for previous_id, current_id in pairwise([None, *range(0, 2000, 2)])
    }


@pytest.mark.parametrize("rows_per_task", [0, 200, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, rows_per_task):
    rng = random.Random(2)
    edges = [
        *pairwise(range(500)),
        *((1000, leaf) for leaf in range(1001, 1300)),
        *(tuple(rng.sample(range(2000, 2400), 2)) for _ in range(200)),
    ]
    with settings(spark, {ROWS_PER_TASK.key: rows_per_task}):
        labels = connected_components(
            spark.createDataFrame(edges, "a long, b long")
        ).collect()
    assert find_connected_components(labels) == find_connected_components(edges)
    assert len({label.component for label in labels}) == len(
        find_connected_components(edges)
    )


@pytest.mark.parametrize("length", [9, 21])
def test_summarize_forest_handles_deep_chain_and_isolated_root(spark, length):
    nodes = [(0, None, 1), *((n, n - 1, 1) for n in range(1, length)), (99, None, 7)]
    forest_df = summarize_forest(
        spark.createDataFrame(nodes, "node long, parent long, weight long")
    )
    assert {
        row.node: (row.root, row.depth, row.subtree_weight)
        for row in forest_df.collect()
    } == {
        **{n: (0, n, length - n) for n in range(length)},
        99: (99, 0, 7),
    }


def test_large_forest_is_not_fully_materialized_in_every_iteration(
    spark, large_scale, monkeypatch
):
    rng = random.Random(3)
    parents = {0: None, 1: None, **{n: n - 1 for n in range(2, 34)}}
    parents |= {n: rng.randrange(n) for n in range(34, 1000)} | {1000: None}
    expected = {node: [node, 0, node] for node in parents}
    for node, summary in expected.items():
        while (ancestor := parents[summary[0]]) is not None:
            summary[:2] = ancestor, summary[1] + 1
            expected[ancestor][2] += node
    materialized_row_counts = []

    def materialize_spy(*args, **kwargs):
        materialized = materialize(*args, **kwargs)
        materialized_row_counts.append(materialized.rows)
        return materialized

    monkeypatch.setattr(graph, "materialize", materialize_spy)
    nodes = [(node, parent, node) for node, parent in parents.items()]
    forest_df = summarize_forest(
        spark.createDataFrame(nodes, "node long, parent long, weight long")
    )
    actual = index_by_id(forest_df, "node")

    assert {
        n: [row.root, row.depth, row.subtree_weight] for n, row in actual.items()
    } == expected
    assert (
        sum(row_count > 0.6 * len(nodes) for row_count in materialized_row_counts) <= 2
    )


def test_intermediate_tables_are_written_to_session_shared_dir(spark):
    materialized = materialize(spark.range(3), columnar=True)
    assert materialized.rows == 3
    assert all(
        get_shared_dir(spark).split(":")[-1] in path
        for path in materialized.frame.inputFiles()
    )


def make_session_without_checkpoints(master, configured_dir):
    session = Mock()
    session.conf.get.return_value = configured_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_shared_dir_is_optional_only_in_local_mode():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_session_without_checkpoints("yarn", None))
    assert Path(
        get_shared_dir(make_session_without_checkpoints("local[2]", None))
    ).is_dir()
    cluster_session = make_session_without_checkpoints("yarn", "hdfs:///shared/")
    assert new_scratch_path(cluster_session, "stage").startswith(
        "hdfs:///shared/stage-"
    )
    cluster_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared/"
    )


def test_cleaning_pushes_down_filters_and_avoids_shuffling_places(
    spark, data_folder, plan_of
):
    plan = plan_of(cleaning.clean_gazetteer(spark, data_folder))
    assert "EqualTo(feature_class,P)" in plan and "GreaterThan(population,0)" in plan
    assert "alternatenames" not in plan and "hashpartitioning" not in plan


def test_single_pass_assignment_with_few_hubs_avoids_shuffling_points(
    spark, data_folder, plan_of
):
    assert "hashpartitioning" not in plan_of(assignment.assign_once(spark, data_folder))


def test_anchor_audit_filters_districts_by_broadcast_join_before_any_shuffle(
    spark, data_folder, plan_of
):
    tables = inputs.read_gazetteer(spark, data_folder), inputs.cities(
        spark, data_folder
    )
    plan_tree = plan_of(audits.anchor_conflicts(*tables, copies_once=True)).partition(
        "Scan parquet"
    )[0]
    assert (
        re.findall(r"\b(?:Exchange|BroadcastHashJoin)\b", plan_tree)[-1]
        == "BroadcastHashJoin"
    )


def test_overlaps_of_densely_clustered_hubs_match_brute_force(spark, plan_of):
    rng = np.random.default_rng(4)
    populations = np.concatenate(
        [rng.integers(200_000, 400_000, 800), rng.integers(0, 9_000, 19_200)]
    )
    positions = rng.uniform(0, 0.4, (20_000, 2))
    vectors = np.array([on_sphere(*position) for position in positions])
    radii_km = 10 + 80 * (1 - np.exp(-populations[:800] / 1_443_000))
    distances = (
        2 * 6371 * np.arcsin(np.linalg.norm(vectors - hub, axis=1) / 2)
        for hub in vectors
    )
    coverage_matrix = np.array(
        [km[800:] <= radius_km for radius_km, km in zip(radii_km, distances)], float
    )

    places_df = make_places_df(
        spark, *zip(range(20_000), populations.tolist(), *positions.T.tolist())
    )
    overlaps_df = competition.find_hub_reach_overlaps(places_df)
    actual = overlaps_df.toArrow().to_pandas()

    assert not any(
        operator in plan_of(overlaps_df)
        for operator in ("CartesianProduct", "NestedLoop")
    )
    for column, weights in (("common_towns", 1), ("common_pop", populations[800:])):
        expected = np.triu(coverage_matrix * weights @ coverage_matrix.T, 1)
        assert (actual[column] == expected[actual.metro_id, actual.other_id]).all()
        assert actual[column].sum() == expected.sum()


def test_isolated_dense_hub_cluster_triggers_search_only_for_nearby_points(
    spark, monkeypatch
):
    dense_cluster = [(i, 200_000, -40.0, i / 1e4) for i in range(70)] + [
        (70, 5, -40.1),
        (71, 5, -40.5),
    ]
    chain = [(100, 200_000), (101, 150_000, 0.0, 0.15), (102, 90_000, 0.0, 0.22)]
    searched_ids = []
    original_search = growth._search_winners

    def search_spy(points, *args):
        searched_ids.append(set(index_by_id(points)))
        return original_search(points, *args)

    monkeypatch.setattr(growth, "_search_winners", search_spy)
    result = grow_catchments(make_places_df(spark, *dense_cluster, *chain))
    assert searched_ids == [{70, 71}]
    assignments = result.assignments.select(
        "geonameid", "metro_id", "iteration_captured"
    ).collect()
    assert sorted(assignments) == [(70, 0, 1), (101, 100, 1), (102, 100, 2)]
