"""Test operators for skewed and large inputs against brute-force results, and check their plans."""

import random
import re
from datetime import date
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from loanlake.analytics.reports import compute_region_share_for_year
from loanlake.jobs.formats import bucket_by_row_id
from loanlake.operators.cleaning import clean
from loanlake.operators.graphs import connected_components, page_rank, propagate_mass
from loanlake.operators.sizing import repartition_small_input, estimate_input_bytes
from loanlake.operators.skew import join_lookup, with_group_aggregates
from loanlake.plans import exposure, reports
from loanlake.plans.reports_sql import CLEAN_STATEMENTS
from loanlake.sources.tables import read_history, read_lookups
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.local_spark import get_physical_plan
from tests.rows import FEB, JAN, raw, values


def largest_task_share(df) -> float:
    partition_sizes = [
        row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def without_broadcast(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows have key 0 and a few have a null key."""
    return spark.range(20_000).selectExpr(
        "id", "nullif(if(id % 2 = 0, 0, id % 500), 7) AS key"
    )


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_key", ["0", "499", "NULL"])
def test_salted_join_distributes_duplicate_rows(spark, without_broadcast, how, hot_key):
    df = spark.range(0, 20_000, 1, 32).selectExpr(
        f"if(id % 2 = 0, {hot_key}, id % 500) AS key"
    )
    lookup_df = spark.range(400).selectExpr("id AS key", "id * 2 AS found")
    joined_df = join_lookup(df, lookup_df, ["key"], how)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert largest_task_share(joined_df) * joined_df.count() < 0.25 * 20_000
    assert_same_rows(joined_df.collect(), df.join(lookup_df, "key", how).collect())


def test_salted_join_distributes_duplicate_rows_by_source_file(
    spark, folder, without_broadcast
):
    source_df = spark.range(0, 20_000, 1, 64).selectExpr(
        "0L AS key", "'mine' AS _metadata"
    )
    source_df.write.parquet((folder / "rows").path)
    lookup_df = spark.range(400).selectExpr("id AS key", "id + 7 AS found")
    joined_df = join_lookup(
        spark.read.parquet((folder / "rows").path), lookup_df, ["key"]
    )
    assert largest_task_share(joined_df) < 0.5
    assert joined_df.collect() == [(0, "mine", 7)] * 20_000


def test_join_lookup_matches_narrower_key_type(spark, skewed, without_broadcast):
    lookup_df = spark.range(400).selectExpr("int(id) AS key")
    matched_df = join_lookup(skewed, lookup_df, ["key"], "left_semi")
    assert matched_df.count() == skewed.filter("key < 400").count()


def test_group_aggregates_match_window_and_distribute_hot_key(
    skewed, without_broadcast
):
    aggregates = {"size": (F.sum, F.lit(1)), "low": (F.min, F.col("id"))}
    actual_df = with_group_aggregates(skewed, ["key"], ["id"], **aggregates)
    window = Window.partitionBy("key")
    expected_df = skewed.select(
        "*", F.count("*").over(window), F.min("id").over(window)
    )
    assert largest_task_share(actual_df) < 0.25
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_cleaning_with_salted_lookups_matches_sql(
    spark, awkward_data, without_broadcast
):
    cleaned_df = reports.clean_statements(spark, awkward_data)
    assert "Broadcast" not in get_physical_plan(cleaned_df)
    assert_matches_sql(cleaned_df, CLEAN_STATEMENTS, awkward_data)


def test_filter_is_pushed_down_through_salted_lookup(spark, configure, large_data):
    history_df = read_history(spark, large_data)
    lookups = read_lookups(spark, large_data)

    def get_cancelled_statements():
        return clean(history_df, lookups).filter("loan_status = 'Fully Cancelled'")

    expected = get_cancelled_statements().collect()
    configure("spark.sql.maxMetadataStringLength", "2000")
    configure(
        "spark.sql.autoBroadcastJoinThreshold", estimate_input_bytes(lookups.countries)
    )
    plan = get_physical_plan(get_cancelled_statements())
    assert "_salt" in plan
    assert re.search(r"PushedFilters: .*EqualTo\(loan_status,Fully Cancelled\)", plan)
    assert expected
    assert_same_rows(get_cancelled_statements().collect(), expected)


def test_cleaning_broadcasts_small_lookups(spark, sample_data):
    plan = get_physical_plan(reports.clean_statements(spark, sample_data))
    assert plan.count("BroadcastHashJoin") == 3 and "SortMergeJoin" not in plan


def test_report_prunes_columns_and_pushes_down_filter(spark, configure, sample_data):
    configure("spark.sql.maxMetadataStringLength", "2000")
    plan = get_physical_plan(reports.country_project_counts(spark, sample_data))
    scanned_columns = set(
        re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1])
    )
    assert scanned_columns == {"country", "loan_type", "loan_status", "project_name"}
    assert "EqualTo(country,India)" in re.search(r"PushedFilters: (.*)", plan)[1]


def test_top_borrowers_applies_group_limit_before_shuffle(spark, sample_data):
    plan = get_physical_plan(exposure.top_borrowers_per_country(spark, sample_data))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_repartitions_only_medium_sized_input(spark, large_data):
    tiny_df = spark.range(10)
    huge_df = spark.range(10**12)
    assert (
        repartition_small_input(tiny_df) is tiny_df
        and repartition_small_input(huge_df) is huge_df
    )
    if spark.sparkContext.defaultParallelism > 1:
        assert (
            largest_task_share(repartition_small_input(read_history(spark, large_data)))
            < 0.6
        )


def test_region_share_pushes_down_date_filter_and_deduplicates_loans(spark, folder):
    monthly_records = [
        {"end_of_period": period, "region": "a", "orig_prin_amount": 1.0}
        for period in (JAN, FEB)
    ]
    other_loan = {"loan_number": "L2", "region": "b", "orig_prin_amount": 3.0}
    prior_year_loan = other_loan | {
        "loan_number": "L3",
        "end_of_period": date(2019, 12, 31),
    }
    raw(spark, *monthly_records, other_loan, other_loan, prior_year_loan).write.parquet(
        (folder / "rows").path
    )
    shares_df = compute_region_share_for_year(
        spark.read.parquet((folder / "rows").path)
    )
    assert shares_df.collect() == [("B", 3, 75), ("A", 1, 25)]
    plan = spark._jvm.PythonSQLUtils.explainString(
        shares_df._jdf.queryExecution(), "formatted"
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(end_of_period,2020-01-01", plan
    )


def test_bucket_by_row_id_writes_one_file_per_bucket_per_task(spark, folder):
    df = spark.range(0, 4000, 1, 40).selectExpr("string(id) AS country")
    bucketed_df = bucket_by_row_id(df, "by_split", folder / "table", buckets=2)
    assert len(bucketed_df.inputFiles()) == 2 * 40


def test_connected_components_handles_long_chains_stars_and_random_edges(spark):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(600)] + [
        (1000, n) for n in range(10_000, 13_000)
    ]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)
    ]
    component_by_node: dict[int, set] = {}
    for src, dst in edges:
        if src != dst:
            merged = component_by_node.get(src, {src}) | component_by_node.get(
                dst, {dst}
            )
            component_by_node |= dict.fromkeys(merged, merged)
    labels_df = connected_components(
        spark.createDataFrame(edges + [(5000, 5000)], "a int, b int")
    )
    actual = labels_df.groupBy("component").agg(F.collect_list("node")).collect()
    assert sorted(sorted(row[1]) for row in actual) == sorted(
        map(sorted, set(map(frozenset, component_by_node.values())))
    )


def test_propagate_mass_returns_mass_at_each_step(spark):
    initial_df = spark.createDataFrame(
        [("a", 8), ("b", 0), ("c", 0), ("d", 1)], ["node", "mass"]
    )
    transitions = [("a", "b", 0.5), ("a", "a", 0.5), ("b", "c", 1.0)]
    actual_df = propagate_mass(
        initial_df, spark.createDataFrame(transitions, ["source", "target", "share"]), 2
    )
    expected = {"a": [8, 4, 2], "b": [0, 4, 2], "c": [0, 0, 4], "d": [1, 0, 0]}
    assert dict(actual_df.collect()) == expected


@pytest.mark.parametrize("iterations", [0, 1, 8])
def test_page_rank_equals_power_iteration(spark, without_broadcast, iterations):
    num_nodes, rng = 12, np.random.default_rng(3)
    weights = rng.random((num_nodes, num_nodes)) * (
        rng.random((num_nodes, num_nodes)) < 0.3
    )
    weights[:3], weights[5] = 0, 1
    edges = [
        (int(src), int(dst), float(weights[src, dst]))
        for src, dst in zip(*weights.nonzero())
    ]
    transition_matrix = np.where(weights.sum(axis=1, keepdims=True) > 0, weights, 1.0)
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(iterations):
        scores = 0.85 * scores @ transition_matrix + 0.15 / num_nodes
    edges_df = spark.createDataFrame(edges, "source int, target int, weight double")
    assert_same_rows(
        page_rank(edges_df, iterations, 0.85).collect(), enumerate(scores.tolist())
    )


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, 1):
            substitution_cost = prev_row[j - 1] + (left_char != right_char)
            row.append(min(prev_row[j] + 1, row[-1] + 1, substitution_cost))
    return row[-1]
