"""Skewed joins and global ordering return correct results without concentrating rows in one partition."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id, struct

from shelfcast.operators import features, joins, ordering, profiling
from shelfcast.plans.layers import DAILY, PRODUCTS, SEGMENTS, Layers
from tests.support.compare import assert_same_rows
from tests.support.running import settings

NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def facts(spark):
    """Skewed fact table: a third of the rows have key 0 and another third have a null key."""
    return spark.range(6_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END AS key", "id"
    )


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.range(450).selectExpr("id % 400 AS key", "id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_split_join_matches_regular_join(facts, lookup, how):
    assert_same_rows(
        joins.split_join(facts, lookup, ["key"], how, hot_rows=50),
        facts.join(lookup, "key", how),
    )


def test_split_join_distributes_hot_keys_across_partitions(spark, facts, lookup):
    with settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        joined_df = joins.split_join(facts, lookup, ["key"], "left", hot_rows=50)
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_product_with_many_listings_is_distributed_across_partitions(spark):
    listings_df = spark.range(500).selectExpr(
        "1L AS product_id",
        *[f"id AS {name}" for name in features.PRODUCT_ATTRIBUTE_COLUMNS],
    )
    daily_df = (
        spark.range(200)
        .selectExpr("sign(id + 1) AS product_id", "id AS sale_date")
        .repartition("product_id")
    )
    partition_sizes = dict(
        features.with_product_attributes(daily_df, listings_df)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(partition_sizes.values()) == 100_000
        and max(partition_sizes.values()) < 25_000
    )


@pytest.mark.parametrize("much_listed", [False, True])
def test_clustered_features_are_shuffled_only_for_products_with_many_listings(
    spark, odd_source, monkeypatch, capsys, much_listed
):
    monkeypatch.setattr(
        features, "MANY_LISTINGS", 0 if much_listed else features.MANY_LISTINGS
    )
    tables = list(
        map(Layers.open(spark, odd_source).compute_once, (DAILY, PRODUCTS, SEGMENTS))
    )
    with settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        clustered_df = features.build_feature_table(*tables, clustered=True)
        cluster_key = struct("product_id", "sale_date")
        clustered_df.explain()
        partition_ranges = (
            clustered_df.groupBy(spark_partition_id())
            .agg(F.min(cluster_key), F.max(cluster_key))
            .collect()
        )
    plan = capsys.readouterr().out
    bounds = [
        bound for _, *key_range in sorted(partition_ranges) for bound in key_range
    ]
    assert (plan.index("Exchange") < plan.index("Window")) == much_listed
    assert len(partition_ranges) > 1 and bounds == sorted(bounds)
    assert_same_rows(clustered_df, features.build_feature_table(*tables))


def test_semi_and_anti_joins_are_null_safe(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "key int")
    keys_df = spark.createDataFrame([(1,), (1,), (None,)], "key int")
    assert {row.key for row in joins.semi_join(df, keys_df).collect()} == {1, None}
    assert [row.key for row in joins.anti_join(df, keys_df).collect()] == [2]


def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(spark, facts):
    keys_df = spark.createDataFrame([(1,), (1,), (None,), (-5,)], "key int")
    unmatched_df, candidates_df = joins.split_by_bloom_filter(facts, keys_df)
    assert_same_rows(unmatched_df.union(candidates_df), facts)
    assert_same_rows(candidates_df, joins.semi_join(facts, keys_df))


@pytest.mark.parametrize("groups", [[], ["key"]])
def test_running_total_across_range_partitions_matches_window_sum(spark, facts, groups):
    order_by = [expr("id % 7").desc(), col("id")]
    window = Window.partitionBy(*groups)
    expected_df = facts.withColumns(
        {
            "running_total": F.sum("id").over(window.orderBy(*order_by)),
            "grand_total": F.sum("id").over(window),
        }
    )
    with settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        assert_same_rows(
            ordering.running_total(facts, "id", order_by, groups), expected_df
        )


def test_quartiles_across_range_partitions_are_exact(spark, facts):
    df = facts.selectExpr("sqrt(id) * key AS value")
    with settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        summary = profiling.describe(df).first()
    expected = np.nanquantile(df.toPandas()["value"], [0.25, 0.5, 0.75])
    assert [summary.p25, summary.p50, summary.p75] == pytest.approx(expected)


def test_stddev_of_very_large_ids_does_not_lose_precision(spark):
    stats = profiling.profile_numeric_columns(spark.range(2**63 - 4, 2**63 - 1)).first()
    assert (stats.mean_value, stats.stddev_value) == (
        pytest.approx(2.0**63),
        pytest.approx(1),
    )
