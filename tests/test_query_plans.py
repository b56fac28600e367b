"""Tests for the physical plans of the highest-volume queries."""

from __future__ import annotations

import re

import pytest
from shelfcast.operators import rollups
from shelfcast.operators.quality import reconcile
from shelfcast.plans import analysis, build, lookups, quality
from shelfcast.plans.layers import (
    CLEAN_PRODUCTS,
    CLEAN_SALES,
    DAILY,
    DAILY_CITY,
    FEATURES,
    PRICES,
    SEGMENTS,
    Layers,
)
from shelfcast.session import materialized
from shelfcast.streaming import order_lines
from tests.support.compare import assert_same_rows, run_reference_sql
from tests.support.running import settings


@pytest.fixture
def plan(spark, capsys):
    def get_plan_text(df) -> str:
        with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain()
        return capsys.readouterr().out

    return get_plan_text


@pytest.fixture(scope="module")
def layers(spark, small_source) -> Layers:
    return Layers.open(spark, small_source)


def test_scan_uses_predicate_pushdown_and_column_pruning(plan, layers):
    plan_text = plan(layers[CLEAN_SALES].select("product_id", "quantity"))
    assert re.search(r"PushedFilters: .*GreaterThan\(procured_quantity,0\)", plan_text)
    assert "city_name" not in plan_text and "Exchange" not in plan_text


@pytest.mark.parametrize(
    ("table", "distinct_counts"), [(PRICES, 0), (DAILY_CITY, 2), (DAILY, 3)]
)
def test_rollup_shuffles_once_for_sums_and_twice_per_distinct_count(
    plan, layers, table, distinct_counts
):
    plan_text = plan(layers[table])
    assert plan_text.count("Exchange") == 1 + 2 * distinct_counts
    assert "Expand" not in plan_text


@pytest.mark.parametrize("rollup", [rollups.sales_daily, rollups.sales_daily_city])
def test_full_rollup_uses_single_shuffle(plan, layers, rollup):
    assert plan(rollup(layers[CLEAN_SALES], whole=True)).count("Exchange") == 1


@pytest.mark.parametrize("rollup", [rollups.sales_daily, rollups.sales_daily_city])
def test_full_rollup_groups_by_product_first_and_preserves_column_order(
    plan, layers, rollup
):
    rollup_df = rollup(layers[CLEAN_SALES], whole=True)
    assert set(re.findall(r"keys=\[(\w+)#", plan(rollup_df))) == {"product_id"}
    assert rollup_df.columns == rollup(layers[CLEAN_SALES]).columns


@pytest.mark.parametrize("job", [build.core_sales_daily, build.core_sales_daily_city])
@pytest.mark.usefixtures("nothing_is_small")
def test_stored_rollups_match_reference_with_skewed_days(
    spark, odd_source, monkeypatch, job
):
    monkeypatch.setattr(rollups, "GATHERED_LINES", 1)
    assert_same_rows(
        job(spark, odd_source), run_reference_sql(job.__name__, odd_source)
    )


def test_history_features_share_one_sort_and_avoid_single_partition_cross_joins_and_python_udfs(
    plan, layers
):
    plan_text = plan(layers[FEATURES])
    assert (
        len(re.findall(r"Sort \[product_id#\w+ ASC NULLS FIRST, sale_date", plan_text))
        == 1
    )
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan_text)


def test_reconciliation_does_not_shuffle_by_product(plan, layers):
    staged_df, products_df, daily_df = (
        materialized(layers[name]) for name in (CLEAN_SALES, CLEAN_PRODUCTS, DAILY)
    )
    plan_text = plan(
        reconcile(
            layers.raw("raw_sales"),
            staged_df,
            products_df,
            daily_df,
            daily_df,
            daily_df,
        )
    )
    assert not re.search(r"hashpartitioning\([^)]*product_id", plan_text)


@pytest.mark.parametrize(
    "job",
    [
        build.ml_features,
        quality.repaired_sales,
        quality.orphan_sales,
        quality.repair_brand_manufacturer,
        analysis.category_performance_rollup,
        lookups.segment_lookup,
        order_lines.stream_product_state,
    ],
)
@pytest.mark.usefixtures("nothing_is_small")
def test_results_match_reference_without_small_table_optimizations(
    spark, odd_source, job
):
    assert_same_rows(
        job(spark, odd_source), run_reference_sql(job.__name__, odd_source)
    )
