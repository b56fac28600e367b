"""Compare sketch estimates with exact results on edge-case data and on groups that exceed sketch capacity."""

from __future__ import annotations

from datetime import timedelta

import pytest

from shelfcast.operators import sketches
from shelfcast.plans import approximate
from tests.support.compare import (
    assert_same_frames,
    read_input_table,
    run_reference_sql_as_pandas,
)
from tests.support.running import run_jobs_concurrently
from tests.support.tables import make_daily_facts


@pytest.fixture(scope="module", params=["odd_source", "small_source"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, source):
    return run_jobs_concurrently(
        spark,
        source,
        approximate.approx_daily_reach,
        approximate.approx_category_reach,
        approximate.approx_sales_quantiles,
        approximate.approx_abc_classes,
    )


def assert_classes_within_tolerance(classes) -> None:
    """Assert each ABC class is valid for some product with equal revenue, within 0.5 percentage points of the cutoffs."""
    ranked = classes.sort_values("total_revenue", ascending=False)
    assert ranked["abc_class"].is_monotonic_increasing
    revenue = ranked["total_revenue"]
    cumulative_shares = (revenue.cumsum() / revenue.sum()).fillna(1).groupby(revenue)
    assert (
        cumulative_shares.transform("min")
        <= ranked["abc_class"].map({"A": 0.805, "B": 0.955, "C": 2})
    ).all()
    assert (
        cumulative_shares.transform("max")
        > ranked["abc_class"].map({"A": 0, "B": 0.795, "C": 0.945})
    ).all()


def test_daily_distinct_counts_are_exact_at_low_cardinality(results, source):
    exact = run_reference_sql_as_pandas("core_sales_daily", source)
    exact = exact.rename(
        columns={"num_orders": "approx_orders", "num_customers": "approx_customers"}
    )
    assert_same_frames(results["approx_daily_reach"].drop(columns="line_count"), exact)


def test_high_cardinality_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    constant_exprs = [
        "DATE '2023-01-01' AS sale_date",
        "1 AS product_id",
        "1 AS quantity",
        "int(NULL) AS customer_key",
    ]
    sales_df = spark.range(200_000).selectExpr("id AS order_id", *constant_exprs)
    original, duplicated = (
        sketches.estimate_daily_distinct_counts(df).first()
        for df in (sales_df, sales_df.union(sales_df.repartition(3)))
    )
    assert (
        original.approx_orders
        == duplicated.approx_orders
        == pytest.approx(200_000, rel=0.05)
    )
    assert (original.approx_customers, duplicated.line_count) == (0, 400_000)


def test_rolling_distinct_customers_per_category_are_within_tolerance(results, source):
    products = run_reference_sql_as_pandas("dedupe_product_master", source)[
        ["product_id", "l1_category_id"]
    ].dropna()
    sales = run_reference_sql_as_pandas("stage_sales", source).merge(products)
    counts = sales.groupby(["l1_category_id", "sale_date"]).size()
    estimates = results["approx_category_reach"].set_index(
        ["l1_category_id", "sale_date"]
    )
    assert estimates["line_count"].to_dict() == counts.to_dict()
    for (category, day), row in estimates[::5].iterrows():
        category_sales = sales[sales["l1_category_id"] == category]
        for window_days in (7, 30):
            exact = category_sales[
                category_sales["sale_date"].between(
                    day - timedelta(window_days - 1), day
                )
            ]["customer_key"].nunique()
            assert row[f"customers_{window_days}d"] == pytest.approx(
                exact, rel=0.05, abs=2
            )


def test_percentiles_are_within_rank_error(results, source):
    raw_sales = read_input_table(source, "raw_sales").to_pandas()
    assert len(results["approx_sales_quantiles"]) == 28
    for column, percentile, count, estimate in results[
        "approx_sales_quantiles"
    ].itertuples(index=False):
        values = raw_sales[column].dropna().astype(float)
        assert count == len(values)
        assert (values < estimate).sum() <= (percentile / 100 + 0.002) * count + 1
        assert (values <= estimate).sum() >= (percentile / 100 - 0.002) * count - 1


def test_approximate_abc_classes_are_within_tolerance(results, source):
    classes = results["approx_abc_classes"]
    assert_same_frames(
        classes.drop(columns="abc_class"),
        run_reference_sql_as_pandas("abc_xyz_segments", source),
    )
    assert_classes_within_tolerance(classes)


@pytest.mark.parametrize(
    "revenues",
    [
        [100 + i / 1e4 for i in range(2_000)],
        [5] * 100,
        [96, 4],
        [80, 15, 5],
        [7],
        [0, 0],
    ],
    ids=["nearly equal", "equal", "giant", "on the borders", "alone", "no revenue"],
)
def test_approximate_abc_classes_handle_edge_case_revenues(spark, revenues):
    daily_df = make_daily_facts(
        spark, [(product, 0, 1, revenue) for product, revenue in enumerate(revenues)]
    )
    assert_classes_within_tolerance(
        sketches.classify_abc_by_cutoffs(daily_df).toPandas()
    )
