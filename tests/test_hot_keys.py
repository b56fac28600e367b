from __future__ import annotations

from shelfcast.operators import joins


def test_counts_keys_only_in_oversized_buckets_and_isolates_hot_keys(
    spark, monkeypatch
):
    def spy_materialized(df):
        materialized_dfs.append(original_materialized(df))
        return materialized_dfs[-1]

    materialized_dfs = []
    original_materialized = joins.materialized
    monkeypatch.setattr(joins, "materialized", spy_materialized)
    monkeypatch.setattr(joins, "_COUNT_SLOTS", 4)
    uniform_df = spark.range(1_000)
    skewed_df = spark.range(1_500).selectExpr("least(id, 999) AS id")
    assert joins.build_hot_key_filter(uniform_df, ["id"], hot_rows=500) is None
    hot_key_filter = joins.build_hot_key_filter(skewed_df, ["id"], hot_rows=500)
    assert (
        hot_key_filter(skewed_df, hot=True).count(),
        hot_key_filter(skewed_df, hot=False).count(),
    ) == (501, 999)
    assert joins.build_hot_key_filter(skewed_df, ["id"], hot_rows=501) is None
    actual = [(*df.columns, df.count()) for df in materialized_dfs]
    assert actual == [
        ("_slot", 0),
        ("_slot", 1),
        ("_hot", 1),
        ("_slot", 1),
        ("_hot", 0),
    ]
