from __future__ import annotations

import pytest

from shelfcast.models.dataset import MODELLING_COLUMNS
from shelfcast.plans import layers, lookups


@pytest.fixture
def set_aside(monkeypatch) -> list[list[str]]:
    """Record the columns of each intermediate layer table that a job materializes."""

    def materialized_spy(df):
        recorded_columns.append(df.columns)
        return original_materialized(df)

    recorded_columns = []
    original_materialized = layers.materialized
    monkeypatch.setattr(layers, "materialized", materialized_spy)
    return recorded_columns


def test_forecast_lookup_materializes_features_but_not_daily_facts(
    spark, empty_source, set_aside
):
    assert lookups.forecast_lookup(spark, empty_source).isEmpty()
    assert set_aside == [MODELLING_COLUMNS]
