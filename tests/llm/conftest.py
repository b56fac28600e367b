from __future__ import annotations

import pytest

from shelfcast.llm import tables

pytest.register_assert_rewrite("tests.llm.corpus")


@pytest.fixture
def everything_is_hot(monkeypatch) -> None:
    """Force joins to salt their keys as they do for heavily skewed data."""
    monkeypatch.setattr(tables, "LANE_ROWS", 2)
