"""Row-level validation rules. Each is a SQL predicate that valid rows satisfy, named after the violation it detects."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def passes_sql(rules: Mapping[str, str]) -> str:
    """Build a predicate that is true if the row passes every rule, and false or null otherwise.

    When used as a filter, it is pushed down to the Parquet scan.
    """
    return "(" + " AND ".join(f"({condition})" for condition in rules.values()) + ")"


def fails_sql(rules: Mapping[str, str]) -> str:
    """Build a predicate that is true if the row fails any rule, treating a null result as a failure."""
    return f"({passes_sql(rules)} IS NOT TRUE)"


def failed_rule_names(rules: Mapping[str, str]) -> Column:
    """Return an array of the names of the rules that the row fails."""
    name_exprs = ", ".join(
        f"if({condition}, NULL, '{name}')" for name, condition in rules.items()
    )
    return expr(f"array_compact(array({name_exprs}))")
