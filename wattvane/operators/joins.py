"""Helpers for joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattvane.workspace import pin


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Materialise an aggregate before joining it on a potentially skewed key.

    Spark cannot split a skewed join if one side comes straight from an aggregation on the join key. Once that
    side is materialised, Spark knows its size: it broadcasts a small one and splits the skewed join for a large one.
    """
    return pin(aggregated)


def shuffled(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join, which can spill to disk, for a join side that grows with the data.

    Spark would otherwise rely on the compressed size and broadcast millions of city-days that fit in a few megabytes.
    """
    return rows.hint("merge")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``left.join(right, keys, how)``, but with null-safe equality on the join keys."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())
