"""Test that ranks and quantiles match whether a group is sorted in one partition or range-partitioned."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.building import day, table, to_sorted_tuples
from wattvane.operators import ordering
from wattvane.operators.selection import first_rows_per_site


@pytest.fixture(scope="module")
def sliced(spark):
    """Return a session where groups over 100 rows are oversized and span multiple uncoalesced range partitions."""
    session = spark.newSession()
    session.conf.set(ordering.MAX_GROUP_ROWS_SETTING, "100")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="module")
def values():
    rng = np.random.default_rng(1)
    keys = ["hot"] * 700 + [None] * 301 + ["small"] * 40 + ["single"]
    numbers = np.where(
        rng.random(len(keys)) < 0.3, 7.0, rng.integers(-300, 300, len(keys))
    )
    return pd.DataFrame(
        {"key": keys, "id": rng.permutation(len(keys)), "value": numbers}
    )


def test_group_operations_match_pandas(sliced, values):
    used_ops_types = []

    def add_group_stats(df, ops):
        used_ops_types.append(type(ops))
        df = ops.for_reuse(
            ops.with_mid_rank(ops.with_count(df, "size"), "value", "rank")
        )
        df = ops.numbered(
            ops.with_median(df, "value", "median"), ["value", "id"], "place"
        )
        return ops.with_neighbour(df, "place", "id", -1, "previous")

    actual = ordering.apply_to_ordered_groups(
        sliced.createDataFrame(values), ["key"], add_group_stats
    ).toPandas()
    expected = values.sort_values(["value", "id"])
    groups = expected.groupby("key", dropna=False)
    expected = expected.assign(
        size=groups["value"].transform("size"),
        rank=groups["value"].rank(),
        median=groups["value"].transform("median"),
        place=groups.cumcount() + 1,
        previous=groups["id"].shift(),
    )
    assert used_ops_types == [ordering.GroupOps, ordering.OversizedGroupOps]
    for column in ("size", "rank", "median", "place", "previous"):
        np.testing.assert_array_equal(
            actual.sort_values("id")[column], expected.sort_values("id")[column]
        )


def test_quantiles_match_pandas_when_oversized_group_count_exceeds_limit(
    sliced, values, monkeypatch
):
    monkeypatch.setattr(ordering, "MAX_LISTED_GROUPS", 1)
    quantiles_df = ordering.exact_quantiles(
        sliced.createDataFrame(values), ["key"], "value", {"q": 0.95}
    )
    expected = values.fillna("null").groupby("key")["value"].quantile(0.95).to_dict()
    assert {
        key or "null": q for key, q in to_sorted_tuples(quantiles_df)
    } == pytest.approx(expected)


def test_global_quantiles_match_numpy(sliced, values):
    probabilities = {"least": 0.0, "low": 0.013, "median": 0.5, "greatest": 1.0}
    quantiles = ordering.exact_quantiles(
        sliced.createDataFrame(values), [], "value", probabilities
    ).first()
    assert list(quantiles) == pytest.approx(
        np.quantile(values["value"], list(probabilities.values()))
    )


def test_running_total_continues_across_range_partitions(sliced):
    totals_df = ordering.with_running_total(
        sliced.range(500).repartition(5), [], ["id"], F.col("id"), "total"
    )
    assert to_sorted_tuples(totals_df) == [(n, n * (n + 1) // 2) for n in range(500)]


def test_paginates_within_single_skewed_date(sliced):
    rows = [("A", day(2), seq) for seq in range(300)] + [
        ("A", day(1), 900),
        ("A", None, -1),
        ("B", day(1), 901),
    ]
    page_df = first_rows_per_site(
        table(sliced, "energy_days", "city obs_date seq", *rows), length=2, offset=2
    )
    assert to_sorted_tuples(page_df, "city row_no seq") == [("A", 3, 1), ("A", 4, 2)]


def test_sorts_by_key_and_custom_category_order(spark):
    df = table(spark, "sites", "city", ("b",), ("c",), ("a",))
    assert [row.city for row in ordering.sort_keys(df, "city").collect()] == [
        "a",
        "b",
        "c",
    ]
    assert [
        row.city for row in ordering.sort_categories(df, "city", "cab").collect()
    ] == ["c", "a", "b"]
