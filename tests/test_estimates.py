"""Tests that sketches and samples stay within their documented error bounds."""

import numpy as np
import pytest

from tests.building import to_sorted_tuples
from tests.comparing import connect_duckdb
from wattvane.operators import correlation, sketches
from wattvane.plans.archives_sql import EXACT_COVERAGE_COUNTS
from wattvane.plans.common_sql import PAIRS
from wattvane.sources.catalog import Catalog


@pytest.fixture(params=["sample", "awkward"])
def folder(request, sample_data, awkward_folder):
    return sample_data / "sf0.01" if request.param == "sample" else awkward_folder


def test_quantiles_are_observed_values_within_rank_error(spark, folder):
    energy = Catalog(spark, folder).energy
    demand_pdf = (
        energy.select("city", "type_code", "demand").toArrow().to_pandas().dropna()
    )
    groups = {
        key: np.sort(values)
        for key, values in demand_pdf.groupby(["city", "type_code"])["demand"]
    }
    groups |= {
        (None, key): np.sort(values)
        for key, values in demand_pdf.groupby("type_code")["demand"]
    }
    quantiles = sketches.demand_quantiles(energy.repartition(5)).collect()
    assert len(quantiles) == len(groups) * len(sketches.QUANTILE_PERCENTS)
    for row in quantiles:
        values = groups[row.city, row.type_code]
        lower_rank, upper_rank = (
            np.searchsorted(values, row.demand, side) for side in ("left", "right")
        )
        assert row.value_count == len(values) and lower_rank < upper_rank
        assert (
            lower_rank - 1 - 0.002 * len(values)
            <= row.pct / 100 * len(values)
            <= upper_rank + 1 + 0.002 * len(values)
        )


def test_merged_sketches_approximate_exact_distinct_counts(spark, folder):
    tables = Catalog(spark, folder)
    first, second = (
        sketches.coverage_summaries(
            tables.energy.where(f"pmod(seq, 2) = {half}"), tables.sites
        )
        for half in (0, 1)
    )
    estimates = {
        row[:3]: row[3:]
        for row in to_sorted_tuples(sketches.coverage_counts(first.unionByName(second)))
    }
    with connect_duckdb(folder) as connection:
        exact = {
            row[:3]: row[3:] for row in connection.sql(EXACT_COVERAGE_COUNTS).fetchall()
        }
    assert estimates.keys() == exact.keys()
    for group, (row_count, *distinct_counts) in exact.items():
        assert estimates[group][0] == row_count
        assert list(estimates[group][1:]) == pytest.approx(distinct_counts, rel=0.03)


def test_scatter_sample_is_unbiased_and_stable_after_undersampling_and_repartitioning(
    spark, folder, monkeypatch
):
    tables = Catalog(spark, folder)
    sample = correlation.scatter_sample(tables.weather, tables.energy)
    sample_pdf = sample.toArrow().to_pandas().sort_values("seq")
    with connect_duckdb(folder) as connection:
        points = connection.sql(
            f"WITH {PAIRS} SELECT city, seq, tmax, demand FROM points"
        ).df()
    sizes = points.groupby("city")["seq"].transform("size")
    points = points.assign(
        n=sizes, place=(points.groupby("city")["seq"].rank() - 0.5) / sizes
    )
    matched = sample_pdf.merge(
        points, on=["city", "seq", "tmax", "demand"], validate="1:1"
    )
    assert (
        matched.groupby("city").size().to_dict()
        == points.groupby("city").size().clip(upper=200).to_dict()
    )
    assert (sample_pdf["sample_no"] == sample_pdf.groupby("city").cumcount() + 1).all()
    assert (matched["weight"] == matched["n"] / matched["n"].clip(upper=200)).all()
    assert abs(matched["place"].mean() - 0.5) < 1 / np.sqrt(len(matched))

    monkeypatch.setattr(correlation, "CONTENDERS_PER_PLACE", 0.9)
    rerun = correlation.scatter_sample(tables.weather, tables.energy.repartition(7))
    assert [seq for (seq,) in to_sorted_tuples(rerun, "seq")] == sample_pdf[
        "seq"
    ].tolist()
