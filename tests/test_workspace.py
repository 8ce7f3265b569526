"""Tests for materializing intermediate results in the cluster's configured shared folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from wattvane.errors import ConfigurationError
from wattvane.workspace import (
    SHARED_FOLDER_SETTING,
    pin,
    pin_result,
    releasing_pins,
    run_concurrently,
    get_shared_folder,
)


def test_pinned_dataframe_is_read_from_shared_folder(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(SHARED_FOLDER_SETTING, str(tmp_path))
    pinned_df = pin(session.range(5))
    assert pinned_df.count() == 5
    assert all(str(tmp_path) in path for path in pinned_df.inputFiles())


def test_scope_releases_only_its_own_pins_across_threads(spark):
    def is_materialized(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).exists()

    def build_result():
        intermediate_dfs.extend(
            run_concurrently(
                spark, lambda: pin(spark.range(2)), lambda: pin(spark.range(3))
            )
        )
        return intermediate_dfs[0].union(intermediate_dfs[1])

    intermediate_dfs = []
    outer_scope_df = pin(spark.range(1))
    with releasing_pins():
        result_df = pin_result(build_result)
        assert result_df.count() == 5 and not any(
            map(is_materialized, intermediate_dfs)
        )
    assert is_materialized(outer_scope_df) and not is_materialized(result_df)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_folder_raises_configuration_error(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
