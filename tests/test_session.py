"""Tests for intermediate result storage and session configuration precedence."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from funnelspark.errors import SettingsError
from funnelspark.session import (
    CHECKPOINT_SETTING,
    default_settings,
    materialize,
    scratch_scope,
    get_shared_dir,
    write_scratch,
)
from funnelspark.sources.table import Warehouse
from tests.support import to_multiset


def test_intermediate_results_use_configured_checkpoint_dir(spark, set_conf, tmp_path):
    get_shared_dir(spark)
    set_conf("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    spark.conf.set(CHECKPOINT_SETTING, str(tmp_path))
    try:
        df = materialize(spark.range(3))
        warehouse = Warehouse(spark)
    finally:
        spark.conf.unset(CHECKPOINT_SETTING)

    assert to_multiset(df) == to_multiset([(0,), (1,), (2,)])
    assert all(str(tmp_path) in path for path in [*df.inputFiles(), warehouse.path])


def test_scratch_scope_removes_only_dirs_created_in_scope(spark):
    unscoped_dir = write_scratch(spark.range(1))
    with scratch_scope():
        scoped_dir = write_scratch(spark.range(1))
    dirs_exist = [
        Path(uri.removeprefix("file:")).exists() for uri in (unscoped_dir, scoped_dir)
    ]
    assert dirs_exist == [True, False]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match=CHECKPOINT_SETTING):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_default_settings_preserve_existing_values_and_revert_on_exit(spark, set_conf):
    set_conf("spark.test.chosen", "own")
    with default_settings(
        spark, {"spark.test.chosen": "default", "spark.test.open": "default"}
    ):
        assert spark.conf.get("spark.test.chosen") == "own"
        assert spark.conf.get("spark.test.open") == "default"
    assert spark.conf.get("spark.test.chosen") == "own"
    assert spark.conf.get("spark.test.open", None) is None
