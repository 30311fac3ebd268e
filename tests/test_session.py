from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest

from adtally import scratch
from adtally.session import defaulting, overriding, run_concurrently
from adtally.sources.jdbc import trial_database


def make_stub_session(master: str) -> SimpleNamespace:
    """Return a SparkSession stub with an empty config."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_workspace_stages_under_checkpoint_dir_and_cleans_up(spark):
    with scratch.workspace(spark) as workspace_dir:
        assert scratch.stage(spark.range(3), workspace_dir).count() == 3
        assert Path(workspace_dir).parent == Path(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not Path(workspace_dir).exists()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir_and_jdbc_url(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.shared_folder(make_stub_session(master))
    with pytest.raises(ValueError, match="jdbc.url"), trial_database(
        make_stub_session(master)
    ):
        pass


def test_config_defaults_respect_explicit_settings_and_are_unset_on_exit(spark):
    set_key = "spark.sql.files.openCostInBytes"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with overriding(spark, {set_key: "1"}), defaulting(
        spark, {set_key: "2", unset_key: "3"}
    ):
        assert [spark.conf.get(key) for key in (set_key, unset_key)] == ["1", "3"]
    assert [spark.conf.get(key, None) for key in (set_key, unset_key)] == [None, None]


def test_config_default_persists_until_last_overlapping_context_exits(spark):
    key = "spark.sql.files.maxRecordsPerFile"
    with ExitStack() as first, ExitStack() as second:
        for stack in (first, second):
            stack.enter_context(defaulting(spark, {key: "3"}))
        first.close()
        assert spark.conf.get(key) == "3"
    assert spark.conf.get(key, None) is None


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(2).count, lambda: "second") == [
        2,
        "second",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
