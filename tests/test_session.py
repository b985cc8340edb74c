from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest

from funnelhouse.session import (
    cut_lineage,
    new_run_path,
    run_concurrently,
    get_shared_folder,
    run_with_cleanup,
)
from funnelhouse.sources import files


def unconfigured_session(master: str) -> Mock:
    session, folders = Mock(), [None]
    session.conf.get.return_value = None
    session.sparkContext = Mock(
        master=master,
        setCheckpointDir=folders.append,
        getCheckpointDir=lambda: folders[-1],
    )
    return session


def test_intermediate_data_is_written_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_run_path(spark, "export").startswith(f"{checkpoint_dir}/export-")

    existing_paths = set(Path(checkpoint_dir).glob("rows-*"))
    assert cut_lineage(spark.range(3)).count() == 3
    assert len(set(Path(checkpoint_dir).glob("rows-*")) - existing_paths) == 1


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(unconfigured_session(master))


def test_local_mode_falls_back_to_temp_dir(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert Path(get_shared_folder(unconfigured_session("local[2]"))).parent == tmp_path


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, lambda n: spark.range(n).count(), range(12)) == list(
        range(12)
    )
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: 1 / n, [1, 0])


def test_intermediate_tables_are_deleted_after_result_is_written(spark):
    input_df = cut_lineage(spark.range(5))
    intermediate_dfs = []

    def build():
        intermediate_dfs.append(cut_lineage(input_df.filter("id > 1")))
        return intermediate_dfs[0].filter("id < 4")

    assert run_with_cleanup(build).count() == 2 and input_df.count() == 5
    assert not any(
        files.exists(spark, path) for path in intermediate_dfs[0].inputFiles()
    )
