import time
from unittest.mock import Mock

import pytest

from tallyhouse.parallelism import run_concurrently, repartition_if_small
from tallyhouse.sources.filesystem import Folder
from tallyhouse.workspace import Workspace, get_shared_folder
from tests.helpers import Stopped, get_input_files, local_path


def test_workspace_writes_temp_files_to_shared_folder_and_cleans_up_on_exit(spark):
    with Workspace(spark) as workspace:
        (file,) = get_input_files(
            workspace.materialize(spark.range(0, 3, numPartitions=1))
        )
        database = workspace.database
        assert file.is_relative_to(local_path(get_shared_folder(spark)))
    assert not file.exists()
    assert not spark.catalog.databaseExists(database)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_folder(master):
    session = Mock(**{"conf.get.return_value": None})
    session.sparkContext.configure_mock(
        master=master, **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_create_temporary_rejects_existing_folder(spark, tmp_path):
    with pytest.raises(FileExistsError):
        Folder(spark, str(tmp_path)).create_temporary()


def test_repartitions_only_small_inputs(spark):
    small_df = spark.range(0, 10, numPartitions=1)
    large_df = spark.range(10**10)
    assert (
        repartition_if_small(small_df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    assert repartition_if_small(large_df) is large_df


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    finished = []

    def slow_step():
        time.sleep(0.2)
        finished.append(True)

    def failing_step():
        raise Stopped

    with pytest.raises(Stopped):
        run_concurrently(spark, failing_step, slow_step)
    assert finished
