from unittest.mock import Mock

import pytest

from marketlake import session


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert session.make_scratch_path(spark, "job").startswith(f"file:{checkpoint_dir}/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_checkpoint_dir(master):
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(mock_spark)


def test_concurrent_step_failure_is_raised_after_other_steps_finish(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        session.together(
            spark, lambda: 1 / 0, lambda: completed.append(spark.range(5).count())
        )
    assert completed == [5]
