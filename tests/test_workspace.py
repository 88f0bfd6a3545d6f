"""Intermediate results are stored in the cluster's shared folder, never on a single node's local storage."""

from types import SimpleNamespace

import pytest

from forecourt.workspace import materialize_with_count, new_folder, get_shared_folder


def test_checkpoints_and_default_outputs_use_shared_folder(spark):
    df, n_rows = materialize_with_count(spark.range(7))
    assert n_rows == df.count() == 7
    assert new_folder(spark, "test").startswith(
        f"file:{spark.conf.get('spark.checkpoint.dir')}/"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
