from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tillhouse.concurrency import parallel_map
from tillhouse.storage.scratch import materialize, new_scratch_path, scratch_scope


def first_file(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path)


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    file = first_file(materialize(spark.range(3)))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert file.is_relative_to(urlparse(checkpoint_dir).path)


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    unscoped_file = first_file(materialize(spark.range(3)))
    with pytest.raises(OSError), scratch_scope(spark):
        scoped_files = parallel_map(
            spark, [1, 2], lambda size: first_file(materialize(spark.range(size)))
        )
        assert all(file.exists() for file in scoped_files)
        raise OSError("lost the cluster")
    assert unscoped_file.exists()
    assert not any(file.exists() for file in scoped_files)


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context))
