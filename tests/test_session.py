"""Where a job's intermediate tables and checkpoints go."""

from types import SimpleNamespace

import pyarrow as pa
import pytest

from barflow.session import arrow_batches_of, checkpoint_root, scratch_path


def _session(master, conf_dir=None, context_dir=None):
    conf = SimpleNamespace(get=lambda key, default=None: conf_dir if key == "spark.checkpoint.dir" else default)
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: context_dir)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_configured_folder_is_used_as_is():
    assert checkpoint_root(_session("yarn", conf_dir="hdfs://shared/ckpt/")) == "hdfs://shared/ckpt"
    assert checkpoint_root(_session("yarn", context_dir="s3a://bucket/ckpt")) == "s3a://bucket/ckpt"


def test_cluster_session_without_shared_folder_fails():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(_session("spark://host:7077"))


def test_scratch_paths_are_unique_below_the_root(spark):
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    root = checkpoint_root(spark)
    assert a != b and a.startswith(root + "/barflow/x/") and b.startswith(root + "/barflow/x/")


def test_python_functions_get_few_rows_at_a_time_only_meanwhile(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["rows"])

    with arrow_batches_of(spark, 1):
        assert {r.rows for r in spark.range(0, 20, 1, 2).mapInArrow(sizes, "rows long").collect()} == {1}
    assert spark.conf.get(name) == before
