"""Tests for intermediate result storage, shuffle tuning and concurrent actions."""

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from riskframe.locations import exists
from riskframe.runtime import (
    checkpoint,
    materialize,
    run_concurrently,
    scratch_tables,
    get_shared_dir,
    tune_shuffle_partitions,
)
from tests.support import assert_same_rows


def make_session(master, checkpoint_dir=None):
    session = Mock(
        **{
            "sparkContext.master": master,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.conf.get.return_value = checkpoint_dir
    return session


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    df = materialize(spark.range(10).select(F.expr("uuid()").alias("id")))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path for path in df.inputFiles()
    )
    assert_same_rows(checkpoint(df), df)


def test_scratch_tables_are_cleaned_up_across_threads_and_on_error(spark):
    def table(**options):
        return materialize(spark.range(1), **options).inputFiles()[0]

    unscoped_path = table()
    with pytest.raises(ZeroDivisionError), scratch_tables():
        with scratch_tables():
            inner_path = run_concurrently(spark, {"table": table})["table"]
            outer_path = table(outlive_block=True)
        assert not exists(spark, inner_path) and exists(spark, outer_path)
        raise ZeroDivisionError
    assert exists(spark, unscoped_path) and not exists(spark, outer_path)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_session(master))
    configured_session = make_session(master, "hdfs:///shared")
    get_shared_dir(configured_session)
    configured_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )


def test_shuffle_partitions_scale_with_input_size_unless_configured(spark):
    session = spark.newSession()
    tune_shuffle_partitions(session, 2**40)
    assert session.conf.get("spark.sql.shuffle.partitions") == "8"
    session.conf.unset("spark.sql.shuffle.partitions")
    tune_shuffle_partitions(session, 2**40)
    assert session.conf.get("spark.sql.shuffle.partitions") == "16384"


def test_run_concurrently_preserves_keys_and_propagates_errors(spark):
    assert run_concurrently(
        spark, {size: spark.range(size).count for size in (3, 1)}
    ) == {3: 3, 1: 1}
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, {"fine": lambda: 1, "failing": lambda: 1 / 0})
