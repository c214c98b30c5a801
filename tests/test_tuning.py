import pytest

from salesloom.tuning import (
    TASK_BYTES,
    TASK_ROWS,
    disable_file_packing,
    session_settings,
    limit_task_size,
)


def test_setting_is_restored_when_last_overlapping_context_exits(spark):
    conf_key = "spark.sql.files.maxRecordsPerFile"
    first_ctx, second_ctx = (session_settings(spark, {conf_key: 5}) for _ in range(2))
    first_ctx.__enter__()
    with second_ctx:
        first_ctx.__exit__(None, None, None)
        assert spark.conf.get(conf_key) == "5"
    assert spark.conf.get(conf_key, None) is None


def test_limit_task_size_scales_partitions_keeps_lower_limits_and_restores_conf_on_failure(
    spark, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "2kb"})
    original_conf = spark.conf.getAll
    with pytest.raises(InterruptedError), limit_task_size(spark, 100 * TASK_ROWS):
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "2048"
        assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == str(
            TASK_BYTES
        )
        assert (
            spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
            == "100"
        )
        raise InterruptedError("stopped by the test")
    assert spark.conf.getAll == original_conf


def test_disable_file_packing_reads_one_file_per_task(spark, configure, tmp_path):
    configure({"spark.sql.files.minPartitionNum": "1"})
    spark.range(0, 12, numPartitions=6).write.parquet(path := str(tmp_path / "rows"))
    with disable_file_packing(spark):
        assert spark.read.parquet(path).rdd.getNumPartitions() == 6
    assert spark.read.parquet(path).rdd.getNumPartitions() == 1
