"""Runs of one job keep their tables apart."""

from cohortspark import storage


def test_second_run_leaves_first_result_readable(spark):
    first = storage.write_table(spark.range(3), storage.job_dir(spark, "demo"))
    second = storage.write_table(spark.range(5), storage.job_dir(spark, "demo"))
    assert (first.count(), second.count()) == (3, 5)


def test_named_folder_is_overwritten(spark, tmp_path):
    path = storage.job_dir(spark, "demo", str(tmp_path))
    storage.write_table(spark.range(3), path)
    assert storage.write_table(spark.range(4), path).count() == 4
