"""Job state goes under the session's shared checkpoint folder."""

from txnflow.tables import has_data, shared_root, table_path, work_dir


def test_work_dirs_live_under_the_checkpoint_folder(spark):
    root = shared_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert root == configured.rstrip("/")
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(f"{root}/txnflow/job-")


def test_has_data(spark, odd, scratch):
    assert has_data(spark, table_path(odd, "transfer_archive"))
    assert not has_data(spark, f"{scratch}/nothing-here")
