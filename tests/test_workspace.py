"""Where jobs write: under the session's shared checkpoint folder, fresh per run or stable per table."""

from cohortkit.workspace import run_path, shared_root, table_path


def test_paths_live_under_the_shared_folder(spark):
    root = shared_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir")
    assert table_path(spark, "export").startswith(root)
    assert table_path(spark, "export") == table_path(spark, "export")
    first, second = run_path(spark, "ingest"), run_path(spark, "ingest")
    assert first != second and first.startswith(root) and second.startswith(root)
    assert spark.sparkContext.getCheckpointDir() is not None
