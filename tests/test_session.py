"""Staging writes under the session's checkpoint folder and reads back the
same rows; run folders are unique and under that folder."""

from tidemark.session import checkpoint_root, run_folder, stage


def test_stage_round_trip_under_checkpoint_root(spark):
    root = checkpoint_root(spark)
    assert spark.conf.get("spark.checkpoint.dir").rstrip("/") == root
    a, b = run_folder(spark, "x"), run_folder(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)
    df = spark.range(1000).selectExpr("id", "id % 7 AS k", "CAST(NULL AS DOUBLE) AS v")
    staged = stage(df)
    assert sorted(staged.collect()) == sorted(df.collect())
    files = staged.inputFiles()
    assert files and all(root.replace("file:", "") in f for f in files)
