"""Session helpers: the shared folder, unique scratch paths and existence checks."""

from __future__ import annotations

from runnel.session import local_path, path_exists, scratch_path, shared_root


def test_scratch_paths_are_unique_and_under_the_shared_root(spark):
    root = shared_root(spark)
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(root.rstrip("/")) and b.startswith(root.rstrip("/"))


def test_path_exists_through_hadoop_file_system(spark):
    path = scratch_path(spark, "exists")
    assert not path_exists(spark, path)
    spark.range(3).write.parquet(path)
    assert path_exists(spark, path)


def test_local_path_strips_file_scheme():
    assert local_path("file:/tmp/a") == "/tmp/a"
    assert local_path("file:///tmp/a") == "/tmp/a"
    assert local_path("/tmp/a") == "/tmp/a"
