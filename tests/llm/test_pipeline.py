"""The corpus pipeline on a small data folder."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from runnel.session import scratch_path


def test_stages_keep_the_columns_and_pack_everything(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("score", F.lit("kept as it is"))
        columns = docs.columns
        for name, stage in corpus_pipeline.STAGES:
            path = scratch_path(spark, "stage")
            stage(spark, docs, folder).write.parquet(path)
            docs = spark.read.parquet(path)
            assert docs.count() > 0
            assert name == "packing" or docs.columns == columns
        assert docs.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n")).first()[0] <= 2048
