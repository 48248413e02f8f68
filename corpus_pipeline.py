"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and works on all that the stage before it kept; its
result is written to the shared folder and read again as the next one's ``docs``. All stages
but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runnel.llm.encoding import vocabulary_path
from runnel.llm.mixing import mixed_documents
from runnel.llm.near_duplicates import without_near_duplicates
from runnel.llm.packing import pack
from runnel.llm.quality_classifier import KEEP, fit_quality, quality_score
from runnel.llm.queries import WORD_VOCABULARY
from runnel.llm.toxicity import fit_toxicity, toxicity_score
from runnel.session import scratch_path, shared_root
from runnel.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents of low quality."""
    model = fit_quality(docs, read_table(spark, folder, "labels"))
    return docs.where(quality_score(model) >= KEEP)


def leave_out_toxic_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out toxic documents."""
    model = fit_toxicity(docs, read_table(spark, folder, "labels"))
    return docs.where(toxicity_score(model) < 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave one of the documents that share four fifths of their five-word shingles."""
    shared_root(spark)
    return without_near_duplicates(docs, words=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents by their source's weight, some twice, in the order of the training run."""
    shared_root(spark)
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into full sequences."""
    return pack(docs, vocabulary_path(WORD_VOCABULARY))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("toxicity", leave_out_toxic_texts),
    ("near duplicates", keep_one_of_each_group),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
