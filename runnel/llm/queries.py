"""Each corpus operator applied to whole tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runnel.llm.edit_fingerprint import compare_edits
from runnel.llm.encoding import vocabulary_path
from runnel.llm.license_scan import scanned_licences
from runnel.llm.merkle_manifest import checked_documents
from runnel.llm.mixing import mix
from runnel.llm.near_duplicates import near_duplicates
from runnel.llm.packing import pack
from runnel.llm.quality_classifier import scored_quality
from runnel.llm.quality_rules import judged
from runnel.llm.token_count import token_counts
from runnel.llm.token_files import read_token_file, write_token_file
from runnel.llm.toxicity import scored_toxicity
from runnel.llm.vector_search import nearest_embeddings
from runnel.llm.whitening import whitened_embeddings
from runnel.session import scratch_path, shared_root
from runnel.tables import read_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of every document, and whether it is ordinary for its language and source."""
    return judged(read_table(spark, folder, "documents"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences stated in every document."""
    return scanned_licences(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document and the one that stays."""
    return near_duplicates(read_table(spark, folder, "documents"))


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document before and after an edit."""
    return compare_edits(read_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts(read_table(spark, folder, "documents"), vocabulary_path(BYTE_VOCABULARY))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document."""
    return scored_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token file in the shared folder and read their places back."""
    path = scratch_path(spark, "tokens")
    write_token_file(read_table(spark, folder, "documents"), path, vocabulary_path(BYTE_VOCABULARY))
    return read_token_file(spark, path)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack(read_table(spark, folder, "documents"), vocabulary_path(WORD_VOCABULARY))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often the training mix takes every document, and where."""
    shared_root(spark)
    return mix(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document."""
    return scored_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The Merkle root of all documents, and each document's proof tried on an altered text."""
    return checked_documents(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest others of every fiftieth embedding."""
    return nearest_embeddings(read_table(spark, folder, "embeddings"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's whitened place along the eight strongest components."""
    return whitened_embeddings(read_table(spark, folder, "embeddings"))
