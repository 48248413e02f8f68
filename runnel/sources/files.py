"""File readers: text lines (plain, compressed, nested folders) and typed headerless CSV.

Readers never infer a schema: text gives one ``line`` column, and CSV takes the schema it
is given and reads fields by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str, recursive: bool = False, min_partitions: int | None = None) -> DataFrame:
    """One row per line of the text files under ``path`` (column ``line``).

    Lines end at ``\\n`` only, so other control characters stay inside a line. Compressed
    files (``.gz`` and other Hadoop codecs) are decompressed by extension; gzip cannot be
    split, so a large gzip file is read by one task and ``min_partitions`` repartitions
    the lines afterwards. ``recursive`` includes files in nested folders.
    """
    reader = spark.read.option("lineSep", "\n")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    df = reader.text(path).withColumnRenamed("value", "line")
    if min_partitions:
        df = df.repartition(min_partitions)
    return df


def read_csv_typed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Headerless CSV read by position into ``schema``; a malformed row fails the job.

    Empty fields read as NULL. ``FAILFAST`` turns a row with too few fields or a value that
    does not fit its column into an error instead of a silently skipped or nulled row,
    whichever columns the query goes on to use.
    """
    rows = (
        spark.read.schema(schema)
        .option("header", "false")
        .option("mode", "FAILFAST")
        .option("enforceSchema", "true")
        .csv(path)
    )
    # The reader only checks the columns that are read, so this condition, always true, reads them all.
    return rows.where(F.size(F.array(*[F.col(c).cast("string") for c in rows.columns])) > 0)


def read_text_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files as they land in a folder, as a stream (column ``line``).

    Each new file is read once; the set of files already read is kept in the query's
    checkpoint, so a restarted query continues with the files it has not seen.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(landing_dir).withColumnRenamed("value", "line")
