"""Text-file output: one line per record, one file per writing task."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_text(df: DataFrame, path: str, files: int | None = None) -> None:
    """Write the single string column of ``df`` as text lines, replacing earlier output.

    ``files`` sets the number of output files (and writing tasks); by default every
    partition writes its own file, so a large result is written in parallel.
    """
    if len(df.columns) != 1:
        raise ValueError("write_text expects exactly one string column; format records first")
    out = df.repartition(files) if files else df
    out.write.mode("overwrite").text(path)
