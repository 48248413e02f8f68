"""Tables from in-program collections (for small, bounded inputs such as settings or tests)."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def from_mapping(spark: SparkSession, mapping: Mapping, key_type: str = "string", value_type: str = "string") -> DataFrame:
    """One ``(key, value)`` row per entry of a map."""
    return spark.createDataFrame(list(mapping.items()), f"key {key_type}, value {value_type}")


def from_lists(spark: SparkSession, lists: Iterable[Sequence], element_type: str = "int") -> DataFrame:
    """One row per list, the list kept whole as an array ``value``."""
    return spark.createDataFrame([(list(x),) for x in lists], f"value array<{element_type}>")


def from_values(spark: SparkSession, values: Iterable, value_type: str = "string") -> DataFrame:
    """One row per element."""
    return spark.createDataFrame([(v,) for v in values], f"value {value_type}")


def sequence(spark: SparkSession, first: int, last: int, inclusive: bool = True) -> DataFrame:
    """Integers from ``first`` to ``last`` (``last`` included unless ``inclusive`` is False)."""
    return spark.range(first, last + 1 if inclusive else last).withColumnRenamed("id", "value")
