"""Replaying a stored table as a stream, in arrival order, in micro-batches of a fixed size.

Streaming jobs are developed and re-run on stored data: the table is read as a stream that
delivers rows in increasing ``seq`` (the log position), ``rows_per_batch`` rows per
micro-batch, and ends when the table is exhausted.

How it works:

1. ``prepare_replay`` finds the ``seq`` values at which every ``rows_per_batch`` rows end, and
   writes the columns that the job needs next to the query's checkpoint, one folder per
   micro-batch. However the table's files are laid out, a row is read twice in all, besides its
   ``seq``: once here and once by its micro-batch. A small table lists the folders.
2. The ``runnel_replay`` Python streaming source uses batch numbers as offsets. Spark stores
   the offsets in the query's checkpoint, so a restarted query resumes after the last committed
   batch: nothing is lost or repeated.
3. Each micro-batch reads only the files of its own folder, one task per file.

Every micro-batch has a fixed cost, so by default their size follows the table: an eighth of it,
from ``LEAST_ROWS`` to ``MOST_ROWS``, which is what one task can hold if all rows have the same key.

Python streaming sources have no admission control, so the source advances one batch per
trigger and records the furthest batch it has offered in a cursor file; the cursor is
written before Spark logs the offset, so after a restart it is never behind the log.

The written files are read with Arrow, so the shared folder must be reachable from the executors
(a shared or object-store file system); the table itself is read by Spark.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from runnel.operators.scan import DEFAULT_ROWS_PER_BUCKET, measure_buckets
from runnel.session import ensure_workers_import, local_path, path_exists, scratch_path

SOURCE_NAME = "runnel_replay"
#: The largest and smallest default size of a micro-batch.
MOST_ROWS, LEAST_ROWS = DEFAULT_ROWS_PER_BUCKET, 200_000
#: Rows that a task reads.
ROWS_PER_FILE = 250_000
_registered: set[int] = set()


class ReplayPartition(InputPartition):
    """One Parquet file that a task reads."""

    def __init__(self, file: str):
        super().__init__(file)
        self.file = file


def _fs_and_path(path: str):
    import pyarrow.fs as pafs

    if "://" in path and not path.startswith("file:"):
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), local_path(path)


def _in_microseconds(column):
    """Spark's unit for timestamps; files it writes by default hold nanoseconds in UTC."""
    import pyarrow as pa

    if pa.types.is_timestamp(column.type) and column.type.unit != "us":
        return column.cast(pa.timestamp("us", "UTC"), safe=False)
    return column


class ReplayStreamReader(DataSourceStreamReader):
    """Offsets are batch numbers; batch k is read from the k-th folder in ``seq`` order."""

    def __init__(self, options: dict, schema):
        import pyarrow.parquet as pq

        self.options = options
        self.schema = schema
        bounds_fs, bounds_path = _fs_and_path(options["bounds"])
        table = pq.read_table(bounds_path, filesystem=bounds_fs, columns=["bound", "folder"])
        self.folders = [row["folder"] for row in sorted(table.to_pylist(), key=lambda row: row["bound"])]
        self.cursor_fs, self.cursor_path = _fs_and_path(options["cursor"])
        self.cursor = self._load_cursor()

    def _load_cursor(self) -> int:
        try:
            with self.cursor_fs.open_input_stream(self.cursor_path) as fh:
                return int(json.loads(fh.read().decode())["batch"])
        except (FileNotFoundError, OSError):
            return 0

    def _save_cursor(self, value: int) -> None:
        with self.cursor_fs.open_output_stream(self.cursor_path) as fh:
            fh.write(json.dumps({"batch": value}).encode())

    def initialOffset(self) -> dict:
        return {"batch": 0}

    def latestOffset(self) -> dict:
        self.cursor = max(self.cursor, self._load_cursor())
        nxt = min(self.cursor + 1, len(self.folders))
        if nxt != self.cursor:
            self._save_cursor(nxt)
            self.cursor = nxt
        return {"batch": nxt}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        import pyarrow.fs as pafs

        parts = []
        for folder in self.folders[int(start["batch"]) : int(end["batch"])]:
            fs, path = _fs_and_path(folder)
            files = fs.get_file_info(pafs.FileSelector(path))
            parts += [ReplayPartition(f.path) for f in files if f.path.endswith(".parquet")]
        return parts

    def read(self, partition: ReplayPartition) -> Iterator:
        import pyarrow as pa
        import pyarrow.parquet as pq

        fs, _ = _fs_and_path(self.options["bounds"])
        names = [f.name for f in self.schema.fields]
        with fs.open_input_file(partition.file) as file:
            for batch in pq.ParquetFile(file).iter_batches(columns=names):
                yield pa.RecordBatch.from_arrays([_in_microseconds(batch[name]) for name in names], names=names)

    def commit(self, end: dict) -> None:
        pass


class ReplaySource(DataSource):
    """Streaming source ``runnel_replay``: options ``bounds``, ``cursor``, ``schema``."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self):
        return self.options["schema"]

    def streamReader(self, schema):
        return ReplayStreamReader(self.options, schema)


def register(spark: SparkSession) -> None:
    """Register the ``runnel_replay`` source with the session (once per context)."""
    ensure_workers_import(spark)
    key = id(spark.sparkContext)
    if key not in _registered:
        spark.dataSource.register(ReplaySource)
        _registered.add(key)


def in_batches(rows: DataFrame, order: str, rows_per_batch: int | None) -> DataFrame:
    """``rows`` with ``batch``, the micro-batch that each belongs to; rows of equal ``order`` share it.

    Counts the rows in ranges of ``order`` first. Only in ranges where a batch ends are rows sorted, to find the
    place, and only ``order`` is shuffled for that; the rows themselves are matched with the spans that the batches cover.
    """
    buckets = measure_buckets(rows, order, ROWS_PER_FILE, keyed=False)
    if buckets is None:
        return rows.where("false").withColumn("batch", F.lit(0).cast("bigint"))
    placed = rows.where(F.col(order).isNotNull()).withColumn("__range", buckets.of(F.col(order)))
    extent = [F.min(order).alias("__first"), F.max(order).alias("__last")]
    ranges = sorted(placed.groupBy("__range").agg(F.count(F.lit(1)).alias("rows"), *extent).collect())  # one row each
    total = sum(row["rows"] for row in ranges)
    size = rows_per_batch or min(max(total // 8, LEAST_ROWS), MOST_ROWS)
    start, whole, cut = 0, [], []
    for row in ranges:
        if start // size == (start + row["rows"] - 1) // size:
            whole.append((start // size, row["__first"], row["__last"]))
        else:
            cut.append((row["__range"], start))
        start += row["rows"]
    spark = rows.sparkSession
    within = Window.partitionBy("__range").orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    earlier = F.col("__start") + F.count(F.lit(1)).over(within)
    starts = F.broadcast(spark.createDataFrame(cut, "__range bigint, __start bigint"))
    counted = placed.select("__range", order).join(starts, "__range").withColumn("batch", F.floor(earlier / size))
    spans = spark.createDataFrame(whole, "batch bigint, __first bigint, __last bigint").union(
        counted.groupBy("batch").agg(*extent)
    ).groupBy("batch").agg(F.min("__first").alias("__first"), F.max("__last").alias("__last"))

    # A row is compared with the few batches that reach into its slot, one of many parts of equal width.
    low, high = ranges[0]["__first"], ranges[-1]["__last"]
    width = (high - low) // (4 * math.ceil(total / size)) + 1

    def slot(value: Column) -> Column:
        return F.floor((value - low) / width)

    slots = spans.withColumn("__slot", F.explode(F.sequence(slot(F.col("__first")), slot(F.col("__last")))))
    matched = rows.withColumn("__slot", slot(F.col(order))).join(F.broadcast(slots), "__slot")
    return matched.where(F.col(order).between(F.col("__first"), F.col("__last"))).select(*rows.columns, "batch")


def prepare_replay(
    spark: SparkSession, table_path: str, order: str = "seq", rows_per_batch: int | None = None, work_dir: str | None = None,
    columns: Sequence[str] | None = None,
) -> dict[str, str]:
    """Lay a table out by micro-batch and return the source options.

    ``work_dir`` (default: a new folder under the shared root) keeps the rows, the list of
    batches and the cursor; pass the same folder when restarting a query on the same checkpoint. Rows
    added to the table since then, after its last ``order`` value, get batches of their own. ``columns``
    (default: all) are those that the job needs, ``order`` among them; no others are written.
    """
    work_dir = work_dir or scratch_path(spark, "replay")
    table = spark.read.parquet(table_path)
    if columns:
        table = table.select(*columns)
    bounds_path = f"{work_dir}/bounds"
    listed = path_exists(spark, bounds_path)
    fresh = table
    if listed and (known := spark.read.parquet(bounds_path).agg(F.max("bound")).first()[0]) is not None:
        fresh = table.where(F.col(order) > known)  # rows added since the last start
    if not listed or not fresh.isEmpty():
        rows_path = f"{work_dir}/rows-{uuid.uuid4().hex[:12]}"  # a start that fails leaves rows that no list names
        rows = in_batches(fresh, order, rows_per_batch)
        rows.write.partitionBy("batch").option("maxRecordsPerFile", ROWS_PER_FILE).parquet(rows_path)
        written = spark.read.schema(f"{order} bigint, batch bigint").parquet(rows_path)
        lasts = written.groupBy("batch").agg(F.max(order).alias("bound")).collect()
        bounds = [(row["bound"], f"{rows_path}/batch={row['batch']}") for row in lasts]
        spark.createDataFrame(bounds, "bound bigint, folder string").coalesce(1).write.mode("append").parquet(bounds_path)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema.fields)
    return {"bounds": bounds_path, "cursor": f"{work_dir}/cursor.json", "schema": ddl}


def replay_stream(spark: SparkSession, options: dict[str, str], columns: Sequence[str] | None = None) -> DataFrame:
    """The streaming DataFrame replaying the table described by ``prepare_replay``'s options."""
    register(spark)
    if columns:
        fields = StructType.fromDDL(options["schema"])
        options = options | {"schema": ", ".join(f"`{c}` {fields[c].dataType.simpleString()}" for c in columns)}
    reader = spark.readStream.format(SOURCE_NAME)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()
