"""Traffic-signal jobs over ``signal_feed``.

``signal_feed`` holds raw ``signal_id,cars,event_ms`` lines as read from a log: ``seq`` is
the log position (arrival order) and ``arrival_ts`` the processing time. Every job starts
from the same strict parse; unparseable lines are set aside, never guessed at.

Time semantics follow a stream processor's: event-time windows are epoch-aligned and
half-open over ``event_ms``; processing-time windows use ``arrival_ts``; the watermark a
reading meets is the greatest ``event_ms`` of all earlier readings minus the delay.
Order-dependent results (count windows, running state, watermarks) are defined by
``seq`` and computed with skew-safe prefix scans, so they do not depend on partitioning or
micro-batch boundaries, and the hot signal is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.functions.parse import signal_reading
from runnel.functions.time import millis_to_ts, ts_to_millis, window_start_ms
from runnel.operators import layout, lateness, routing, running, windows
from runnel.operators.quantiles import exact_percentile
from runnel.session import scratch_path, shared_root
from runnel.tables import read_table

WINDOW_MS = 5_000
DELAY_MS = 2_000
LATENESS_MS = 5_000
SESSION_GAP_MS = 30_000
DEFAULT_PARTITIONS = 8

# ---------------------------------------------------------------------------------------
# Parsing


def parse_signal_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into (readings, rejected).

    readings: ``seq, arrival_ts, signal_id, cars, event_ms``; rejected: ``seq, line``.
    """
    p = signal_reading("line")
    tagged = feed.select("seq", "arrival_ts", "line", *[v.alias(k) for k, v in p.items()])
    readings = tagged.where("parsed").select("seq", "arrival_ts", "signal_id", "cars", "event_ms")
    rejected = tagged.where(~F.col("parsed")).select("seq", "line")
    return readings, rejected


def readings(spark: SparkSession, folder: str, with_line: bool = False) -> DataFrame:
    """Parsed readings of ``signal_feed`` (optionally with the raw line)."""
    feed = read_table(spark, folder, "signal_feed")
    p = signal_reading("line")
    cols = ["seq", "arrival_ts", "signal_id", "cars", "event_ms"] + (["line"] if with_line else [])
    return (
        feed.select("seq", "arrival_ts", "line", *[v.alias(k) for k, v in p.items()])
        .where("parsed")
        .select(*cols)
    )


READINGS_CTE = """
readings AS (
  SELECT seq, arrival_ts, line, signal_id, cars, event_ms FROM (
    SELECT seq, arrival_ts, line, f[1] AS signal_id,
      CASE WHEN len(f) >= 3 AND regexp_full_match(trim(f[2]), '-?[0-9]+')
           THEN TRY_CAST(trim(f[2]) AS INTEGER) END AS cars,
      CASE WHEN len(f) >= 3 AND regexp_full_match(trim(f[3]), '-?[0-9]+')
           THEN TRY_CAST(trim(f[3]) AS BIGINT) END AS event_ms
    FROM (SELECT seq, arrival_ts, line, string_split(line, ',') AS f FROM signal_feed))
  WHERE cars IS NOT NULL AND event_ms IS NOT NULL)
"""


def signal_parse_lines(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Typed readings; rejected lines (with ``seq`` and raw text) are written to a quarantine."""
    quarantine_unparsed(spark, folder, quarantine_path)
    return parse_signal_feed(read_table(spark, folder, "signal_feed"))[0]


SIGNAL_PARSE_LINES_SQL = f"WITH {READINGS_CTE} SELECT seq, arrival_ts, signal_id, cars, event_ms FROM readings"


def signal_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Event time of each reading and its delay (arrival minus event time, in ms)."""
    r = readings(spark, folder)
    return r.select(
        "seq",
        "signal_id",
        millis_to_ts("event_ms").alias("event_ts"),
        "arrival_ts",
        (ts_to_millis("arrival_ts") - F.col("event_ms")).alias("delay_ms"),
    )


SIGNAL_EVENT_TIME_SQL = f"""WITH {READINGS_CTE}
SELECT seq, signal_id, make_timestamp(event_ms * 1000) AS event_ts, arrival_ts,
       CAST(floor(epoch_us(arrival_ts) / 1000) AS BIGINT) - event_ms AS delay_ms
FROM readings"""

# ---------------------------------------------------------------------------------------
# Layout


def signal_hash_partitioned(spark: SparkSession, folder: str, partitions: int = DEFAULT_PARTITIONS) -> DataFrame:
    """Readings laid out so that all readings of a signal share one of ``partitions`` partitions."""
    r = readings(spark, folder).select("seq", "signal_id", "cars", "event_ms")
    return layout.hash_partitioned(r, partitions, "signal_id")


SIGNAL_HASH_PARTITIONED_SQL = f"WITH {READINGS_CTE} SELECT seq, signal_id, cars, event_ms FROM readings"


def signal_range_sorted(
    spark: SparkSession, folder: str, partitions: int = DEFAULT_PARTITIONS, path: str | None = None
) -> DataFrame:
    """Readings in disjoint ascending signal ranges, sorted within each, written one file per range.

    Returns the written files read back.
    """
    r = readings(spark, folder).select("seq", "signal_id", "cars", "event_ms")
    laid = layout.range_sorted(r, partitions, "signal_id", ["event_ms", "seq"])
    path = path or scratch_path(spark, "signal_range_sorted")
    layout.write_per_partition(laid, path)
    return spark.read.parquet(path)


SIGNAL_RANGE_SORTED_SQL = SIGNAL_HASH_PARTITIONED_SQL


def signal_partition_profile(spark: SparkSession, folder: str, partitions: int = DEFAULT_PARTITIONS) -> DataFrame:
    """Readings and distinct signals per partition under hash partitioning by signal."""
    prof = layout.partition_profile(readings(spark, folder), partitions, "signal_id")
    return prof.select(F.col("partition_id").cast("int"), "readings", "signals")


def signal_busy_rebalanced(spark: SparkSession, folder: str, partitions: int = DEFAULT_PARTITIONS) -> DataFrame:
    """Readings with more than eight cars, spread evenly over ``partitions`` partitions."""
    busy = readings(spark, folder).where(F.col("cars") > 8).select("seq", "signal_id", "cars")
    return layout.rebalanced(busy, partitions)


SIGNAL_BUSY_REBALANCED_SQL = f"WITH {READINGS_CTE} SELECT seq, signal_id, cars FROM readings WHERE cars > 8"


def signal_split_routes(spark: SparkSession, folder: str, routes: tuple[str, ...] = ("even", "odd")) -> DataFrame:
    """Readings tagged ``even``/``odd`` by car-count parity, then the chosen routes selected."""
    r = readings(spark, folder).select("seq", "signal_id", "cars")
    tagged = routing.with_routes(r, routing.parity_route(F.col("cars")))
    return routing.select_routes(tagged, routes)


SIGNAL_SPLIT_ROUTES_SQL = f"""WITH {READINGS_CTE}
SELECT seq, signal_id, cars, CASE WHEN ((cars % 2) + 2) % 2 = 0 THEN 'even' ELSE 'odd' END AS route
FROM readings"""

# ---------------------------------------------------------------------------------------
# Count windows and running state (arrival order = seq)


def signal_count_window_sums(spark: SparkSession, folder: str, size: int = 5) -> DataFrame:
    """Per signal, cars summed over each complete group of ``size`` readings in seq order."""
    out = windows.count_window_sums(readings(spark, folder), ["signal_id"], "seq", "cars", size)
    return out.select("signal_id", "window_no", F.col("total").alias("total_cars"), "last_seq")


SIGNAL_COUNT_WINDOW_SUMS_SQL = f"""WITH {READINGS_CTE},
n AS (SELECT *, row_number() OVER (PARTITION BY signal_id ORDER BY seq) AS rn FROM readings)
SELECT signal_id, CAST((rn - 1) // 5 + 1 AS BIGINT) AS window_no, CAST(sum(cars) AS BIGINT) AS total_cars,
       max(seq) AS last_seq
FROM n GROUP BY signal_id, (rn - 1) // 5 + 1 HAVING count(*) = 5"""


def signal_count_sliding_sums(spark: SparkSession, folder: str, size: int = 5, slide: int = 3) -> DataFrame:
    """On every ``slide``-th reading of a signal, cars summed over its last ``size`` readings."""
    out = windows.sliding_count_sums(readings(spark, folder), ["signal_id"], "seq", "cars", size, slide)
    return out.select("signal_id", "at_seq", F.col("total").alias("total_cars"))


SIGNAL_COUNT_SLIDING_SUMS_SQL = f"""WITH {READINGS_CTE},
n AS (SELECT *, row_number() OVER (PARTITION BY signal_id ORDER BY seq) AS rn,
             sum(cars) OVER (PARTITION BY signal_id ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS s
      FROM readings)
SELECT signal_id, seq AS at_seq, CAST(s AS BIGINT) AS total_cars FROM n WHERE rn % 3 = 0"""


def signal_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """After each reading, the total cars its signal has reported so far."""
    r = readings(spark, folder).select("seq", "signal_id", "cars")
    return running.running_sum(r, ["signal_id"], "seq", "cars", "running_cars")


SIGNAL_RUNNING_TOTALS_SQL = f"""WITH {READINGS_CTE}
SELECT seq, signal_id, cars,
  CAST(sum(cars) OVER (PARTITION BY signal_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_cars
FROM readings"""


def signal_running_max(spark: SparkSession, folder: str, initial: int | None = 0) -> DataFrame:
    """After each reading, the greatest car count of its signal so far, state starting at ``initial``."""
    r = readings(spark, folder).select("seq", "signal_id", "cars")
    return running.running_max(r, ["signal_id"], "seq", "cars", "running_max", initial=initial)


SIGNAL_RUNNING_MAX_SQL = f"""WITH {READINGS_CTE}
SELECT seq, signal_id, cars,
  greatest(0, max(cars) OVER (PARTITION BY signal_id ORDER BY seq ROWS UNBOUNDED PRECEDING)) AS running_max
FROM readings"""


def signal_running_max_by(spark: SparkSession, folder: str) -> DataFrame:
    """After each reading, the signal's reading with the most cars so far (earliest on ties)."""
    r = readings(spark, folder).select("seq", "signal_id", "cars", "event_ms")
    out = running.running_max_by(r, ["signal_id"], "seq", "cars", ["seq", "cars", "event_ms"])
    return out.select("seq", "signal_id", "max_seq", "max_cars", "max_event_ms")


SIGNAL_RUNNING_MAX_BY_SQL = f"""WITH {READINGS_CTE},
b AS (SELECT seq, signal_id,
        max({{'c': cars, 't': -seq, 's': seq, 'e': event_ms}})
          OVER (PARTITION BY signal_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS m
      FROM readings)
SELECT seq, signal_id, m.s AS max_seq, m.c AS max_cars, m.e AS max_event_ms FROM b"""

# ---------------------------------------------------------------------------------------
# Processing-time windows (arrival_ts)


def signal_proctime_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cars per signal in 5-second tumbling windows of arrival time."""
    r = readings(spark, folder)
    out = r.groupBy("signal_id", F.window("arrival_ts", "5 seconds").alias("w")).agg(
        F.sum(F.col("cars").cast("bigint")).alias("total_cars")
    )
    return out.select("signal_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total_cars")


SIGNAL_PROCTIME_WINDOW_COUNTS_SQL = f"""WITH {READINGS_CTE},
w AS (SELECT *, make_timestamp((epoch_us(arrival_ts) // 5000000) * 5000000) AS ws FROM readings)
SELECT signal_id, ws AS window_start, ws + INTERVAL 5 SECOND AS window_end, CAST(sum(cars) AS BIGINT) AS total_cars
FROM w GROUP BY signal_id, ws"""


def signal_sliding_proctime_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cars per signal over 10-second windows of arrival time starting every 5 seconds.

    A window is two spans of 5 seconds. Readings are added up per span first, so a task that reads
    them holds one total for each span instead of one for each of its windows.
    """
    r = readings(spark, folder)
    spans = r.groupBy("signal_id", F.window("arrival_ts", "5 seconds")["start"].alias("span")).agg(
        F.sum(F.col("cars").cast("bigint")).alias("cars")
    )
    out = spans.groupBy("signal_id", F.window("span", "10 seconds", "5 seconds").alias("w")).agg(F.sum("cars").alias("total_cars"))
    return out.select("signal_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total_cars")


SIGNAL_SLIDING_PROCTIME_COUNTS_SQL = f"""WITH {READINGS_CTE},
b AS (SELECT *, (epoch_us(arrival_ts) // 5000000) * 5000000 AS s0 FROM readings),
w AS (SELECT signal_id, cars, make_timestamp(s0) AS ws FROM b
      UNION ALL SELECT signal_id, cars, make_timestamp(s0 - 5000000) AS ws FROM b)
SELECT signal_id, ws AS window_start, ws + INTERVAL 10 SECOND AS window_end, CAST(sum(cars) AS BIGINT) AS total_cars
FROM w GROUP BY signal_id, ws"""


def signal_window_all_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Readings and cars over all signals in 10-second windows of arrival time sliding by 5 seconds."""
    r = readings(spark, folder)
    out = r.groupBy(F.window("arrival_ts", "10 seconds", "5 seconds").alias("w")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum(F.col("cars").cast("bigint")).alias("total_cars")
    )
    return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "readings", "total_cars")


SIGNAL_WINDOW_ALL_COUNTS_SQL = f"""WITH {READINGS_CTE},
b AS (SELECT *, (epoch_us(arrival_ts) // 5000000) * 5000000 AS s0 FROM readings),
w AS (SELECT cars, make_timestamp(s0) AS ws FROM b UNION ALL SELECT cars, make_timestamp(s0 - 5000000) FROM b)
SELECT ws AS window_start, ws + INTERVAL 10 SECOND AS window_end, count(*) AS readings,
       CAST(sum(cars) AS BIGINT) AS total_cars
FROM w GROUP BY ws"""


def signal_window_running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per signal in 4-second windows sliding by 1 second of arrival time, with the
    running total of those window counts (by window end) per signal."""
    r = readings(spark, folder)
    counts = r.groupBy("signal_id", F.window("arrival_ts", "4 seconds", "1 second").alias("w")).agg(
        F.count(F.lit(1)).alias("readings")
    )
    counts = counts.select(
        "signal_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "readings",
        F.unix_micros(F.col("w.end")).alias("__end_us"),
    )
    out = running.running_sum(counts, ["signal_id"], "__end_us", "readings", "total_of_counts")
    return out.drop("__end_us")


SIGNAL_WINDOW_RUNNING_TOTAL_SQL = f"""WITH {READINGS_CTE},
b AS (SELECT signal_id, (epoch_us(arrival_ts) // 1000000) * 1000000 AS s0 FROM readings),
w AS (SELECT signal_id, s0 - k * 1000000 AS ws FROM b, range(4) t(k)),
c AS (SELECT signal_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 4000000) AS window_end,
             count(*) AS readings FROM w GROUP BY signal_id, ws)
SELECT signal_id, window_start, window_end, readings,
  CAST(sum(readings) OVER (PARTITION BY signal_id ORDER BY window_end ROWS UNBOUNDED PRECEDING) AS BIGINT)
    AS total_of_counts
FROM c"""

# ---------------------------------------------------------------------------------------
# Event-time windows, sessions, watermarks and late data


def signal_window_apply_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-window summary per signal and 5-second event-time window (no reading dropped)."""
    r = readings(spark, folder).withColumn("ws", window_start_ms("event_ms", WINDOW_MS))
    out = r.groupBy("signal_id", "ws").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(F.col("cars").cast("bigint")).alias("total_cars"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.max_by("event_ms", "seq").alias("last_event_ms"),
    )
    return out.select(
        "signal_id",
        millis_to_ts("ws").alias("window_start"),
        millis_to_ts(F.col("ws") + WINDOW_MS).alias("window_end"),
        "readings",
        "total_cars",
        "first_seq",
        "last_seq",
        "last_event_ms",
    )


SIGNAL_WINDOW_APPLY_SUMMARY_SQL = f"""WITH {READINGS_CTE},
w AS (SELECT *, event_ms - ((event_ms % 5000) + 5000) % 5000 AS ws FROM readings)
SELECT signal_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       count(*) AS readings, CAST(sum(cars) AS BIGINT) AS total_cars, min(seq) AS first_seq, max(seq) AS last_seq,
       arg_max(event_ms, seq) AS last_event_ms
FROM w GROUP BY signal_id, ws"""


def signal_session_windows(spark: SparkSession, folder: str, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Event-time sessions per signal that close after ``gap_ms`` without a reading."""
    r = readings(spark, folder).select("seq", "signal_id", "cars", "event_ms")
    s = windows.event_sessions(r, ["signal_id"], "event_ms", "seq", gap_ms)
    out = s.groupBy("signal_id", "session_start_ms").agg(
        F.max("event_ms").alias("__last"),
        F.count(F.lit(1)).alias("readings"),
        F.sum(F.col("cars").cast("bigint")).alias("total_cars"),
    )
    return out.select(
        "signal_id",
        millis_to_ts("session_start_ms").alias("session_start"),
        millis_to_ts(F.col("__last") + gap_ms).alias("session_end"),
        "readings",
        "total_cars",
    )


SIGNAL_SESSION_WINDOWS_SQL = f"""WITH {READINGS_CTE},
g AS (SELECT *, event_ms - lag(event_ms) OVER (PARTITION BY signal_id ORDER BY event_ms, seq) AS gap FROM readings),
s AS (SELECT *, sum(CASE WHEN gap IS NULL OR gap > 30000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY signal_id ORDER BY event_ms, seq ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT signal_id, make_timestamp(min(event_ms) * 1000) AS session_start,
       make_timestamp((max(event_ms) + 30000) * 1000) AS session_end,
       count(*) AS readings, CAST(sum(cars) AS BIGINT) AS total_cars
FROM s GROUP BY signal_id, sid"""


def classified_readings(spark: SparkSession, folder: str, with_line: bool = False) -> DataFrame:
    """Readings with the watermark they met, their window and lateness class."""
    r = readings(spark, folder, with_line=with_line)
    return lateness.classify_lateness(r, "seq", "event_ms", WINDOW_MS, DELAY_MS, LATENESS_MS)


WATERMARK_CTE = f"""{READINGS_CTE},
wm AS (SELECT *, max(event_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000
                   AS watermark_ms,
              event_ms - ((event_ms % 5000) + 5000) % 5000 AS ws
       FROM readings),
cls AS (SELECT *, CASE WHEN watermark_ms IS NULL OR watermark_ms < ws + 4999 THEN 'on_time'
                       WHEN watermark_ms < ws + 9999 THEN 'late' ELSE 'too_late' END AS lateness FROM wm)
"""


def signal_watermark_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading with the watermark in force at its arrival and its lateness class."""
    c = classified_readings(spark, folder)
    return c.select(
        "seq", "signal_id", "event_ms", "watermark_ms", millis_to_ts("window_start_ms").alias("window_start"), "lateness"
    )


SIGNAL_WATERMARK_TRACE_SQL = f"""WITH {WATERMARK_CTE}
SELECT seq, signal_id, event_ms, watermark_ms, make_timestamp(ws * 1000) AS window_start, lateness FROM cls"""


def late_window_totals(classified: DataFrame) -> DataFrame:
    """Window totals over accepted (on-time and late) readings: the final corrected results."""
    accepted = classified.where(F.col("lateness") != lateness.TOO_LATE)
    out = accepted.groupBy("signal_id", "window_start_ms").agg(
        F.sum(F.col("cars").cast("bigint")).alias("total_cars"),
        F.max_by("event_ms", "seq").alias("last_event_ms"),
    )
    return out.select(
        "signal_id",
        millis_to_ts("window_start_ms").alias("window_start"),
        millis_to_ts(F.col("window_start_ms") + WINDOW_MS).alias("window_end"),
        "total_cars",
        "last_event_ms",
    )


def quarantine_unparsed(spark: SparkSession, folder: str, path: str | None = None) -> str:
    """Write the lines that do not parse, with their ``seq``, to a quarantine; returns its path."""
    path = path or scratch_path(spark, "signal_quarantine")
    parse_signal_feed(read_table(spark, folder, "signal_feed"))[1].write.mode("overwrite").parquet(path)
    return path


def signal_late_window_counts(
    spark: SparkSession,
    folder: str,
    side_output_path: str | None = None,
    quarantine_path: str | None = None,
    corrections_path: str | None = None,
) -> DataFrame:
    """Cars per signal and 5-second event-time window with a 2 s watermark and 5 s allowed
    lateness: the final window totals. Too-late readings are written unchanged to a side
    output, unparseable lines to a quarantine, and the corrected total emitted for each late
    reading to a corrections output."""
    quarantine_unparsed(spark, folder, quarantine_path)
    shared_root(spark)  # the checkpoint below needs the session's shared folder
    # All outputs read one materialised copy in the shared checkpoint folder instead of
    # classifying again; the copy also cuts the lineage of the watermark scan.
    c = classified_readings(spark, folder, with_line=True).checkpoint(eager=True)
    too_late = c.where(F.col("lateness") == lateness.TOO_LATE).select("seq", "line", "signal_id", "cars", "event_ms")
    too_late.write.mode("overwrite").parquet(side_output_path or scratch_path(spark, "signal_too_late"))
    late_corrections(c).write.mode("overwrite").parquet(corrections_path or scratch_path(spark, "signal_corrections"))
    return late_window_totals(c)


def late_corrections(classified: DataFrame) -> DataFrame:
    """The corrected window total emitted for each late reading: the window's running total
    over its accepted readings up to and including the late one."""
    accepted = classified.where(F.col("lateness") != lateness.TOO_LATE)
    running_totals = running.running_sum(
        accepted.select("seq", "signal_id", "window_start_ms", "cars", "lateness"),
        ["signal_id", "window_start_ms"], "seq", "cars", "total_cars",
    )
    return running_totals.where(F.col("lateness") == lateness.LATE).select(
        "seq",
        "signal_id",
        millis_to_ts("window_start_ms").alias("window_start"),
        millis_to_ts(F.col("window_start_ms") + WINDOW_MS).alias("window_end"),
        "total_cars",
    )


SIGNAL_LATE_WINDOW_COUNTS_SQL = f"""WITH {WATERMARK_CTE}
SELECT signal_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       CAST(sum(cars) AS BIGINT) AS total_cars, arg_max(event_ms, seq) AS last_event_ms
FROM cls WHERE lateness <> 'too_late' GROUP BY signal_id, ws"""


def signal_too_late_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The side output of the late-data job: readings past their window's allowed lateness."""
    c = classified_readings(spark, folder, with_line=True)
    return c.where(F.col("lateness") == lateness.TOO_LATE).select("seq", "line", "signal_id", "cars", "event_ms")


SIGNAL_TOO_LATE_READINGS_SQL = f"""WITH {WATERMARK_CTE}
SELECT seq, line, signal_id, cars, event_ms FROM cls WHERE lateness = 'too_late'"""


def signal_bounded_watermark_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Readings and cars per signal and 5-second event-time window under a 2 s bounded
    out-of-orderness watermark with no allowed lateness (late readings are dropped)."""
    r = readings(spark, folder)
    c = lateness.classify_lateness(r, "seq", "event_ms", WINDOW_MS, DELAY_MS, 0)
    kept = c.where(F.col("lateness") == lateness.ON_TIME)
    out = kept.groupBy("signal_id", "window_start_ms").agg(
        F.count(F.lit(1)).alias("readings"), F.sum(F.col("cars").cast("bigint")).alias("total_cars")
    )
    return out.select(
        "signal_id",
        millis_to_ts("window_start_ms").alias("window_start"),
        millis_to_ts(F.col("window_start_ms") + WINDOW_MS).alias("window_end"),
        "readings",
        "total_cars",
    )


SIGNAL_BOUNDED_WATERMARK_COUNTS_SQL = f"""WITH {WATERMARK_CTE}
SELECT signal_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       count(*) AS readings, CAST(sum(cars) AS BIGINT) AS total_cars
FROM cls WHERE watermark_ms IS NULL OR watermark_ms < ws + 4999 GROUP BY signal_id, ws"""


def signal_feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per signal: readings, repeated lines, lateness classes, cars lost to lateness, and delays.

    Shows what a watermark delay and an allowed lateness would cost: ``p99_delay_ms`` is the
    smallest delay that 99% of a signal's readings don't exceed. Repeated lines are found by
    counting each line of a signal first, so that no task holds all lines of a busy one.
    """
    delay = ts_to_millis("arrival_ts") - F.col("event_ms")
    r = classified_readings(spark, folder, with_line=True).withColumn("delay_ms", delay)
    classes = {"on_time": lateness.ON_TIME, "late": lateness.LATE, "too_late": lateness.TOO_LATE}
    lines = r.groupBy("signal_id", "line").agg(
        F.count("*").alias("readings"),
        *[F.count_if(F.col("lateness") == v).alias(k) for k, v in classes.items()],
        F.sum(F.when(F.col("lateness") == lateness.TOO_LATE, F.col("cars")).otherwise(0)).alias("lost_cars"),
        F.max("delay_ms").alias("max_delay_ms"),
    )
    totals = lines.groupBy("signal_id").agg(
        F.sum("readings").alias("readings"),
        (F.sum("readings") - F.count("*")).alias("repeats"),
        *[F.sum(c).alias(c) for c in (*classes, "lost_cars")],
        F.max("max_delay_ms").alias("max_delay_ms"),
    )
    delays = readings(spark, folder).select("signal_id", delay.alias("delay_ms"))
    usual = exact_percentile(delays, ["signal_id"], "delay_ms", 99, "p99_delay_ms")
    return totals.join(usual, "signal_id").select(
        "signal_id", "readings", "repeats", *classes, "lost_cars", "p99_delay_ms", "max_delay_ms"
    )


SIGNAL_FEED_HEALTH_SQL = f"""WITH {WATERMARK_CTE},
delays AS (SELECT *, CAST(floor(epoch_us(arrival_ts) / 1000) AS BIGINT) - event_ms AS delay_ms FROM cls),
ranked AS (SELECT *, row_number() OVER (PARTITION BY signal_id ORDER BY delay_ms) AS place,
                  count(*) OVER (PARTITION BY signal_id) AS n FROM delays)
SELECT signal_id, count(*) AS readings, count(*) - count(DISTINCT line) AS repeats,
       count(*) FILTER (lateness = 'on_time') AS on_time, count(*) FILTER (lateness = 'late') AS late,
       count(*) FILTER (lateness = 'too_late') AS too_late,
       CAST(coalesce(sum(cars) FILTER (lateness = 'too_late'), 0) AS BIGINT) AS lost_cars,
       min(delay_ms) FILTER (place >= (n * 99 + 99) // 100) AS p99_delay_ms, max(delay_ms) AS max_delay_ms
FROM ranked GROUP BY signal_id"""


HEAVY_CARS = 8


def signal_traffic_jams(spark: SparkSession, folder: str) -> DataFrame:
    """Jams per signal: runs of two or more readings by event time that all report more than eight cars.

    Repeated readings count once, so neither resent lines nor the order of arrival change a jam.
    """
    distinct = readings(spark, folder).select("signal_id", "cars", "event_ms").distinct()
    heavy = windows.runs_where(distinct, ["signal_id"], ["event_ms", "cars"], F.col("cars") > HEAVY_CARS)
    jams = heavy.groupBy("signal_id", "run").agg(
        F.min("event_ms").alias("start_ms"), F.max("event_ms").alias("end_ms"), F.count("*").alias("readings"),
        F.max("cars").alias("peak_cars"), F.sum(F.col("cars").cast("bigint")).alias("total_cars"),
    )
    return jams.where("readings > 1").drop("run")


SIGNAL_TRAFFIC_JAMS_SQL = f"""WITH {READINGS_CTE},
d AS (SELECT DISTINCT signal_id, cars, event_ms FROM readings),
r AS (SELECT *, row_number() OVER (PARTITION BY signal_id ORDER BY event_ms, cars)
              - row_number() OVER (PARTITION BY signal_id, cars > 8 ORDER BY event_ms, cars) AS run FROM d)
SELECT signal_id, min(event_ms) AS start_ms, max(event_ms) AS end_ms, count(*) AS readings, max(cars) AS peak_cars,
       CAST(sum(cars) AS BIGINT) AS total_cars
FROM r WHERE cars > 8 GROUP BY signal_id, run HAVING count(*) > 1"""
