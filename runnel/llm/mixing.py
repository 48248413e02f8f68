"""Mixing sources to target weights along a curriculum.

Every source gets a share of the mix by its weight, and a schedule says how that share is
spread over the training run. The schedule's integral, turned round, tells at which point of
the run a source has been asked for a given number of words: a document stands where the words
before it in its source have been used up. A source that is asked for more words than it has
starts again from its first document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Parts that the documents of a source are dealt into, so that no task orders a whole source.
PARTS = 4096


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``source, source_size, target, ramp`` from ``source, source_size``.

    Sources in code-point order, the null source last, take ``weights`` in turn. Together they
    get ``share`` times all words. A target stops at ``most`` times its source's size; what is
    left over goes to the others by weight. ``ramp`` is the slope of the source's schedule.
    """
    one = Window.orderBy(F.col("source").isNull(), "source")  # one row for each source
    turn = (F.row_number().over(one) - 1) % len(weights)
    s = sizes.withColumn("turn", turn).withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("turn") + 1).cast("double"))
    s = s.withColumn("cap", most * F.col("source_size")).withColumn("level", F.col("cap") / F.col("weight"))
    # A source is full if the budget suffices to raise every source to its level.
    upto = Window.orderBy("level").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy()
    s = s.withColumn("budget", share * F.sum("source_size").over(whole))
    above = F.sum("weight").over(whole) - F.sum("weight").over(upto)
    s = s.withColumn("full", F.sum("cap").over(upto) + F.col("level") * above <= F.col("budget"))
    left = F.col("budget") - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0)).over(whole)
    open_weight = F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(whole)
    target = F.when(F.col("full"), F.col("cap")).otherwise(F.col("weight") * left / open_weight)
    ramp = F.lit(0.5) - F.col("turn") / F.lit(max(1, len(weights) - 1))
    return s.select("source", "source_size", target.cast("double").alias("target"), ramp.alias("ramp"))


def position_at(done: Column, ramp: Column) -> Column:
    """The point of the run, 0 to 1, at which a share ``done`` of a source's words is used.

    The schedule is the line ``1 + ramp * (1 - 2t)``, whose integral is ``t + ramp * t * (1 - t)``.
    """
    b = 1 + ramp
    root = F.sqrt(F.greatest(b * b - 4 * ramp * done, F.lit(0.0)))
    return F.least(2 * done / (b + root), F.lit(1.0))


def mix(
    docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """``doc_id, size, source, source_size, target, taken, positions`` for every document.

    ``size`` counts the words of the whole text (null: 0). ``taken`` is the size times the
    copies taken and ``positions`` holds the place of each copy in the run. Within a source the
    order is by a hash of the document, so reruns agree; a source's taken words miss its target
    by half a document at most. Documents without words are taken once, at no cost.

    Rows come in the order of the run, by the first place of each document; those that the mix
    leaves out come last.
    """
    d = placed(sized(docs).checkpoint(), ["place", "doc_id"], weights, share, most)
    d = d.withColumn("first", F.coalesce(F.get("positions", F.lit(0)), F.lit(2.0)))
    d = d.repartitionByRange("first", "doc_id").sortWithinPartitions("first", "doc_id")
    return d.select("doc_id", "size", "source", "source_size", "target", (F.col("size") * F.size("positions")).alias("taken"), "positions")


def sized(docs: DataFrame, *others: Column) -> DataFrame:
    """``doc_id, source, size, place, part`` and ``others`` of every row."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")
    rows = docs.select("doc_id", "source", size, *others)
    return rows.withColumn("place", F.xxhash64("doc_id", "size")).withColumn("part", F.pmod("place", F.lit(PARTS)))


def placed(
    sized: DataFrame, order: list[str], weights: tuple[float, ...] = (5.0, 2.0, 1.0), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Every row of ``sized`` with ``source_size, target, positions``; ``order`` is that within a part."""
    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), weights, share, most)
    starts = parts.select("source", "part", F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("part_start"))
    starts = starts.alias("a").join(targets.alias("b"), F.col("a.source").eqNullSafe(F.col("b.source"))).select("a.*", "source_size", "target", "ramp")

    within = Window.partitionBy("source", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = sized.withColumn("start", F.sum("size").over(within) - F.col("size")).alias("d").join(
        starts.alias("s"), (F.col("d.part") == F.col("s.part")) & F.col("d.source").eqNullSafe(F.col("s.source"))
    )
    first = F.col("start") + F.col("part_start")
    # Pass k over the source takes the document if its middle word is within the target.
    passes = F.sequence(F.lit(0), F.ceil(F.lit(most)).cast("int") - 1)
    used = F.transform(passes, lambda k: first + k * F.col("source_size"))
    used = F.when(F.col("size") > 0, F.filter(used, lambda u: u + F.col("size") / 2 < F.col("target"))).otherwise(F.slice(used, 1, 1))
    d = d.withColumn("used", used)
    done = F.transform("used", lambda u: position_at(F.least(u / F.greatest(F.col("target"), F.lit(1.0)), F.lit(1.0)), F.col("ramp")))
    return d.select(*[f"d.{c}" for c in sized.columns], "source_size", "target", done.alias("positions"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents themselves as the mix takes them, repeats included, in order of position.

    Columns are those of ``docs``. Each row has its own places, whether or not others share its
    ``doc_id`` or it has none.
    """
    rows = placed(sized(docs, F.struct(*docs.columns).alias("row")), ["place", "doc_id", "row.text"], **options)
    taken = rows.select("row.*", F.explode("positions").alias("__position"))
    return taken.repartitionByRange("__position").sortWithinPartitions("__position", "doc_id").select(docs.columns)
