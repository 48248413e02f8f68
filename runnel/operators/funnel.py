"""Ordered steps per key: how far each key gets through a sequence of events.

A key's events are folded in time order: whoever has taken step k and then shows an event of step
k + 1 moves on. Such a fold looks sequential, but a stretch of time can be summed up without knowing
what came before it, by noting where each possible stage leads. These summaries are joined in time
order, so the events of one busy key are folded by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stages_reached(df: DataFrame, by: Sequence[str], seconds: str, step: str, steps: Sequence, span: int = 3_600) -> DataFrame:
    """``by`` and ``stage``: how many of ``steps`` each key took one after the other, from 0.

    The first step counts from its earliest event; each further one from its earliest event at or
    after the event of the step before. ``seconds`` is a whole number and events of other steps
    are ignored, as are those without a time. Repeated events change nothing. A task folds at most
    ``span`` seconds of a key at a time: that many different times for each step.
    """
    rank = F.array_position(F.lit(list(steps)), F.col(step)) - 1
    events = df.select(*by, F.col(seconds).alias("at"), rank.cast("int").alias("rank")).where("at is not null and rank >= 0")
    folded = events.groupBy(*by, F.floor(F.col("at") / span).alias("stretch")).agg(
        F.aggregate(
            F.sort_array(F.collect_set(F.struct("at", "rank"))),
            F.lit([*range(len(steps))]),
            lambda stages, e: F.transform(stages, lambda s: s + (s == e["rank"]).cast("int")),
        ).alias("leads")
    )
    stage = F.aggregate(
        F.sort_array(F.collect_list(F.struct("stretch", "leads"))),
        F.lit(0),
        lambda s, e: F.when(s < len(steps), F.get(e["leads"], s)).otherwise(s),
    )
    return folded.groupBy(*by).agg(stage.alias("stage"))
