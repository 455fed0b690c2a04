"""Sequences of warnings and errors that come before service outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlog.config import BUSINESS_ZONE
from fleetlog.functions.text import is_error, is_warning
from fleetlog.functions.timefmt import local_date
from fleetlog.operators.incidents import masked_message, outages

_DAY = ("hostname", "day")


def _steps(found: DataFrame, rows: DataFrame) -> DataFrame:
    """Records that can continue the sequences: each is its pattern's next one for completions from ``since`` until before ``next``.

    Between two completions, only a pattern's first record matters.  A busy host's records are reduced
    to these before they meet the sequences.
    """
    ends = found.groupBy(*_DAY).agg(F.sort_array(F.collect_set("at")).alias("ends"))
    after = F.size(F.filter("ends", lambda t: t < F.col("at")))  # completions before the record
    firsts = rows.join(ends, list(_DAY)).groupBy(*_DAY, "pattern", after.alias("after")).agg(F.min("at").alias("next")).where("after > 0")
    in_order = Window.partitionBy(*_DAY, "pattern").orderBy("next")
    return firsts.select(*_DAY, "pattern", "next", F.lag("next").over(in_order).alias("since"))


def _extended(found: DataFrame, rows: DataFrame, last: bool) -> DataFrame:
    """Sequences one pattern longer, each with a time at which a host's day completes it.

    That is the earliest time, or the latest if these sequences are the ``last`` and won't be made longer.
    A sequence meets one record per pattern, so every row is a different sequence or day: they are
    many, and grouping them would hold them all in memory.
    """
    if last:
        steps = rows.groupBy(*_DAY, "pattern").agg(F.max("at").alias("next")).withColumn("since", F.lit(None).cast("long"))
    else:
        steps = _steps(found, rows)
    is_next = (F.col("next") > F.col("at")) & (F.col("since").isNull() | (F.col("since") <= F.col("at")))
    return found.join(steps, list(_DAY)).where(is_next).select(*_DAY, "eve", "sequence", "pattern", F.col("next").alias("at"))


def outage_precursors(checks: DataFrame, logs: DataFrame, longest: int = 3, least: float = 0.01) -> DataFrame:
    """Sequences of message patterns that a larger share of eves than of other days contains.

    An eve is a host's day before one on which an outage of its services starts.  Only days with
    warnings or errors count.  Sequences have up to ``longest`` patterns, at strictly rising times, and
    are in at least the share ``least`` of all eves.  A sequence can't be more frequent than its
    beginning, so only frequent ones are made longer.  These go by numbers; their texts are put
    together once per sequence, not per day.  Without eves there are no rows.
    """
    day = lambda t: local_date(F.col(t), BUSINESS_ZONE)
    rows = logs.where(is_error(F.col("severity")) | is_warning(F.col("severity"))).select(
        "hostname", day("event_timestamp").alias("day"), F.unix_micros("event_timestamp").alias("at"),
        masked_message(F.col("message")).alias("text"),
    )
    eves = outages(checks).select("hostname", F.date_sub(day("down_from"), 1).alias("day"), F.lit(True).alias("eve")).distinct()
    found = (
        rows.groupBy(*_DAY, "text").agg(F.min("at").alias("at"))
        .join(eves, list(_DAY), "left").withColumn("eve", F.col("eve").isNotNull())
    ).checkpoint()
    days = found.select(*_DAY, "eve").distinct().agg(F.count_if("eve"), F.count_if(~F.col("eve"))).first()
    share = lambda n, of: F.col(n) / F.lit(float(of)) if of else F.lit(0.0)

    def frequent(found: DataFrame, *keys: str) -> DataFrame:
        counts = found.groupBy(*keys).agg(F.count_if("eve").alias("eves"), F.count_if(~F.col("eve")).alias("other_days"))
        return counts.where((F.col("eves") > 0) & (F.col("eves") >= F.lit(least) * days[0]))

    numbered = lambda counts: counts.withColumn("number", F.monotonically_increasing_id()).checkpoint()
    counts = result = numbered(frequent(found, "text"))
    patterns = counts.select(F.col("number").alias("pattern"), F.col("text").alias("pattern_text"))
    found = found.join(counts.select("text", F.col("number").alias("sequence")), "text").drop("text")
    if longest > 1:
        rows = rows.join(patterns.withColumnRenamed("pattern_text", "text"), "text").select(*_DAY, "pattern", "at").checkpoint()
    for length in range(2, longest + 1):
        last = length == longest
        longer = _extended(found, rows, last)
        if not last:
            longer = longer.checkpoint()
        begun = counts.select(F.col("number").alias("sequence"), F.col("text").alias("begun_text"))
        counts = numbered(
            frequent(longer, "sequence", "pattern").join(begun, "sequence").join(patterns, "pattern")
            .withColumn("text", F.concat_ws("\n", "begun_text", "pattern_text")).drop("begun_text", "pattern_text")
        )
        result = result.unionByName(counts.drop("sequence", "pattern"))
        if not last:
            numbers = counts.select("sequence", "pattern", "number")
            found = longer.join(numbers, ["sequence", "pattern"]).select(*_DAY, "eve", F.col("number").alias("sequence"), "at")
    # shares compared as products of whole numbers, so that equal ones are equal
    more = F.col("eves") * days[1] > F.col("other_days") * days[0]
    return result.where(more if days[1] else F.lit(True)).select(
        F.col("text").alias("sequence"), "eves", "other_days", share("eves", days[0]).alias("eve_share"), share("other_days", days[1]).alias("other_share")
    )
