"""What the change log says about subscriptions: periods, snapshots, and past weeks.

The platform tables only hold today's state, so a later change of status or operator
rewrites every old week.  The change log keeps each state with its time.  Here it
becomes one row per period with an unchanged state, and a past week takes the
subscriptions from the periods that were in force then.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargewatch.config import WeekSpan
from chargewatch.functions.columns import week_start
from chargewatch.operators.subscriptions import each_week

SUBSCRIPTION = ["country_code", "platform", "accountid"]
STATE = ["status", "operator_code"]


def subscription_periods(changes: DataFrame) -> DataFrame:
    """One row per subscription and longest stretch with the same status and operator.

    ``valid_to`` is NULL for the period still in force.  Of changes with the same time,
    the one logged last counts, whatever the order of the log otherwise.  Changes that
    leave the state as it was begin no new period; a delete ends one.
    """
    there = F.coalesce(F.col("operation") != "delete", F.lit(True))
    state = F.struct(there.alias("there"), *[F.when(there, F.col(c)).alias(c) for c in STATE])
    # Dealt out by subscription once: the choice among equal times and the windows then stay in place.
    final = changes.repartition(*SUBSCRIPTION).groupBy(*SUBSCRIPTION, "changed_at").agg(F.max_by(state, "change_id").alias("state"))
    in_time = Window.partitionBy(*SUBSCRIPTION).orderBy("changed_at")
    before = F.lag("state").over(in_time)
    turns = final.withColumn("new", before.isNull() | ~F.col("state").eqNullSafe(before)).where("new")
    return (
        turns.withColumn("valid_to", F.lead("changed_at").over(in_time))
        .where("state.there")
        .select(*SUBSCRIPTION, F.col("changed_at").alias("valid_from"), "valid_to", *[f"state.{c}" for c in STATE])
    )


def snapshot_at(periods: DataFrame, moment: datetime) -> DataFrame:
    """The subscriptions that exist at ``moment``, with their state."""
    at = F.lit(moment).cast("timestamp_ntz")
    return periods.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*SUBSCRIPTION, *STATE)


def compare_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Subscriptions that only one snapshot has, or that have another state in each."""
    sides = [df.select(*SUBSCRIPTION, F.struct(*STATE).alias(name)) for df, name in ((old, "old"), (new, "new"))]
    both = sides[0].join(sides[1], SUBSCRIPTION, "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.select(*SUBSCRIPTION, change.alias("change"), *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("old", "new") for c in STATE])


def _is_active() -> Column:
    """``A`` on every platform; MCB also writes the word."""
    return F.coalesce((F.col("status") == "A") | ((F.col("platform") == "mcb") & (F.col("status") == "active")), F.lit(False))


def active_weeks_then(periods: DataFrame, span: WeekSpan) -> DataFrame:
    """The subscriptions that were active throughout weeks of ``span``, with their operator at the end of
    each: one row per period and the consecutive weeks, ``first_week`` to ``last_week``, that it stands for.

    Active periods that follow each other without a gap form a run.  A period stands for
    the weeks that end in it, if its run had begun before they did.
    """
    in_time = Window.partitionBy(*SUBSCRIPTION).orderBy("valid_from")
    follows = F.coalesce(F.lag("valid_to").over(in_time) == F.col("valid_from"), F.lit(False))
    active = periods.where(_is_active()).withColumn("run", F.when(~follows, F.col("valid_from")))
    active = active.withColumn("run", F.last("run", ignorenulls=True).over(in_time))
    # The Monday after the run began, and the first week that ends after the period began.
    first = F.greatest(F.date_add(week_start("run"), 7), week_start("valid_from"), F.lit(span.first))
    last = F.least(week_start(F.col("valid_to") - F.expr("INTERVAL 7 DAYS")), F.lit(span.last))
    weeks = active.withColumns({"first_week": first, "last_week": last}).where("first_week <= last_week")
    return weeks.select("first_week", "last_week", *SUBSCRIPTION, "operator_code")


def active_then(periods: DataFrame, span: WeekSpan) -> DataFrame:
    """Per week of ``span``, the subscriptions active throughout it, and their operator at its end."""
    return each_week(active_weeks_then(periods, span))
