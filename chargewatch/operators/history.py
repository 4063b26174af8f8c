"""Week-by-week views over a span of review weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargewatch.config import WeekSpan
from chargewatch.functions.columns import week_start
from chargewatch.operators.subscriptions import active_in_weeks
from chargewatch.schemas import SERVICE_KEY

WEEK = "week_start"


def zero_charge_trend(report_by_week: DataFrame) -> DataFrame:
    """Per week and reported service: users never charged and their share."""
    return report_by_week.where(F.col("total_transactions") == 0).select(
        WEEK,
        *SERVICE_KEY,
        "active_users",
        F.col("users").alias("zero_users"),
        (F.col("users") / F.col("active_users")).alias("zero_share"),
    )


def zero_charge_spikes(
    trend: DataFrame,
    lookback_weeks: int = 4,
    min_active: int = 20,
    sigmas: float = 3.0,
    min_jump: float = 0.05,
) -> DataFrame:
    """Service-weeks whose never-charged share jumps above the service's own
    previous ``lookback_weeks`` weeks (all of which must be present).

    A range window over the week's day number per service: each partition is
    one service's handful of weeks, so no partition grows with the data.
    """
    day = F.datediff(F.col(WEEK), F.lit("1970-01-05").cast("date"))
    w = Window.partitionBy(*SERVICE_KEY).orderBy(day).rangeBetween(-7 * lookback_weeks, -7)
    stats = trend.withColumns(
        {
            "_n": F.count(F.lit(1)).over(w),
            "baseline_mean": F.avg("zero_share").over(w),
            "baseline_std": F.stddev_pop("zero_share").over(w),
        }
    )
    flagged = stats.where(
        (F.col("_n") == lookback_weeks)
        & (F.col("active_users") >= min_active)
        & (F.col("zero_share") > F.col("baseline_mean") + F.lit(sigmas) * F.col("baseline_std"))
        & (F.col("zero_share") > F.col("baseline_mean") + F.lit(min_jump))
    )
    return flagged.select(WEEK, *SERVICE_KEY, "zero_share", "baseline_mean", "baseline_std")


def active_subscribers_by_week(subscriptions: DataFrame, span: WeekSpan) -> DataFrame:
    return (
        active_in_weeks(subscriptions, span)
        .groupBy(WEEK, "country_code", "platform")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )


def subscriber_churn(subscriptions: DataFrame, span: WeekSpan) -> DataFrame:
    """Subscriptions started and ended (status exactly ``I``) per week."""
    in_span = F.col(WEEK).between(F.lit(span.first), F.lit(span.last))
    started = subscriptions.select(
        week_start("createdate").alias(WEEK), "country_code", "platform",
        F.lit(1).alias("s"), F.lit(0).alias("e"),
    )
    ended = subscriptions.where(F.col("status") == "I").select(
        week_start("updatedate").alias(WEEK), "country_code", "platform",
        F.lit(0).alias("s"), F.lit(1).alias("e"),
    )
    return (
        started.unionByName(ended)
        .where(in_span)
        .groupBy(WEEK, "country_code", "platform")
        .agg(F.sum("s").cast("long").alias("started"), F.sum("e").cast("long").alias("ended"))
        .where((F.col("started") > 0) | (F.col("ended") > 0))
    )


def week_over_week(report_two_weeks: DataFrame, previous, current) -> DataFrame:
    """Never-charged and active users of two weeks side by side per service."""
    per = report_two_weeks.groupBy(WEEK, *SERVICE_KEY).agg(
        F.first("active_users").alias("active_users"),
        F.sum(F.when(F.col("total_transactions") == 0, F.col("users")).otherwise(0)).cast("long").alias("zero"),
    )
    is_prev = F.col(WEEK) == F.lit(previous)
    is_cur = F.col(WEEK) == F.lit(current)
    side = per.groupBy(*SERVICE_KEY).agg(
        F.max(F.when(is_prev, F.col("active_users"))).alias("active_prev"),
        F.max(F.when(is_cur, F.col("active_users"))).alias("active_cur"),
        F.max(F.when(is_prev, F.col("zero"))).alias("zero_prev"),
        F.max(F.when(is_cur, F.col("zero"))).alias("zero_cur"),
    )
    return side.withColumn("zero_delta", F.col("zero_cur") - F.col("zero_prev"))
