"""Billable charge attempts counted per subscriber and service key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewatch.config import WeekSpan
from chargewatch.functions.columns import delivered_flag, week_start

__all__ = ["billable_attempts", "delivered_flag", "each_usage_week", "usage_per_user", "week_start", "with_usage_keys"]
from chargewatch.schemas import USAGE_KEYS


def billable_attempts(attempts: DataFrame, span: WeekSpan) -> DataFrame:
    """Attempts in ``[span.start, span.end)`` with a positive tariff,
    delivered or not, tagged with their ``week_start``.

    Both bounds are literals on the stored column, so they reach the Parquet
    scan; ``between`` would wrongly include the end.
    """
    return attempts.where(
        (F.col("timestamp") >= F.lit(span.start))
        & (F.col("timestamp") < F.lit(span.end))
        & (F.col("tariff") > 0)
    ).withColumn("week_start", week_start("timestamp"))


def with_usage_keys(attempts: DataFrame) -> DataFrame:
    """The warehouse's view of the key: a missing id or keyword is ``Unknown``."""
    return attempts.withColumn("rockman_id", F.coalesce(F.col("rockman_id"), F.lit("Unknown"))).withColumn(
        "service_identifier2", F.coalesce(F.col("service_identifier2"), F.lit("Unknown"))
    )


def usage_per_user(attempts: DataFrame, span: WeekSpan) -> DataFrame:
    """One row per usage key, whose ``weeks`` list each week with billable attempts
    (``week_start``), all of them and the delivered ones.

    Other NULL keys form their own groups; exact repeats count each time.
    The aggregate is partial before the shuffle, so a hot key (a test line
    with a tenth of all attempts) is combined map-side.  All weeks of a key
    share one row, so its long text keys are moved and stored once.
    """
    keyed = with_usage_keys(billable_attempts(attempts, span))
    sums, weeks = [], []
    for i, week in enumerate(span.weeks):
        this = F.col("week_start") == F.lit(week)
        sums += [F.count_if(this).alias(f"_all{i}"), F.count_if(this & (delivered_flag() == 1)).alias(f"_delivered{i}")]
        weeks.append(F.struct(F.lit(week).alias("week_start"), F.col(f"_all{i}").alias("total_transactions"),
                              F.col(f"_delivered{i}").alias("delivered_transactions")))
    used = F.filter(F.array(*weeks), lambda week: week["total_transactions"] > 0)
    return keyed.groupBy(*USAGE_KEYS).agg(*sums).select(*USAGE_KEYS, used.alias("weeks"))


def each_usage_week(usage: DataFrame) -> DataFrame:
    """One row per usage key and week with attempts."""
    return usage.select(*USAGE_KEYS, F.inline("weeks")).select(
        "week_start", *USAGE_KEYS, "total_transactions", "delivered_transactions")
