"""The weekly report: per service, users per attempt count, and its views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewatch.functions.columns import parse_threshold
from chargewatch.schemas import SERVICE_KEY


def bucket_histogram(
    histogram: DataFrame,
    services: DataFrame,
    bucket: str = "total_transactions",
    period: Sequence[str] = ("week_start",),
) -> DataFrame:
    """``histogram`` (users per service and bucket value) of the given ``services``,
    with their attributes; bucket 0 always exists."""
    keys = [*period, *SERVICE_KEY]
    buckets = histogram.groupBy(*keys).agg(F.collect_list(F.struct(bucket, "users")).alias("_buckets"))
    zero = f"array(named_struct('{bucket}', 0L, 'users', 0L))"
    filled = f"if(exists(_buckets, b -> b.{bucket} = 0), _buckets, concat({zero}, coalesce(_buckets, array())))"
    return services.join(buckets, keys, "left").select(*services.columns, F.expr(f"inline({filled})"))


def reported_services(assignment: DataFrame, countries: DataFrame) -> DataFrame:
    """Unmuted services of the countries under review."""
    return assignment.where(~F.col("muted")).join(countries, "country_code", "left_semi").drop("muted")


def weekly_report(
    assignment: DataFrame,
    histogram: DataFrame,
    countries: DataFrame,
    bucket: str = "total_transactions",
    period: Sequence[str] = ("week_start",),
) -> DataFrame:
    """One row per unmuted service and bucket value with users > 0, plus 0."""
    services = reported_services(assignment, countries)
    return _ordered(bucket_histogram(histogram, services, bucket, period), services, bucket, period)


def _ordered(report: DataFrame, services: DataFrame, bucket: str, period: Sequence[str]) -> DataFrame:
    rest = [c for c in services.columns if c not in period and c not in SERVICE_KEY]
    return report.select(*period, *SERVICE_KEY, *rest, bucket, "users")


def workbook_view(report: DataFrame, attributes: Sequence[str], period: Sequence[str] = ()) -> DataFrame:
    """The reviewer's layout: six keys, attributes, active users, users never
    charged (bucket 0) and users charged at least once (sum of the other
    buckets, which can exceed active minus never because of fan-out)."""
    keys = [*period, *SERVICE_KEY]
    sums = report.groupBy(*keys).agg(
        F.sum(F.when(F.col("total_transactions") == 0, F.col("users")).otherwise(0)).cast("long").alias(
            "users_without"
        ),
        F.sum(F.when(F.col("total_transactions") > 0, F.col("users")).otherwise(0)).cast("long").alias(
            "users_with"
        ),
        F.first("active_users").alias("active_users"),
        *[F.first(a).alias(a) for a in attributes],
    )
    return sums.select(
        *period,
        *[k for k in SERVICE_KEY if k != "frequency"],
        *attributes,
        "active_users",
        "users_without",
        "users_with",
    )


def billing_summary(
    active: DataFrame, usage: DataFrame, matched: DataFrame, period: Sequence[str] = ("week_start",)
) -> DataFrame:
    """Per country and platform: active subscribers, all billable attempts
    and attempts matched to active subscribers (fan-out counted).

    ``matched`` has ``users`` per ``total_transactions``."""
    keys = [*period, "country_code", "platform"]
    act = active.groupBy(*keys).agg(F.count(F.lit(1)).alias("active_users"))
    tot = (
        usage.where(F.col("platform").isNotNull())
        .groupBy(*keys)
        .agg(F.sum("total_transactions").cast("long").alias("total_transactions"))
    )
    mat = matched.groupBy(*keys).agg(F.sum(F.col("total_transactions") * F.col("users")).cast("long").alias("matched_transactions"))
    countries = active.select(*period, "country_code").distinct()
    zero = F.lit(0).cast("long")
    return (
        act.join(tot, keys, "full_outer")
        .join(mat, keys, "full_outer")
        .join(countries, [*period, "country_code"], "left_semi")
        .select(
            *keys,
            F.coalesce("active_users", zero).alias("active_users"),
            F.coalesce("total_transactions", zero).alias("total_transactions"),
            F.coalesce("matched_transactions", zero).alias("matched_transactions"),
        )
    )


def threshold_breaches(report: DataFrame, period: Sequence[str] = ()) -> DataFrame:
    """Users below the rule's minimum and above its maximum, per service."""
    keys = [*period, *SERVICE_KEY]
    lo = parse_threshold("minimum_expected_transactions")
    hi = parse_threshold("maximum_expected_transactions")
    n = F.col("total_transactions")
    return (
        report.withColumn("minimum", lo)
        .withColumn("maximum", hi)
        .groupBy(*keys, "minimum", "maximum")
        .agg(
            F.sum(F.when(n < F.col("minimum"), F.col("users")).otherwise(0)).cast("long").alias("_below"),
            F.sum(F.when(n > F.col("maximum"), F.col("users")).otherwise(0)).cast("long").alias("_above"),
        )
        .select(
            *keys,
            "minimum",
            "maximum",
            F.when(F.col("minimum").isNotNull(), F.col("_below")).alias("users_below"),
            F.when(F.col("maximum").isNotNull(), F.col("_above")).alias("users_above"),
        )
    )


def report_pivot(report: DataFrame, buckets: Sequence[int], period: Sequence[str] = ()) -> DataFrame:
    """The report in wide form: one ``trx_<n>`` column per bucket, gaps 0.

    ``buckets`` must list every count present; a count outside it fails the
    job instead of silently losing users.
    """
    keys = [c for c in report.columns if c not in ("total_transactions", "users")]
    checked = report.withColumn(
        "total_transactions",
        F.when(
            F.col("total_transactions").isin(list(buckets)), F.col("total_transactions")
        ).otherwise(F.raise_error(F.concat(F.lit("bucket outside the pivot list: "),
                                           F.col("total_transactions").cast("string")))),
    )
    wide = checked.groupBy(*keys).pivot("total_transactions", list(buckets)).agg(F.sum("users"))
    return wide.select(
        *keys, *[F.coalesce(F.col(str(b)), F.lit(0)).cast("long").alias(f"trx_{b}") for b in buckets]
    )
