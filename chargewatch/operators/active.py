"""Subscriptions active throughout the review weeks, with their schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewatch.config import AuditConfig, WeekSpan
from chargewatch.functions.columns import billing_frequency
from chargewatch.operators.subscriptions import active_weeks, clean_keywords
from chargewatch.schemas import ACTIVE_COLUMNS, MONEY


def attach_schedules(active: DataFrame, picked: DataFrame) -> DataFrame:
    """Add ``tariff``, ``billing_days`` and ``frequency`` from the picked schedule.

    The schedule is found on (country_code, serviceid, operator_code) whatever
    the subscription's platform.  Without one, frequency is -1, tariff -1 and
    billing days ``''``; frequency is derived before those defaults.
    """
    sched = picked.select(
        "country_code",
        "serviceid",
        "operator_code",
        F.col("tariff").alias("_tariff"),
        F.col("billing_days").alias("_days"),
    )
    joined = active.join(sched, ["country_code", "serviceid", "operator_code"], "left")
    return (
        joined.withColumn("frequency", billing_frequency("_days"))
        .withColumn("tariff", F.coalesce(F.col("_tariff"), F.lit(-1).cast(MONEY)))
        .withColumn("billing_days", F.coalesce(F.col("_days"), F.lit("")))
        .drop("_tariff", "_days")
    )


def active_subscriptions(
    subscriptions: DataFrame,
    picked: DataFrame,
    span: WeekSpan,
    config: AuditConfig = AuditConfig(),
) -> DataFrame:
    """Every subscription active throughout some week of ``span``, with its schedule and
    cleaned keyword.  Columns: ``first_week``, ``last_week`` + ACTIVE_COLUMNS."""
    return with_terms(active_weeks(subscriptions, span), picked, config)


def with_terms(active: DataFrame, picked: DataFrame, config: AuditConfig = AuditConfig()) -> DataFrame:
    """Active subscriptions and their weeks, with their schedule and cleaned keyword."""
    return clean_keywords(attach_schedules(active, picked), config).select("first_week", "last_week", *ACTIVE_COLUMNS)
