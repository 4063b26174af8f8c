"""Why billing missed its subscribers: mistyped numbers, and the cause behind each zero."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargewatch.config import AuditConfig, WeekSpan
from chargewatch.operators.linking import phone_link_columns
from chargewatch.schemas import SERVICE_KEY, USAGE_KEYS


def _digits_left_out(number: str, whole: str, shorter: str) -> Column:
    """``(error, rest)`` for everything that ``number`` shares with a number one digit away.

    Two numbers with one wrong digit are equal once it is left out at the same place.
    If one has a digit more, leaving that out gives the other: ``whole`` names the error
    that the full number tells of, ``shorter`` the one that it tells of with a digit left out.
    """
    rest = f"concat(left({number}, i - 1), substr({number}, i + 1))"
    return F.expr(f"""array_distinct(concat(
        array(named_struct('error', '{whole}', 'rest', {number})),
        flatten(transform(
            filter(sequence(1, greatest(length({number}), 1)), i -> substr({number}, i, 1) BETWEEN '0' AND '9'),
            i -> array(named_struct('error', 'wrong', 'rest', concat(i, ':', {rest})),
                       named_struct('error', '{shorter}', 'rest', {rest}))))))""")


def _index(numbers: DataFrame, number: str, keys: list[str], entries: Column) -> DataFrame:
    """The hash of each of a number's ``entries``, with the hash that stands for the number."""
    return numbers.select(number, *keys, F.inline(entries)).select(number, F.xxhash64(*keys, "error", "rest").alias("_entry"))


def miskeyed_msisdns(unmatched: DataFrame, active: DataFrame, config: AuditConfig = AuditConfig()) -> DataFrame:
    """Unmatched usage whose number is one digit away from that of a subscriber it would pair with by phone.

    Usage of a number that some active subscription of the country has is no slip and is
    left out.  Distinct numbers are compared, not rows, through an index of each number
    with one digit left out.  An entry of it belongs to at most ten numbers per place of the
    digit, so no key gets hot however often a number occurs; rows follow afterwards.
    The index has some 25 entries per number, so it holds hashes only.  The numbers whose
    hashes meet are then compared themselves.
    """
    masks = phone_link_columns(config)
    keys = ["country_code", *[m for m in masks if not m.endswith("msisdn")]]
    known = active.select("country_code", "msisdn").distinct()
    strange = unmatched.join(known, ["country_code", "msisdn"], "left_anti").withColumns(masks)
    usage = strange.select(*keys, "msisdn").where(F.col("msisdn").isNotNull()).distinct()
    phones = (
        active.where(F.col("rockman_id").isNull() & F.col("msisdn").isNotNull())
        .withColumns(masks).select(*keys, F.col("msisdn").alias("subscriber_msisdn")).distinct()
    )
    typed, meant = _digits_left_out("msisdn", "missing", "extra"), _digits_left_out("subscriber_msisdn", "extra", "missing")
    usage = usage.withColumn("_typed", F.xxhash64(*keys, "msisdn"))
    phones = phones.withColumn("_meant", F.xxhash64(*keys, "subscriber_msisdn"))
    close = _index(usage, "_typed", keys, typed).join(_index(phones, "_meant", keys, meant), "_entry").select("_typed", "_meant").distinct()
    both = close.join(usage, "_typed").join(phones, ["_meant", *keys])
    slips = both.select(*keys, "msisdn", "subscriber_msisdn", F.inline(F.array_intersect(typed, meant))).drop("rest").distinct()
    return strange.join(slips, [*keys, "msisdn"]).select(*USAGE_KEYS, "subscriber_msisdn", "error", "total_transactions")


def _bare(number: str) -> Column:
    return F.regexp_replace(number, r"\A\+", "")


def zero_charge_causes(
    uncharged: DataFrame, services: DataFrame, picked: DataFrame, usage: DataFrame, earlier: DataFrame,
) -> DataFrame:
    """Subscribers of the report's zero bucket per service and likely cause.

    ``uncharged`` are the active subscriptions without usage, ``services`` the reported
    services, ``usage`` the week's usage and ``earlier`` the billable attempts before it.
    The first cause that holds counts: ``no_schedule``, ``ended_schedule`` and ``free`` (not
    for the platform ``mcb``, which keeps no schedules), ``other_key`` (the number was
    charged, but under keys that don't link), ``stopped`` (it was tried before the week) and
    ``never_tried``.  Numbers are compared without a leading ``+``.
    """
    schedule = ["country_code", "serviceid", "operator_code"]
    phone = ["country_code", "_phone"]
    # One row per number, with whether it was tried in the week itself.
    tried = (
        usage.select("country_code", _bare("msisdn").alias("_phone"), F.lit(True).alias("_now"))
        .unionByName(earlier.select("country_code", _bare("msisdn").alias("_phone"), F.lit(False).alias("_now")))
        .groupBy(*phone).agg(F.max("_now").alias("_now"))
    )
    members = (
        uncharged.join(services.select(*SERVICE_KEY, "handled_by"), SERVICE_KEY)
        .join(picked.select(*schedule, F.struct("schedule_status").alias("_picked")), schedule, "left")
        .withColumn("_phone", _bare("msisdn")).join(tried, phone, "left")
    )
    scheduled = ~F.col("platform").eqNullSafe("mcb")
    cause = (
        F.when(scheduled & F.col("_picked").isNull(), "no_schedule")
        .when(scheduled & ~F.col("_picked.schedule_status").eqNullSafe("A"), "ended_schedule")
        .when(scheduled & ~F.coalesce(F.col("tariff") > 0, F.lit(False)), "free")
        .when(F.col("_now"), "other_key")
        .when(~F.col("_now"), "stopped")
        .otherwise("never_tried")
    )
    return members.groupBy(*SERVICE_KEY, cause.alias("cause"), "handled_by").agg(F.count(F.lit(1)).alias("subscribers"))


def attempts_before(attempts: DataFrame, span: WeekSpan) -> DataFrame:
    """Billable attempts before the first week of ``span``."""
    return attempts.where((F.col("tariff") > 0) & (F.col("timestamp") < F.lit(span.start)))
