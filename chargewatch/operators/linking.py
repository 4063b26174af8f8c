"""Pairing subscriptions with usage rows.

A subscription that carries a shared id (``rockman_id``) pairs with usage of
the same id; one without pairs by phone keys, which differ per country (see
:class:`chargewatch.config.AuditConfig`).  An id that finds nothing is not
retried by phone, and the id ``Unknown`` pairs with every id-less usage row.
Pairs fan out: usage has more keys than the link, so a subscription can pair
with several usage rows and a usage row with several subscriptions.

Physical plan.  Both branches and all countries are one equi-join on a
unified key ``(kind, id-or-phone, a, b)``: a subscription has one key, a
usage row offers two (its id and its phone keys).  Keys a country does not
link on are the constant ``''`` on *both* sides (never NULL, which would
match nothing).  The join is an inner join plus an anti-join rather than one
left outer join: usage is the hot side (all id-less usage shares the id
``Unknown``), and adaptive execution can split skewed partitions of either
side of an inner join but only of an outer join's preserved side.  The
anti-join probes *distinct* usage keys, which a partial aggregate shrinks
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargewatch.config import AuditConfig

MASKED_PREFIX = "_lk_"


def _link_key_union(config: AuditConfig) -> list[str]:
    keys = list(config.default_link_keys)
    for country_keys in config.link_keys.values():
        for k in country_keys:
            if k not in keys:
                keys.append(k)
    return keys


def _masked(key: str, config: AuditConfig) -> Column:
    """``key`` for countries that link on it, ``''`` for the others."""
    in_default = key in config.default_link_keys
    exceptions = [cc for cc, keys in config.link_keys.items() if (key in keys) != in_default]
    cc = F.col("country_code")
    if in_default:
        if not exceptions:
            return F.col(key)
        return F.when(cc.isin(exceptions), F.lit("")).otherwise(F.col(key))
    return F.when(cc.isin(exceptions), F.col(key)).otherwise(F.lit(""))


def phone_link_columns(config: AuditConfig) -> dict[str, Column]:
    return {MASKED_PREFIX + k: _masked(k, config) for k in _link_key_union(config)}


LINK_KEYS = ["_lk_kind", "_lk_main", "_lk_a", "_lk_b"]


def _phone_parts(config: AuditConfig) -> tuple[Column, list[Column]]:
    masks = phone_link_columns(config)
    main = masks.pop(MASKED_PREFIX + "msisdn")
    return main, list(masks.values())


def subscription_link_key(subs: DataFrame, config: AuditConfig = AuditConfig()) -> DataFrame:
    """Add the link key: ``('id', id, '', '')`` for a subscription with an id,
    ``('phone', msisdn, masked keys...)`` otherwise."""
    main, rest = _phone_parts(config)
    if len(rest) != len(LINK_KEYS) - 2:
        raise ValueError("phone links support msisdn plus two optional keys")
    has_id = F.col("rockman_id").isNotNull()
    return subs.withColumns(
        {
            "_lk_kind": F.when(has_id, F.lit("id")).otherwise(F.lit("phone")),
            "_lk_main": F.when(has_id, F.col("rockman_id")).otherwise(main),
            "_lk_a": F.when(has_id, F.lit("")).otherwise(rest[0]),
            "_lk_b": F.when(has_id, F.lit("")).otherwise(rest[1]),
        }
    )


def usage_link_probes(usage: DataFrame, config: AuditConfig = AuditConfig(), kinds: Sequence[str] = ("id", "phone")) -> DataFrame:
    """Each usage row under both keys it can be reached by: its id and its
    phone keys (two rows per usage row), or only under those of ``kinds``."""
    main, rest = _phone_parts(config)
    probes = {
        "id": F.struct(F.lit("id").alias("k"), F.col("rockman_id").alias("m"), F.lit("").alias("a"), F.lit("").alias("b")),
        "phone": F.struct(F.lit("phone").alias("k"), main.alias("m"), rest[0].alias("a"), rest[1].alias("b")),
    }
    return usage.withColumn("_probe", F.explode(F.array(*[probes[kind] for kind in kinds]))).withColumns(
        {
            "_lk_kind": F.col("_probe.k"),
            "_lk_main": F.col("_probe.m"),
            "_lk_a": F.col("_probe.a"),
            "_lk_b": F.col("_probe.b"),
        }
    ).drop("_probe")


def pair(
    subs: DataFrame,
    usage: DataFrame,
    carry: dict[str, str],
    config: AuditConfig = AuditConfig(),
    period: Sequence[str] = ("week_start",),
) -> tuple[DataFrame, DataFrame]:
    """Pairs of subscriptions and usage rows, and the subscriptions without one.

    ``carry`` maps usage columns to the names they take in the pairs.  Returns
    ``(pairs, unpaired)``: ``pairs`` has the subscription columns plus the
    carried ones; ``unpaired`` has the subscription columns only.  Both link
    branches are one equi-join on the unified key.
    """
    sub_cols = subs.columns
    keys = [*period, "country_code", *LINK_KEYS]
    keyed = subscription_link_key(subs, config)
    probes = usage_link_probes(usage, config)
    payload = probes.select(*keys, *[F.col(src).alias(dst) for src, dst in carry.items()])
    pairs = payload.join(keyed, keys, "inner").select(*sub_cols, *carry.values())
    reachable = probes.select(*keys).distinct()
    unpaired = keyed.join(reachable, keys, "left_anti").select(*sub_cols)
    return pairs, unpaired


def pair_aggregated(
    subs: DataFrame,
    rows: DataFrame,
    group_cols: Sequence[str],
    aggs: Sequence[Column],
    config: AuditConfig = AuditConfig(),
    period: Sequence[str] = ("week_start",),
) -> DataFrame:
    """Subscriptions paired with ``rows`` aggregated per link key.

    For results that only sum or reduce over a subscription's pairs, the
    rows are first aggregated per probe key (plus ``group_cols``): all rows
    reachable by the id ``Unknown`` in a country become one row per group
    value instead of one per phone, so the hot key never fans out.
    """
    keys = [*period, "country_code", *LINK_KEYS]
    probes = usage_link_probes(rows, config).groupBy(*keys, *group_cols).agg(*aggs)
    names = [c for c in probes.columns if c not in keys]
    keyed = subscription_link_key(subs, config)
    return probes.join(keyed, keys, "inner").select(*subs.columns, *names)


def weekly_totals(subs: DataFrame, usage: DataFrame, config: AuditConfig = AuditConfig()) -> DataFrame:
    """``subs``, active from ``first_week`` to ``last_week``, with the attempts they pair with in each of these weeks.

    ``weeks`` lists every active week once, as ``week_start`` and ``attempts``, so that a
    subscription stays one row for all its weeks.
    """
    keys = ["country_code", *LINK_KEYS]
    weekly = usage_link_probes(usage, config).groupBy("week_start", *keys).agg(F.sum("total_transactions").cast("long").alias("attempts"))
    tried = weekly.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("week_start", "attempts"))).alias("_tried"))
    weeks = """transform(sequence(first_week, last_week, INTERVAL 7 DAYS),
                         week -> named_struct('week_start', week, 'attempts', coalesce(try_element_at(_tried, week), 0L)))"""
    return subscription_link_key(subs, config).join(tried, keys, "left").select(*subs.columns, F.expr(weeks).alias("weeks"))


def _idle(first: str, last: str, bucket: str) -> str:
    """Entries of ``bucket`` 0 for the weeks from ``first`` to ``last``, if any."""
    weeks = f"if({first} <= {last}, sequence({first}, {last}, INTERVAL 7 DAYS), array())"
    return f"transform({weeks}, week -> named_struct('week_start', week, '{bucket}', 0L, '_rows', 1L))"


def paired_histogram(
    subs: DataFrame,
    usage: DataFrame,
    group_cols: Sequence[str],
    bucket: str = "total_transactions",
    whole: bool = False,
    config: AuditConfig = AuditConfig(),
    weeks: Sequence[date] = (),
) -> DataFrame:
    """``users`` per week, ``group_cols`` and value of ``bucket``, without building a single pair.

    Subscriptions with the same link key pair with the same usage rows.  Both sides are
    therefore counted per link key first, and the number of pairs is the product of two
    counts: the id ``Unknown`` of a country joins a few rows per service with a few
    counts, however many subscriptions and attempts carry it.

    ``subs`` are active from ``first_week`` to ``last_week``, or in their ``week_start`` only.
    A subscription counts once per usage row it pairs with or, with ``whole``, once for
    the sum of them; one without pairs counts at 0.  ``usage`` lists its ``weeks`` or has one row per week.

    Only ids can be shared by very many rows, as ``Unknown`` is, so only they are counted
    before the shuffle; phones are dealt out once and counted where they arrive.
    With ``weeks``, all that can occur, the users of all weeks travel in one row.
    """
    if "first_week" not in subs.columns:
        subs = subs.withColumns({"first_week": F.col("week_start"), "last_week": F.col("week_start")})
    if "weeks" not in usage.columns:
        usage = usage.withColumn("weeks", F.array(F.struct("week_start", bucket)))
    keys = ["country_code", *LINK_KEYS]
    groups = [c for c in group_cols if c != "week_start"]
    same = dict.fromkeys([*keys, *groups, "first_week", "last_week"])
    alike = subscription_link_key(subs, config).groupBy(*same).agg(F.count(F.lit(1)).alias("_subs"))

    used = F.expr(f"transform(weeks, week -> named_struct('week_start', week.week_start, '{bucket}', week.{bucket}, '_rows', 1L))").alias("_weeks")
    by_id, by_phone = (usage_link_probes(usage, config, [kind]).select(*keys, used) for kind in ("id", "phone"))
    counted = ["week_start", *keys] if whole else ["week_start", *keys, bucket]
    summed = bucket if whole else "_rows"
    by_id = by_id.select(*keys, F.inline("_weeks")).groupBy(*counted).agg(F.sum(summed).cast("long").alias(summed))
    by_id = by_id.select(*keys, F.array(F.struct("week_start", bucket, F.lit(1).cast("long").alias("_rows") if whole else "_rows")).alias("_weeks"))
    rows = by_id.unionByName(by_phone).repartition(*keys).select(*keys, F.inline("_weeks"))
    # The rows get into order for the weeks below anyway, so those that count together are added up in it.
    together = Window.partitionBy(*keys, *[c for c in counted if c not in keys]).orderBy(bucket)
    everything = together.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rows.withColumns({"_nth": F.row_number().over(together), summed: F.sum(summed).over(everything)}).where("_nth = 1").drop("_nth")
    # Subscriptions meet the rows of all weeks at once.  A row also stands for the weeks without
    # usage since the row before it, and the last one for those after it.
    in_time = Window.partitionBy(*keys).orderBy("week_start", bucket)
    rows = rows.withColumns({"_before": F.lag("week_start").over(in_time), "_after": F.lead("week_start").over(in_time)})
    since = "greatest(first_week, date_add(_before, 7))"
    until = "least(last_week, date_sub(week_start, 7))"
    met = alike.join(rows, keys, "left").select(*groups, "_subs", F.expr(f"""inline(concat(
        filter(array(named_struct('week_start', week_start, '{bucket}', {bucket}, '_rows', _rows)),
               row -> row.week_start BETWEEN first_week AND last_week),
        {_idle(since, until, bucket)},
        if(week_start IS NOT NULL AND _after IS NULL, {_idle("greatest(first_week, date_add(week_start, 7))", "last_week", bucket)}, array())))"""))
    users = F.col("_subs") * F.col("_rows")
    if not weeks:
        return met.groupBy("week_start", *groups, bucket).agg(F.sum(users).alias("users"))
    sums = [F.sum(F.when(F.col("week_start") == F.lit(week), users).otherwise(0)).alias(f"_users{i}") for i, week in enumerate(weeks)]
    each = F.array(*[F.struct(F.lit(week).alias("week_start"), F.col(f"_users{i}").alias("users")) for i, week in enumerate(weeks)])
    found = met.groupBy(*groups, bucket).agg(*sums).select(*groups, bucket, F.inline(each)).where("users > 0")
    return found.select("week_start", *groups, bucket, "users")


def unpaired_usage(
    usage: DataFrame,
    subs: DataFrame,
    config: AuditConfig = AuditConfig(),
    period: Sequence[str] = ("week_start",),
) -> DataFrame:
    """Usage rows that pair with no subscription in ``subs``."""
    cols = usage.columns
    masks = phone_link_columns(config)
    id_keys = [*period, "country_code", "rockman_id"]
    phone_keys = [*period, "country_code", *masks]
    sub_ids = subs.where(F.col("rockman_id").isNotNull()).select(*id_keys).distinct()
    sub_phones = subs.where(F.col("rockman_id").isNull()).withColumns(masks).select(*phone_keys).distinct()
    return (
        usage.join(sub_ids, id_keys, "left_anti")
        .withColumns(masks)
        .join(sub_phones, phone_keys, "left_anti")
        .select(*cols)
    )


def link(
    active: DataFrame,
    usage: DataFrame,
    config: AuditConfig = AuditConfig(),
    period: Sequence[str] = ("week_start",),
) -> DataFrame:
    """Every active subscription with each usage row it pairs with.

    Unpaired subscriptions give one row with both counts 0.  Adds
    ``total_transactions``, ``delivered_transactions``, ``users`` = 1 and the
    internal flag ``_paired``.
    """
    pairs, unpaired = pair(
        active,
        usage,
        {"total_transactions": "total_transactions", "delivered_transactions": "delivered_transactions"},
        config,
        period,
    )
    zero = F.lit(0).cast("long")
    return (
        pairs.withColumn("_paired", F.lit(True))
        .unionByName(
            unpaired.withColumn("total_transactions", zero)
            .withColumn("delivered_transactions", zero)
            .withColumn("_paired", F.lit(False))
        )
        .withColumn("users", F.lit(1).cast("long"))
    )
