"""The review rule sheet and the assignment of rules to services.

A rule names a country and up to four match keys; a blank key is the
wildcard ``*``.  A rule applies to a service when every key equals the
service's value or is ``*``; its score adds 1, 2, 4 and 8 for gateway,
operator, short code and keyword when they are equal (a data value ``*``
equal to a rule ``*`` counts).  Only a positive score applies, so an
all-wildcard rule never does.  The best score wins, the lowest
``rule_order`` breaks ties, and the winner supplies all the attributes.

Physical plan.  Matching is a pure equi-join, not a theta join over all
rule/service pairs of a country: each distinct service emits 16 probe keys,
one per subset of match keys a rule may fix (the others set to ``*``), and
each rule is indexed under the subset of keys it fixes.  A service thus meets
exactly the rules that apply to it, and the work grows with services x 16,
not services x rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from chargewatch.functions.columns import nonblank_or, parse_threshold
from chargewatch.schemas import RULE_MATCH_KEYS, SERVICE_KEY

RULE_KEYS = ["country_code", *RULE_MATCH_KEYS]
WILDCARD = "*"
UNKNOWN_ATTRIBUTE = "?"
# Names a rule attribute may not take, because the report already uses them.
RESERVED_ATTRIBUTES = {"platform", "frequency", "active_users", "muted", "match_score", "week_start"}


def load_review_rules(sheet: DataFrame) -> DataFrame:
    """Typed rules: blank keys become ``*``, blank text attributes ``?``.

    A ``match_score`` column is dropped (the name is used while matching);
    an attribute named like a report column is rejected.
    """
    if "rule_order" not in sheet.columns:
        raise ValueError("the rule sheet needs a rule_order column")
    if "match_score" in sheet.columns:
        sheet = sheet.drop("match_score")
    attributes = [c for c in sheet.columns if c not in RULE_KEYS and c != "rule_order"]
    clash = sorted(set(attributes) & RESERVED_ATTRIBUTES)
    if clash:
        raise ValueError(f"rule attributes clash with report columns: {clash}")
    text = {f.name for f in sheet.schema.fields if isinstance(f.dataType, StringType)}
    return sheet.select(
        F.col("rule_order"),
        *[nonblank_or(F.col(k).cast("string"), WILDCARD).alias(k) for k in RULE_KEYS],
        *[
            (nonblank_or(F.col(a), UNKNOWN_ATTRIBUTE) if a in text else F.col(a)).alias(a)
            for a in attributes
        ],
    )


def rule_attributes(rules: DataFrame) -> list[str]:
    return [c for c in rules.columns if c not in RULE_KEYS and c != "rule_order"]


def review_countries(rules: DataFrame) -> DataFrame:
    """The countries named in the rule sheet (``*`` for a blank country)."""
    return rules.select("country_code").distinct()


def _fixed_mask() -> F.Column:
    mask = F.lit(0)
    for i, k in enumerate(RULE_MATCH_KEYS):
        mask = mask + F.when(F.col(k) != F.lit(WILDCARD), F.lit(1 << i)).otherwise(F.lit(0))
    return mask


def rule_candidates(service_keys: DataFrame, rules: DataFrame) -> DataFrame:
    """Every (service, rule) where the rule applies with a positive score.

    ``service_keys`` has ``country_code`` and the four match keys (no NULLs).
    Returns those columns plus ``rule_order``, ``score`` and the rule
    attributes.
    """
    attrs = rule_attributes(rules)
    probes = F.array(
        *[
            F.struct(
                F.lit(m).alias("mask"),
                *[
                    (F.col(k) if m >> i & 1 else F.lit(WILDCARD)).alias(k)
                    for i, k in enumerate(RULE_MATCH_KEYS)
                ],
            )
            for m in range(1 << len(RULE_MATCH_KEYS))
        ]
    )
    probe = service_keys.select(*RULE_KEYS, F.explode(probes).alias("_p")).select(
        *RULE_KEYS,
        F.col("_p.mask").alias("_mask"),
        *[F.col(f"_p.{k}").alias(f"_p_{k}") for k in RULE_MATCH_KEYS],
    )
    indexed = rules.select(
        F.col("country_code"),
        _fixed_mask().alias("_mask"),
        *[F.col(k).alias(f"_p_{k}") for k in RULE_MATCH_KEYS],
        *[F.col(k).alias(f"_r_{k}") for k in RULE_MATCH_KEYS],
        "rule_order",
        *attrs,
    )
    joined = probe.join(indexed, ["country_code", "_mask", *[f"_p_{k}" for k in RULE_MATCH_KEYS]], "inner")
    score = F.lit(0)
    for i, k in enumerate(RULE_MATCH_KEYS):
        score = score + F.when(F.col(f"_r_{k}") == F.col(k), F.lit(1 << i)).otherwise(F.lit(0))
    return (
        joined.withColumn("score", score.cast("int"))
        .where(F.col("score") > 0)
        .select(*RULE_KEYS, "rule_order", "score", *attrs)
    )


def best_rules(candidates: DataFrame, attrs: Sequence[str]) -> DataFrame:
    """The winning rule per service key: highest score, then lowest rule_order.

    A ``max`` over a struct is a hash aggregate with partial aggregation.
    """
    pref = F.struct(
        F.col("score"),
        (-F.col("rule_order")).alias("neg_order"),
        F.col("rule_order"),
        *[F.col(a) for a in attrs],
    )
    best = candidates.groupBy(*RULE_KEYS).agg(F.max(pref).alias("_best"))
    return best.select(*RULE_KEYS, *[F.col(f"_best.{c}").alias(c) for c in ("rule_order", "score", *attrs)])


def active_per_service(active: DataFrame, period: Sequence[str] = ("week_start",)) -> DataFrame:
    """Active subscription rows (not distinct phones) per service key; rows
    with a NULL in any key are left out."""
    return (
        active.dropna(subset=SERVICE_KEY)
        .groupBy(*period, *SERVICE_KEY)
        .agg(F.count(F.lit(1)).alias("active_users"))
    )


def muted_flag() -> F.Column:
    """Both thresholds are numbers below zero; never NULL."""
    lo = parse_threshold("minimum_expected_transactions")
    hi = parse_threshold("maximum_expected_transactions")
    return F.coalesce((lo < 0) & (hi < 0), F.lit(False))


def assign_rules(services: DataFrame, rules: DataFrame) -> DataFrame:
    """Give each service its best rule's attributes (``?`` when none applies)
    and the ``muted`` flag."""
    attrs = rule_attributes(rules)
    keys = services.select(*RULE_KEYS).distinct()
    best = best_rules(rule_candidates(keys, rules), attrs)
    text = {f.name for f in rules.schema.fields if isinstance(f.dataType, StringType)}
    joined = services.join(best.drop("rule_order", "score"), RULE_KEYS, "left")
    filled = joined.select(
        *services.columns,
        *[
            (F.coalesce(F.col(a), F.lit(UNKNOWN_ATTRIBUTE)) if a in text else F.col(a)).alias(a)
            for a in attrs
        ],
    )
    if {"minimum_expected_transactions", "maximum_expected_transactions"} <= set(attrs):
        return filled.withColumn("muted", muted_flag())
    return filled.withColumn("muted", F.lit(False))


def rule_match_candidates(services: DataFrame, rules: DataFrame) -> DataFrame:
    """All applying rules per service with score and a ``chosen`` flag."""
    keys = services.select(*RULE_KEYS).distinct()
    cands = rule_candidates(keys, rules).select(*RULE_KEYS, "rule_order", "score")
    best = best_rules(cands, []).select(*RULE_KEYS, F.col("rule_order").alias("_chosen"))
    flagged = cands.join(best, RULE_KEYS, "inner").withColumn(
        "chosen", F.col("rule_order") == F.col("_chosen")
    )
    return services.select(*SERVICE_KEY).join(flagged.drop("_chosen"), RULE_KEYS, "inner").select(
        *SERVICE_KEY, "rule_order", "score", "chosen"
    )


def rule_coverage(services: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule: services it applies to and services it wins."""
    # A rule of wildcards only is reported as never applying.
    matches = rule_match_candidates(services, rules).join(rules.where(_fixed_mask() > 0).select("rule_order"), "rule_order")
    counts = matches.groupBy("rule_order").agg(
        F.count(F.lit(1)).alias("applies_to"),
        F.sum(F.col("chosen").cast("long")).alias("wins"),
    )
    zero = F.lit(0).cast("long")
    return rules.select("rule_order", "country_code", "handled_by").join(counts, "rule_order", "left").select(
        "rule_order",
        "country_code",
        "handled_by",
        F.coalesce(F.col("applies_to"), zero).alias("applies_to"),
        F.coalesce(F.col("wins").cast("long"), zero).alias("wins"),
    )


def services_without_rule(services: DataFrame, rules: DataFrame) -> DataFrame:
    """Services that no rule of their country applies to."""
    keys = services.select(*RULE_KEYS).distinct()
    covered = rule_candidates(keys, rules).select(*RULE_KEYS).distinct()
    return services.join(covered, RULE_KEYS, "left_anti").select(*SERVICE_KEY, "active_users")
