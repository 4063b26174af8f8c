"""From a report line back to the subscriber rows behind it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewatch.schemas import SERVICE_KEY

# Order in which a pasted report line fills the service key.
SELECTOR_KEYS = [
    "platform",
    "gateway",
    "operator_code",
    "service_identifier1",
    "service_identifier2",
    "frequency",
]
_UNSET = ""


def drilldown_service(linked: DataFrame, selector: Mapping[str, object]) -> DataFrame:
    """Linked rows equal to every supplied key; keys not supplied are free.

    Equality is exact; a NULL value equals nothing.
    """
    unknown = set(selector) - set(SERVICE_KEY)
    if unknown:
        raise ValueError(f"not service key columns: {sorted(unknown)}")
    cond = F.lit(True)
    for key, value in selector.items():
        cond = cond & F.coalesce(F.col(key) == F.lit(value), F.lit(False))
    return linked.where(cond)


def parse_selectors(selectors: DataFrame, column: str = "selector") -> DataFrame:
    """Split pasted tab-separated lines into the service key, from the left.

    Fields beyond six are ignored; a sixth field that is not an integer
    fails the job.  Adds ``_filled`` (1 to 6) and ``_sel_<key>`` columns.
    """
    fields = F.split(F.col(column), "\t", -1)
    filled = F.least(F.size(fields), F.lit(len(SELECTOR_KEYS)))
    cols = {"_filled": filled}
    for i, key in enumerate(SELECTOR_KEYS):
        value = F.when(F.lit(i) < filled, F.get(fields, i))
        if key == "frequency":
            parsed = F.trim(value).try_cast("int")
            value = F.when(
                value.isNotNull() & parsed.isNull(),
                F.raise_error(F.concat(F.lit("selector frequency is not an integer: "), value)),
            ).otherwise(parsed.cast("string"))
        cols[f"_sel_{key}"] = value
    return selectors.withColumns(cols)


def drilldown_selectors(linked: DataFrame, selectors: DataFrame, column: str = "selector") -> DataFrame:
    """Every (selector, linked row) pair where the row equals the selector's
    filled fields.

    An equi-join, not a scan of every row against every selector: each
    linked row offers one probe per prefix length (six), each selector is
    indexed under its own length, and unfilled positions are a constant on
    both sides.
    """
    parsed = parse_selectors(selectors, column)
    n = len(SELECTOR_KEYS)
    sel = parsed.select(
        F.col(column).alias("selector"),
        F.col("_filled").alias("_len"),
        *[
            F.when(F.lit(i) < F.col("_filled"), F.col(f"_sel_{k}")).otherwise(F.lit(_UNSET)).alias(f"_p{i}")
            for i, k in enumerate(SELECTOR_KEYS)
        ],
    )
    probes = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(length).alias("len"),
                    *[
                        (F.col(k).cast("string") if i < length else F.lit(_UNSET)).alias(f"p{i}")
                        for i, k in enumerate(SELECTOR_KEYS)
                    ],
                )
                for length in range(1, n + 1)
            ]
        )
    )
    rows = linked.withColumn("_probe", probes).withColumns(
        {"_len": F.col("_probe.len"), **{f"_p{i}": F.col(f"_probe.p{i}") for i in range(n)}}
    ).drop("_probe")
    keys = ["_len", *[f"_p{i}" for i in range(n)]]
    return rows.join(sel, keys, "inner").select("selector", *linked.columns)
