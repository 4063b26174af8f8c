"""Small hand-built input tables for unit tests.

All rows here are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from chargewatch.schemas import INPUT_SCHEMAS
from chargewatch.sources.tables import AuditInputs


def table(spark, name, rows):
    """Rows as dicts; missing columns are NULL."""
    schema = INPUT_SCHEMAS[name]
    tuples = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(tuples, schema)


def inputs(spark, **tables) -> AuditInputs:
    return AuditInputs(**{name: table(spark, name, tables.get(name, [])) for name in INPUT_SCHEMAS})


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.0001"))
