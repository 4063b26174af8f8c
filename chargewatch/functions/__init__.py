"""Column expressions shared by the audit operators."""

from chargewatch.functions.columns import (
    billing_frequency,
    delivered_flag,
    gateway_from_group,
    id_text,
    parse_threshold,
    week_start,
)

__all__ = [
    "billing_frequency",
    "delivered_flag",
    "gateway_from_group",
    "id_text",
    "parse_threshold",
    "week_start",
]
