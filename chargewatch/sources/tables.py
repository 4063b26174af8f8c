"""Typed reads of the audit's Parquet inputs.

Every table is read with its declared schema (no inference), so filters and
column selections reach the Parquet scan as ``PushedFilters`` and a pruned
``ReadSchema``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chargewatch.schemas import FEED_SCHEMAS, INPUT_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``<data_dir>/<name>.parquet`` with its schema."""
    return spark.read.schema((INPUT_SCHEMAS | FEED_SCHEMAS)[name]).parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class AuditInputs:
    """The raw inputs of one audit: two subscription platforms, the billing
    schedules, the charge-attempt warehouse and the review rule sheet."""

    sam_account: DataFrame
    sam_service: DataFrame
    sam_sub_schedule: DataFrame
    mcb_subscription: DataFrame
    mcb_gateway: DataFrame
    mcb_operator: DataFrame
    mcb_country: DataFrame
    mcb_scenario_service: DataFrame
    mcb_service: DataFrame
    mcb_product_distribution: DataFrame
    charge_attempts: DataFrame
    broadcast_config: DataFrame

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> "AuditInputs":
        return cls(**{name: read_table(spark, data_dir, name) for name in INPUT_SCHEMAS})

    def replace(self, **tables: DataFrame) -> "AuditInputs":
        values = {name: getattr(self, name) for name in INPUT_SCHEMAS}
        values.update(tables)
        return AuditInputs(**values)
