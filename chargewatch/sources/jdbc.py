"""Reading the audit's inputs straight from the operational databases.

The SAM platform keeps one database per country (``<cc>db``), MCB one
database for all countries, and the warehouse holds the charge attempts.
Large tables are read with parallel range reads on a numeric column: one
bounds query per table, then ``num_partitions`` concurrent range queries.
Filters applied to the returned DataFrames (for example the review week on
the attempts) are pushed into the databases' SQL by Spark's JDBC source.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewatch.schemas import INPUT_SCHEMAS
from chargewatch.sources.tables import AuditInputs


@dataclass(frozen=True)
class Database:
    """A JDBC connection: URL, driver class and connection properties
    (user, password, ...)."""

    url: str
    driver: str | None = None
    properties: Mapping[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        opts = {"url": self.url, **self.properties}
        if self.driver:
            opts["driver"] = self.driver
        return opts


def read_table(
    spark: SparkSession,
    db: Database,
    table: str,
    partition_column: str | None = None,
    num_partitions: int = 8,
    fetch_size: int = 10_000,
) -> DataFrame:
    """``table`` as a DataFrame; with ``partition_column``, read in
    ``num_partitions`` parallel ranges between the column's min and max."""
    reader = spark.read.format("jdbc").options(**db.options()).option("fetchsize", fetch_size)
    if partition_column is None:
        return reader.option("dbtable", table).load()
    bounds = (
        spark.read.format("jdbc")
        .options(**db.options())
        .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}")
        .load()
        .first()
    )
    if bounds is None or bounds[0] is None:
        return reader.option("dbtable", table).load()
    return (
        reader.option("dbtable", table)
        .option("partitionColumn", partition_column)
        .option("lowerBound", int(bounds[0]))
        .option("upperBound", int(bounds[1]) + 1)
        .option("numPartitions", num_partitions)
        .load()
    )


def _typed(df: DataFrame, name: str) -> DataFrame:
    """Cast a database read to the declared schema of input ``name``."""
    schema = INPUT_SCHEMAS[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_country_shards(
    spark: SparkSession,
    databases: Mapping[str, Database],
    table: str,
    name: str,
    partition_column: str | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """The same table from one database per country, tagged with its country."""
    out = None
    for country, db in sorted(databases.items()):
        part = read_table(spark, db, table, partition_column, num_partitions).withColumn(
            "country_code", F.lit(country)
        )
        part = _typed(part, name)
        out = part if out is None else out.unionByName(part)
    if out is None:
        raise ValueError("no country databases given")
    return out


def extract_inputs(
    spark: SparkSession,
    sam: Mapping[str, Database],
    mcb: Database,
    warehouse: Database,
    rules: DataFrame,
    num_partitions: int = 8,
    mcb_schema: str = "mcb",
    warehouse_table: str = "transactions",
) -> AuditInputs:
    """All audit inputs read from the databases.

    ``sam`` maps a country code to its SAM database.  The rule sheet comes
    from elsewhere (a CSV export, see :mod:`chargewatch.sources.rules_csv`).
    """
    def mcb_table(t: str, name: str, part: str | None = None) -> DataFrame:
        return _typed(read_table(spark, mcb, f"{mcb_schema}.{t}", part, num_partitions), name)

    return AuditInputs(
        sam_account=read_country_shards(spark, sam, "account", "sam_account", "accountid", num_partitions),
        sam_service=read_country_shards(spark, sam, "service", "sam_service"),
        sam_sub_schedule=read_country_shards(spark, sam, "sub_schedule", "sam_sub_schedule"),
        mcb_subscription=mcb_table("subscription", "mcb_subscription", "subscription_id"),
        mcb_gateway=mcb_table("gateway", "mcb_gateway"),
        mcb_operator=mcb_table("operator", "mcb_operator"),
        mcb_country=mcb_table("country", "mcb_country"),
        mcb_scenario_service=mcb_table("scenario_service", "mcb_scenario_service"),
        mcb_service=mcb_table("service", "mcb_service"),
        mcb_product_distribution=mcb_table("product_distribution", "mcb_product_distribution"),
        charge_attempts=_typed(
            read_table(spark, warehouse, warehouse_table, "trx_id", num_partitions), "charge_attempts"
        ),
        broadcast_config=rules,
    )
