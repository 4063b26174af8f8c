"""Streaming jobs over the charge-attempt feed.

Each job reads the attempts as a file stream with the declared schema and adds
every micro-batch's own result to a :class:`BatchTable`.  No result depends on the
order in which files land, so there are no watermarks and no row comes too late.
The stream's checkpoint and the table's commits together survive a stop at any
point without losing or repeating rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from chargewatch.functions.columns import delivered_flag, week_start
from chargewatch.operators.usage import with_usage_keys
from chargewatch.schemas import CHARGE_ATTEMPTS, USAGE_KEYS
from chargewatch.sinks.batches import PART, BatchTable

WEEKLY_KEYS = ["week_start", *USAGE_KEYS]
HOURLY_KEYS = ["country_code", "window_start"]
ARRIVED_ON = "arrived_on"


def attempts_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The attempts under ``source`` (a folder, a file or a glob) as a stream."""
    reader = spark.readStream.schema(CHARGE_ATTEMPTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def weekly_usage(attempts: DataFrame, allowance_days: int = 2) -> DataFrame:
    """Per week and usage key, billable attempts and delivered ones.

    A row counts only if it arrived (``received_at``) before its week's end
    plus ``allowance_days``, whenever it is processed.
    """
    rows = with_usage_keys(attempts.where(F.col("timestamp").isNotNull() & (F.col("tariff") > 0)))
    rows = rows.withColumn("week_start", week_start("timestamp"))
    rows = rows.where(F.col("received_at") < F.date_add("week_start", 7 + allowance_days).cast("timestamp_ntz"))
    return rows.groupBy(*WEEKLY_KEYS).agg(
        F.count(F.lit(1)).alias("total_transactions"), F.sum(delivered_flag()).cast("long").alias("delivered_transactions")
    )


def hourly_volume(attempts: DataFrame) -> DataFrame:
    """Attempts and deliveries per country and event-time hour; every row with a time counts."""
    hour = F.date_trunc("hour", "timestamp").cast("timestamp_ntz").alias("window_start")
    return attempts.where(F.col("timestamp").isNotNull()).groupBy("country_code", hour).agg(
        F.count(F.lit(1)).alias("attempts"), F.sum(delivered_flag()).cast("long").alias("delivered")
    )


def add_up(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Sum all other columns per key."""
    return lambda rows: rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in rows.columns if c not in keys])


def distinct_attempts_table(spark: SparkSession, path: str) -> BatchTable:
    """The table of distinct attempts, stored by date of arrival."""
    return BatchTable(spark, path, StructType([*CHARGE_ATTEMPTS, StructField(ARRIVED_ON, DateType())]), partition=ARRIVED_ON)


def unseen_attempts(batch: DataFrame, table: BatchTable) -> DataFrame:
    """The batch's distinct rows that the table lacks.

    Exact repeats share ``received_at``, so only stored rows of the batch's own
    arrival dates are read.  Rows without a time of arrival are stored under 1970-01-01.
    Equal rows are brought together in the parts that the table is written in, so each
    row moves once.
    """
    batch = batch.withColumn(ARRIVED_ON, F.coalesce(F.to_date("received_at"), F.lit("1970-01-01").cast("date")))
    dates = [r[0].isoformat() for r in batch.select(ARRIVED_ON).distinct().collect()]
    rows = batch.withColumn("_stored", F.lit(False)).unionByName(table.read(dates).withColumn("_stored", F.lit(True)))
    columns = table.schema.fieldNames()
    return table.dealt(rows).groupBy(*columns, PART).agg(F.max("_stored").alias("_stored")).where(~F.col("_stored")).select(*columns)


def run_available(stream: DataFrame, table: BatchTable, checkpoint: str, prepare: Callable[[DataFrame], DataFrame]) -> None:
    """Process everything available, then stop; ``prepare`` makes a micro-batch's rows for the table."""
    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: table.add(prepare(batch), batch_id))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
