"""Attempt files as they land: typed lines, and a new delivery in place of an older one.

A file may be delivered again under its name with lines corrected, added or gone.  The
delivery that landed last replaces all others, in whatever order they are processed.
Lines that cannot be read are kept apart with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewatch.schemas import ATTEMPT_LANDING, CHARGE_ATTEMPTS, MONEY
from chargewatch.sinks.batches import BatchTable
from chargewatch.streaming.attempts import run_available

PLATFORMS = ("sam", "mcb", "yamato")
LANDED_COLUMNS = ["line_id", "file_name", *CHARGE_ATTEMPTS.fieldNames()]


def typed_lines(lines: DataFrame) -> DataFrame:
    """Lines with the attempt's types, and ``reason``: the first check that a line fails, or NULL.

    Empty text is NULL.  Numbers and times must be written exactly as agreed; Spark alone
    would also read ``5d``, ``1e3`` or a date without a time.
    """
    text = [f.name for f in CHARGE_ATTEMPTS if f.name != "received_at"]
    lines = lines.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in text})
    time = F.when(F.col("timestamp").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"), F.replace("timestamp", F.lit("T"), F.lit(" ")))
    read = {
        "trx_id": F.when(F.col("trx_id").rlike(r"\A[0-9]{1,18}\z"), F.col("trx_id")).try_cast("long"),
        "timestamp": time.try_cast("timestamp_ntz"),
        "tariff": F.when(F.col("tariff").rlike(r"\A-?[0-9]{1,14}(\.[0-9]{1,4})?\z"), F.col("tariff")).try_cast(MONEY),
        "received_at": F.col("landed_at"),
    }
    reason = F.when(read["trx_id"].isNull(), "trx_id").when(read["timestamp"].isNull(), "timestamp").when(read["tariff"].isNull(), "tariff")
    reason = reason.when(F.col("msisdn").isNull(), "msisdn").when(~F.coalesce(F.col("platform").isin(*PLATFORMS), F.lit(False)), "platform")
    return lines.select(*[read.get(c, F.col(c)).alias(c) for c in LANDED_COLUMNS], reason.alias("reason"))


def latest_deliveries(rows: DataFrame) -> DataFrame:
    """The rows of each file's last delivery.  A delivery counts even if none of its lines can be read."""
    last = rows.groupBy("file_name").agg(F.max("received_at").alias("received_at"))
    return rows.join(last, ["file_name", "received_at"], "left_semi")


def landed_attempts(lines: DataFrame) -> DataFrame:
    """The valid attempts of a whole landing table at once."""
    return latest_deliveries(typed_lines(lines)).where("reason IS NULL").select(*LANDED_COLUMNS)


class LandedAttempts:
    """A table of attempts kept current from a folder that fills with delivered files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        schema = typed_lines(spark.createDataFrame([], ATTEMPT_LANDING)).schema
        self.table = BatchTable(spark, f"{self.path}/table", schema, latest_deliveries)

    def land(self, source: str, max_files: int = 1000) -> None:
        """Take in the files under ``source`` that no earlier run has seen, up to ``max_files`` at a time."""
        stream = self.spark.readStream.schema(ATTEMPT_LANDING).option("maxFilesPerTrigger", max_files).parquet(source)
        run_available(stream, self.table, f"{self.path}/checkpoint", typed_lines)

    def attempts(self) -> DataFrame:
        return self.table.read().where("reason IS NULL").select(*LANDED_COLUMNS)

    def unreadable(self) -> DataFrame:
        """Lines of the last deliveries that were set aside, with the ``reason``."""
        return self.table.read().where("reason IS NOT NULL")
