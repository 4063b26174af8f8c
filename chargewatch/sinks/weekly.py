"""The weekly usage table, kept current by merging newly arrived attempts.

The table is stored by week.  A merge reads and rewrites only the weeks that its
attempts belong to; the commit names, for every week, the run that holds it, so a
read opens one folder per week however many merges there were.  A merge that stops
before its commit changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewatch.functions.columns import delivered_flag, week_start
from chargewatch.operators.usage import with_usage_keys
from chargewatch.schemas import USAGE_COLUMNS, USAGE_KEYS
from chargewatch.sinks.versioned import VersionedFolder, materialize, new_run_id

KEYS = ["week_start", *USAGE_KEYS]
COUNTS = ["total_transactions", "delivered_transactions"]
SCHEMA = ", ".join(["week_start date", *[f"{key} string" for key in USAGE_KEYS], *[f"{count} bigint" for count in COUNTS]])


def _add_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in COUNTS])


class WeeklyUsageTable:
    """Usage per week and subscriber key, merged by date of arrival.

    The newest date of arrival may still be filling.  Its counts are kept apart and
    replaced by the next merge, which reads that date again; earlier dates are
    closed, added to their weeks and never read again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = VersionedFolder(spark, path)

    def _state(self) -> dict:
        return self.folder.current() or {"open_date": None, "open_run": None, "weeks": {}}

    def _read(self, weeks: dict[str, str], open_run: str | None = None) -> DataFrame:
        paths = [f"{self.folder.run_path(run)}/filling=false/week_start={week}" for week, run in sorted(weeks.items())]
        if open_run:
            paths.append(f"{self.folder.run_path(open_run)}/filling=true")
        if not paths:
            return self.spark.createDataFrame([], SCHEMA)
        return self.spark.read.schema(SCHEMA).option("basePath", self.folder.path).parquet(*paths).select(*KEYS, *COUNTS)

    def merge(self, attempts: DataFrame) -> None:
        """Take in the billable ``attempts`` that have arrived since the last merge."""
        state = self._state()
        new = attempts.where(F.col("received_at").isNotNull() & F.col("timestamp").isNotNull() & (F.col("tariff") > 0))
        if state["open_date"]:
            new = new.where(F.col("received_at") >= F.lit(state["open_date"]).cast("timestamp_ntz"))
        new = with_usage_keys(new.withColumns({"week_start": week_start("timestamp"), "received_on": F.to_date("received_at")}))
        arrived = materialize(new.groupBy("received_on", *KEYS).agg(
            F.count(F.lit(1)).alias("total_transactions"), F.sum(delivered_flag()).cast("long").alias("delivered_transactions")
        ), "arrived-usage")
        newest = arrived.agg(F.max("received_on")).first()[0]
        if newest is None:
            return
        closed = arrived.where(F.col("received_on") < F.lit(newest))
        touched = [r[0].isoformat() for r in closed.select("week_start").distinct().collect()]
        stored = self._read({week: run for week, run in state["weeks"].items() if week in touched})
        merged = _add_up(stored.unionByName(closed.drop("received_on"))).withColumn("filling", F.lit(False))
        filling = arrived.where(F.col("received_on") == F.lit(newest)).drop("received_on").withColumn("filling", F.lit(True))
        run_id = new_run_id()
        rows = merged.unionByName(filling).repartition("week_start", F.pmod(F.hash(*USAGE_KEYS), F.lit(16)))
        rows.write.mode("errorifexists").partitionBy("filling", "week_start").parquet(self.folder.run_path(run_id))
        self.folder.commit(run_id, open_date=newest.isoformat(), open_run=run_id, weeks=state["weeks"] | dict.fromkeys(touched, run_id))

    def read(self) -> DataFrame:
        state = self._state()
        return _add_up(self._read(state["weeks"], state["open_run"])).select("week_start", *USAGE_COLUMNS)
