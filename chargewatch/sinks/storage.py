"""Stored extracts, exports and the cleaned attempt table."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from chargewatch.functions.columns import week_start
from chargewatch.schemas import CHARGE_ATTEMPTS
from chargewatch.sinks.versioned import VersionedFolder, new_run_id

VALID_PLATFORMS = ("sam", "mcb", "yamato")
# Ingest checks in the order their failure is reported.
INGEST_CHECKS = ("null_timestamp", "null_msisdn", "null_tariff", "bad_platform")


class SnapshotStore:
    """Extracts stored per dataset, period and country.

    ``load`` serves a stored period unless ``refresh`` is asked for, in
    which case (or when nothing is stored) it computes the extract, writes
    it partitioned by country and commits it with its schema and the
    countries it covers.  An empty result is a committed snapshot with no
    rows (its country list tells "empty" from "never fetched"); a failing
    computation commits nothing and raises.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def folder(self, dataset: str, period: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.root}/snapshots/{dataset}/{period}")

    def load_all(self, extracts: dict[str, Callable[[], DataFrame]], period: str, countries: Iterable[str] = (),
                 refresh: bool = False) -> dict[str, DataFrame]:
        """The stored extracts of a period.  Those missing are all written
        before any is committed, so a failing source stores nothing."""
        folders = {dataset: self.folder(dataset, period) for dataset in extracts}
        written = []
        for dataset, compute in extracts.items():
            folder = folders[dataset]
            if not refresh and folder.current() is not None:
                continue
            df, run_id = compute(), new_run_id()
            path = folder.run_path(run_id)
            df.write.mode("errorifexists").partitionBy("country_code").parquet(path)
            stored = [r[0] for r in self.spark.read.schema(df.schema).parquet(path).select("country_code").distinct().collect()]
            covered = sorted({c for c in countries if c is not None} | {c for c in stored if c is not None})
            written.append((folder, run_id, df.schema.json(), covered))
        for folder, run_id, schema, covered in written:
            folder.commit(run_id, schema=schema, countries=covered)
        return {dataset: self._read(folder) for dataset, folder in folders.items()}

    def load(self, dataset: str, period: str, compute: Callable[[], DataFrame], countries: Iterable[str] = (),
             refresh: bool = False) -> DataFrame:
        return self.load_all({dataset: compute}, period, countries, refresh)[dataset]

    def _read(self, folder: VersionedFolder) -> DataFrame:
        current = folder.current()
        schema = StructType.fromJson(json.loads(current["schema"]))
        return self.spark.read.schema(schema).parquet(folder.run_path(current["run_id"])).select(*schema.fieldNames())

    def coverage(self, dataset: str, period: str) -> list[str] | None:
        current = self.folder(dataset, period).current()
        return None if current is None else list(current["countries"])


def check_attempts(attempts: DataFrame) -> DataFrame:
    """Add ``reason``: the first failed ingest check, NULL for a valid row."""
    reason = (
        F.when(F.col("timestamp").isNull(), F.lit(INGEST_CHECKS[0]))
        .when(F.col("msisdn").isNull(), F.lit(INGEST_CHECKS[1]))
        .when(F.col("tariff").isNull(), F.lit(INGEST_CHECKS[2]))
        .when(~F.coalesce(F.col("platform").isin(*VALID_PLATFORMS), F.lit(False)), F.lit(INGEST_CHECKS[3]))
    )
    return attempts.withColumn("reason", reason)


class AttemptTable:
    """The cleaned attempt table and its quarantine, written in one pass.

    Every run writes a complete new version, partitioned by outcome,
    country and week, and commits it; readers see the newest committed
    version, so rerunning on the same input yields the same table.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = VersionedFolder(spark, f"{root.rstrip('/')}/attempts")

    def ingest(self, attempts: DataFrame) -> str:
        checked = check_attempts(attempts.select(*CHARGE_ATTEMPTS.fieldNames()))
        out = checked.withColumn("outcome", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
        out = out.withColumn("week_start", week_start("timestamp"))

        def write(path: str) -> None:
            # Tasks get whole partitions, large ones split, so that each holds few files.
            even = out.hint("rebalance", "outcome", "country_code", "week_start")
            even.write.mode("errorifexists").partitionBy("outcome", "country_code", "week_start").parquet(path)

        return self.folder.write(write)

    def _part(self, outcome: str) -> DataFrame:
        path = self.folder.current_path()
        if path is None:
            raise RuntimeError("no attempt table has been ingested yet")
        base = f"{path}/outcome={outcome}"
        fields = [f for f in CHARGE_ATTEMPTS.fields if f.name != "country_code"]
        schema = StructType(
            fields
            + [
                StructField("reason", StringType(), True),
                StructField("country_code", StringType(), True),
                StructField("week_start", DateType(), True),
            ]
        )
        return self.spark.read.schema(schema).option("basePath", base).parquet(base)

    def clean(self) -> DataFrame:
        return self._part("clean").select(*CHARGE_ATTEMPTS.fieldNames(), "week_start")

    def quarantine(self) -> DataFrame:
        return self._part("quarantine").select(*CHARGE_ATTEMPTS.fieldNames(), "reason")


def write_sorted(df: DataFrame, path: str, order: list) -> None:
    """Write ``df`` globally sorted: range-partitioned by ``order``, each
    part sorted, so part files in name order hold the rows in order."""
    df.orderBy(*order).write.mode("errorifexists").parquet(path)
