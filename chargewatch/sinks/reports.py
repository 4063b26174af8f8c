"""Report folders: one folder per review period, one CSV per country.

Layout under ``<root>/reports/<start>_<end>/``: each run writes
``run=<id>/csv/country=<CC>/part-*.csv`` (a header, rows in service-key
order), ``run=<id>/report`` and ``run=<id>/summary`` as typed Parquet, then
commits.  Readers follow the newest commit, so a rerun replaces the whole
period (a country that lost its rows loses its file) and a stopped run
changes nothing.  A backfill writes all weeks in one run and commits each
week's folder separately, so rerunning one week replaces only that week.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from chargewatch.config import period_label
from chargewatch.schemas import SERVICE_KEY
from chargewatch.sinks.versioned import VersionedFolder, new_run_id

REPORT_ORDER = [*SERVICE_KEY, "total_transactions"]
_WEEK = timedelta(days=7)
MAX_CONCURRENT_WEEKS = 8

# Texts are written exactly: surrounding spaces kept, '' written as a quoted
# empty field and NULL as \N, so the two read back apart.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nullValue": "\\N",
    "multiLine": True,
    "escape": '"',
}


def period_folder(spark: SparkSession, root: str, start, end) -> VersionedFolder:
    return VersionedFolder(spark, f"{root}/reports/{period_label(start, end)}")


def write_country_csv(report: DataFrame, path: str) -> None:
    """One CSV file with a header per country, rows ordered by the service
    key then the attempt count.

    All rows of a country go to one task, and the task's sort starts with
    the partition column, so the writer adds no sort of its own.  A report
    holds a few rows per service, so one task per country stays small.
    """
    (
        report.withColumn("country", F.col("country_code"))
        .repartition("country")
        .sortWithinPartitions("country", *REPORT_ORDER)
        .write.mode("errorifexists")
        .partitionBy("country")
        .options(**CSV_OPTIONS)
        .csv(path)
    )


def read_country_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """CSV files read back with every column as text."""
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path).select(*columns)


def write_week_reports(
    spark: SparkSession,
    root: str,
    weeks: list,
    report: DataFrame,
    summary: DataFrame | None = None,
) -> dict:
    """Write the reports of ``weeks`` (rows carry ``week_start``) into one
    period folder per week and commit each; returns week -> run folder.

    The weeks are computed once into a staging copy partitioned by week;
    each period folder is then filled from its own partition, so every week
    is replaced independently and a week without rows is committed empty.
    """
    run_id = new_run_id()
    if len(weeks) == 1:
        return {weeks[0]: _write_one_week(spark, root, weeks[0], run_id, report, summary)}
    staging = f"{root}/reports/_staging/run={run_id}"
    report.write.mode("errorifexists").partitionBy("week_start").parquet(f"{staging}/report")
    if summary is not None:
        summary.write.mode("errorifexists").partitionBy("week_start").parquet(f"{staging}/summary")
    staged = spark.read.schema(report.schema).parquet(f"{staging}/report")
    staged_summary = (
        None if summary is None else spark.read.schema(summary.schema).parquet(f"{staging}/summary")
    )
    # Weeks are independent; their small writes run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=min(MAX_CONCURRENT_WEEKS, len(weeks))) as pool:
        paths = list(pool.map(
            lambda week: _write_one_week(spark, root, week, run_id, staged, staged_summary), weeks
        ))
    return dict(zip(weeks, paths))


def _write_one_week(spark: SparkSession, root: str, week, run_id: str, report: DataFrame,
                    summary: DataFrame | None) -> str:
    folder = period_folder(spark, root, week, week + _WEEK)
    path = folder.run_path(run_id)
    report.where(F.col("week_start") == F.lit(week)).drop("week_start").write.mode("errorifexists").parquet(
        f"{path}/report"
    )
    write_country_csv(spark.read.parquet(f"{path}/report"), f"{path}/csv")
    if summary is not None:
        (summary.where(F.col("week_start") == F.lit(week)).drop("week_start")
         .coalesce(1).write.mode("errorifexists").parquet(f"{path}/summary"))
    folder.commit(run_id, week_start=week.isoformat())
    return path


def current_week_report(spark: SparkSession, root: str, week) -> DataFrame | None:
    """The committed typed report of one week, or None if never written."""
    path = period_folder(spark, root, week, week + _WEEK).current_path()
    if path is None:
        return None
    return spark.read.parquet(f"{path}/report")
