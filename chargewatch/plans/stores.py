"""Jobs that keep data: stored extracts, the cleaned attempt table, exports,
and the usage tables maintained from the attempt feed.

Outputs go under ``output_root``, by default a folder per input set inside
the shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewatch.operators import lifetimes
from chargewatch.plans.audit import one_week
from chargewatch.plans.jobs import REVIEW_AS_OF, subscription_history, week_audit
from chargewatch.schemas import ACTIVE_COLUMNS, USAGE_COLUMNS, USAGE_KEYS
from chargewatch.sinks.batches import BatchTable
from chargewatch.sinks.storage import AttemptTable, SnapshotStore, check_attempts, write_sorted
from chargewatch.sinks.versioned import VersionedFolder, default_output_root, materialize, write_parquet
from chargewatch.sinks.weekly import WeeklyUsageTable
from chargewatch.sources.tables import AuditInputs, table_path
from chargewatch.streaming import attempts as feed
from chargewatch.streaming.landing import LandedAttempts

# Bumped when a stream's state layout changes, so old checkpoints are not reused.
STREAM_VERSION = "v2"


def _root(spark: SparkSession, data_dir: str, output_root: str | None) -> str:
    return output_root or default_output_root(spark, data_dir)


# -- stored extracts ---------------------------------------------------------------

def snapshot_extract(spark: SparkSession, data_dir: str, as_of: date = REVIEW_AS_OF,
                     output_root: str | None = None, refresh: bool = False) -> DataFrame:
    """Store the week's active subscriptions, picked schedules and usage per
    dataset, country and period, and return the stored active subscriptions.

    A stored period is reused unless ``refresh``; reruns and restarts thus
    work from one consistent snapshot of the sources.
    """
    audit = week_audit(spark, data_dir, as_of)
    store = SnapshotStore(spark, _root(spark, data_dir, output_root))
    period = audit.span.label()
    countries = [r[0] for r in audit.countries.collect()]
    extracts = {
        "picked_schedules": lambda: audit.picked_schedules,
        "usage_per_user": lambda: one_week(audit.usage).select(*USAGE_COLUMNS),
        "active_subscriptions": lambda: one_week(audit.active).select(*ACTIVE_COLUMNS),
    }
    return store.load_all(extracts, period, countries, refresh)["active_subscriptions"]


# The moments between which the stored subscriber snapshot is refreshed.
SNAPSHOTS = (datetime(2024, 3, 18), datetime(2024, 4, 1))


def subscriber_snapshot_changes(spark: SparkSession, data_dir: str, moments: tuple[datetime, datetime] = SNAPSHOTS,
                                output_root: str | None = None) -> DataFrame:
    """Store the subscriptions that exist at two moments and return what differs between the stored snapshots."""
    periods = materialize(subscription_history(spark, data_dir), "subscription-periods")
    stored = []
    for moment in moments:
        folder = VersionedFolder(spark, f"{_root(spark, data_dir, output_root)}/subscribers/{moment:%Y-%m-%dT%H%M%S}")
        folder.write(lambda path: write_parquet(lifetimes.snapshot_at(periods, moment), path))
        stored.append(spark.read.parquet(folder.current_path()))
    return lifetimes.compare_snapshots(*stored)


# -- the cleaned attempt table -------------------------------------------------------

def ingest_charge_attempts(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Validate the raw attempts, quarantine bad rows and write the clean
    rows partitioned by country and week; returns the clean table."""
    table = AttemptTable(spark, _root(spark, data_dir, output_root))
    table.ingest(AuditInputs.from_dir(spark, data_dir).charge_attempts)
    return table.clean()


def invalid_charge_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The attempts that an ingest run quarantines, with the first failed check."""
    return check_attempts(AuditInputs.from_dir(spark, data_dir).charge_attempts).where(F.col("reason").isNotNull())


# -- exports ------------------------------------------------------------------------

def usage_export(spark: SparkSession, data_dir: str, as_of: date = REVIEW_AS_OF,
                 output_root: str | None = None) -> DataFrame:
    """Write the week's usage sorted by country then the usage keys (byte
    order, NULLs last) and return the files read back in that order."""
    audit = week_audit(spark, data_dir, as_of)
    order = [F.col(k).asc_nulls_last() for k in USAGE_KEYS]
    folder = VersionedFolder(spark, f"{_root(spark, data_dir, output_root)}/exports/usage/{audit.span.label()}")
    usage = one_week(audit.usage).select(*USAGE_COLUMNS)
    run_id = folder.write(lambda path: write_sorted(usage, path, order))
    return spark.read.schema(usage.schema).parquet(folder.run_path(run_id)).orderBy(*order)


# -- streams ------------------------------------------------------------------------

def _stream_paths(spark: SparkSession, data_dir: str, output_root: str | None, name: str) -> tuple[str, str]:
    base = f"{_root(spark, data_dir, output_root)}/streams/{name}/{STREAM_VERSION}"
    return f"{base}/table", f"{base}/checkpoint"


def _source(data_dir: str) -> str:
    return table_path(data_dir, "charge_attempts") + "*"


def usage_per_user_stream(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Weekly usage per subscriber kept current from the attempt stream;
    rows arriving more than two days after their week are left out."""
    stream = feed.attempts_stream(spark, _source(data_dir))
    path, checkpoint = _stream_paths(spark, data_dir, output_root, "usage_per_user")
    table = BatchTable(spark, path, feed.weekly_usage(stream).schema, feed.add_up(feed.WEEKLY_KEYS))
    feed.run_available(stream, table, checkpoint, feed.weekly_usage)
    return table.read()


def attempt_volume_hourly_stream(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Attempts and deliveries per country and event-time hour from the stream."""
    stream = feed.attempts_stream(spark, _source(data_dir))
    path, checkpoint = _stream_paths(spark, data_dir, output_root, "attempt_volume_hourly")
    table = BatchTable(spark, path, feed.hourly_volume(stream).schema, feed.add_up(feed.HOURLY_KEYS))
    feed.run_available(stream, table, checkpoint, feed.hourly_volume)
    return table.read()


def dedup_attempts_stream(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Every distinct attempt row of the stream, stored once."""
    stream = feed.attempts_stream(spark, _source(data_dir))
    path, checkpoint = _stream_paths(spark, data_dir, output_root, "distinct_attempts_by_arrival")
    table = feed.distinct_attempts_table(spark, path)
    feed.run_available(stream, table, checkpoint, lambda batch: feed.unseen_attempts(batch, table))
    return table.read().drop(feed.ARRIVED_ON)


def land_attempt_files(spark: SparkSession, source: str, output_root: str, max_files: int = 1000) -> DataFrame:
    """Take in the attempt files under ``source`` that have landed since the last run;
    returns the valid attempts of each file's latest delivery."""
    landed = LandedAttempts(spark, output_root)
    landed.land(source, max_files)
    return landed.attempts()


# -- incremental merge ----------------------------------------------------------------

def incremental_usage_merge(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Merge newly arrived attempts into the weekly usage table and return it."""
    table = WeeklyUsageTable(spark, f"{_root(spark, data_dir, output_root)}/tables/usage_by_week")
    table.merge(AuditInputs.from_dir(spark, data_dir).charge_attempts)
    return table.read()
