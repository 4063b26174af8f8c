"""Folders whose content is replaced by committing a new version.

A rerun must replace a whole period folder (a country that lost its rows
must lose its file), and a run that stops half-way must leave the previous
content visible.  Deleting the old folder first would break the second
rule, so every run writes into a fresh ``run=<id>`` subfolder and then
records a commit marker under ``_commits/``; readers take the newest
committed run.  Old runs stay in place for the retention policy of the
storage; nothing here deletes data.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

COMMITS = "_commits"


def configured_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, if any."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return root.rstrip("/") if root else None


def work_root(spark: SparkSession) -> str:
    root = configured_root(spark)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
    return root


def dataset_tag(data_dir: str) -> str:
    """A short folder name for the inputs a job reads from."""
    base = re.sub(r"[^A-Za-z0-9_.-]", "_", data_dir.rstrip("/").rsplit("/", 1)[-1]) or "data"
    digest = hashlib.sha1(data_dir.encode("utf-8")).hexdigest()[:8]
    return f"{base}-{digest}"


def default_output_root(spark: SparkSession, data_dir: str) -> str:
    return f"{work_root(spark)}/chargewatch/{dataset_tag(data_dir)}"


def new_run_id() -> str:
    now = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


class VersionedFolder:
    """A folder holding committed runs; the newest committed run is current."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def run_path(self, run_id: str) -> str:
        return f"{self.path}/run={run_id}"

    def commit(self, run_id: str, **note: object) -> None:
        """Record ``run_id`` as complete; it becomes the current content."""
        record = json.dumps({"run_id": run_id, **note}, sort_keys=True, default=str)
        (
            self.spark.createDataFrame([(run_id, record)], "run_id string, note string")
            .coalesce(1)
            .write.mode("errorifexists")
            .json(f"{self.path}/{COMMITS}/{run_id}")
        )

    def commits(self) -> list[dict]:
        """All commit records, oldest first (one small row per run)."""
        try:
            rows = (
                self.spark.read.schema("run_id string, note string")
                .json(f"{self.path}/{COMMITS}/*")
                .collect()
            )
        except AnalysisException:
            return []
        return sorted((json.loads(r["note"]) for r in rows), key=lambda n: n["run_id"])

    def current(self) -> dict | None:
        commits = self.commits()
        return commits[-1] if commits else None

    def current_path(self) -> str | None:
        """Where the current content lives: its own run folder, or the folder
        a commit points to (a backfill writes many periods in one run)."""
        cur = self.current()
        if cur is None:
            return None
        return cur.get("path") or self.run_path(cur["run_id"])

    def write(self, write_fn, **note: object) -> str:
        """Run ``write_fn(path)`` into a fresh run folder, then commit it."""
        run_id = new_run_id()
        write_fn(self.run_path(run_id))
        self.commit(run_id, **note)
        return run_id


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(df: DataFrame, label: str = "intermediate") -> DataFrame:
    """Compute ``df`` once into a Parquet table in the shared checkpoint
    folder and read it back.

    This cuts the lineage like ``checkpoint()``, but in one job instead of
    two and in a columnar form later reads can prune.  The table is never
    overwritten; the folder's retention policy removes it.  Without a
    checkpoint folder ``df`` is returned as it is (recomputed where used).
    """
    spark = df.sparkSession
    root = configured_root(spark)
    if root is None:
        return df
    path = f"{root}/chargewatch-materialized/{label}-{new_run_id()}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
