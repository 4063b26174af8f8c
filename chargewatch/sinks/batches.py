"""A table fed by a stream's micro-batches, each stored exactly once.

Every batch is written to a fresh folder and becomes part of the table when its
commit names that folder.  A batch that stopped before its commit is written again
elsewhere; one that was committed and is replayed is skipped.  Reading is one scan
over the committed folders.  When many have gathered, they are folded into one.
A partitioned table is not folded: it only grows, and its commits say which
partitions a batch holds, so a read opens no folder without wanted rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chargewatch.sinks.versioned import VersionedFolder, new_run_id, write_parquet

FOLD_AFTER = 50
PART = "_part"


class BatchTable:
    """``fold`` reduces stored rows to the table's content, for example by adding up counts.

    ``partition`` names a date column, never null, to store a table without ``fold`` by.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, fold: Callable[[DataFrame], DataFrame] | None = None,
                 partition: str | None = None):
        if fold and partition:
            raise ValueError("a partitioned table cannot be folded")
        self.spark = spark
        self.folder = VersionedFolder(spark, path)
        self.schema = schema
        self.fold = fold or (lambda rows: rows)
        self.partition = partition

    def _current(self) -> list[dict]:
        """The newest fold and the batches after it."""
        commits = sorted(self.folder.commits(), key=lambda c: (c["batch_id"], c["folded"]))
        folds = [i for i, c in enumerate(commits) if c["folded"]]
        return commits[folds[-1] :] if folds else commits

    def dealt(self, rows: DataFrame) -> DataFrame:
        """``rows`` dealt out for a partitioned table, equal ones together: each date in 16 parts, named in ``PART``.

        Rows to be added should come dealt out like this, or every task writes a file for every date.
        """
        part = F.pmod(F.xxhash64(*self.schema.fieldNames()), F.lit(16))
        return rows.withColumn(PART, part).repartition(self.partition, PART)

    def _store(self, rows: DataFrame, batch_id: int, folded: bool) -> None:
        run_id = new_run_id()
        path = self.folder.run_path(run_id)
        rows = rows.select(*self.schema.fieldNames())
        if self.partition:
            write_parquet(rows, path, [self.partition])
            written = self.spark.read.schema(self.schema).parquet(path).select(self.partition).distinct().collect()
            self.folder.commit(run_id, batch_id=batch_id, folded=folded, parts=sorted(r[0].isoformat() for r in written))
        else:
            write_parquet(rows, path)
            self.folder.commit(run_id, batch_id=batch_id, folded=folded)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        current = self._current()
        if current and batch_id <= current[-1]["batch_id"]:
            return
        self._store(rows, batch_id, False)
        if len(current) >= FOLD_AFTER and not self.partition:
            self._store(self.read(), batch_id, True)

    def _paths(self, parts: list[str] | None) -> list[str]:
        runs = [(self.folder.run_path(c["run_id"]), c.get("parts", [])) for c in self._current()]
        if not self.partition:
            return [path for path, _ in runs]
        wanted = None if parts is None else set(parts)
        return [f"{path}/{self.partition}={part}" for path, held in runs for part in held if wanted is None or part in wanted]

    def read(self, parts: list[str] | None = None) -> DataFrame:
        """The table's rows; of a partitioned table, those of the dates ``parts`` if given."""
        if not (paths := self._paths(parts)):
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema)
        if self.partition:
            reader = reader.option("basePath", self.folder.path)
        return self.fold(reader.parquet(*paths)).select(*self.schema.fieldNames())
