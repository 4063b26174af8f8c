"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most labelled documents a classifier is fitted on.
SAMPLE_ROWS = 20_000


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of up to ``rows`` labelled documents.

    The sample is the same for the same labels: those with the smallest hashes
    of ``doc_id``.  Rows without a label are ignored; of several labels for a
    document the largest counts.  The sample's size is bounded, so it is
    broadcast to the documents.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).groupBy("doc_id").agg(
        F.max(label).cast("double").alias("label")
    )
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
