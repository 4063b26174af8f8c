"""Operators that learn, by their accuracy on rows they were not fitted on."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chargewatch.llm import boosting, language, quality, toxicity
from tests.llm.conftest import prose


def test_trees_keep_monotone_features():
    rng = np.random.default_rng(1)
    x = rng.uniform(size=(2000, 3))
    y = (x[:, 0] + 0.3 * np.sin(9 * x[:, 1]) > 0.6 + 0.3 * rng.normal(size=2000)).astype(float)
    trees = boosting.fit(x, y, np.array([1, 0, -1]))
    assert ((trees.probabilities(x) > 0.5) == y).mean() > 0.8
    line = np.column_stack([np.linspace(0, 1, 200), np.full(200, 0.4), np.full(200, 0.5)])
    assert (np.diff(trees.margins(line)) >= -1e-9).all()
    assert (np.diff(trees.margins(line[:, [2, 1, 0]])) <= 1e-9).all()


def test_toxicity_grades(spark):
    # Made-up insults of two strengths.
    worse = {0: [], 1: ["dolt"], 2: ["dolt", "villain"]}
    rng = random.Random(2)
    rows = [(i, prose(i + 100, 40) + " " + " ".join(worse[i % 3]), i % 3) for i in range(600)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_grades(table.where("doc_id < 400").drop("toxic"), table.select("doc_id", "toxic"))
    got = toxicity.grade_documents(table, model).join(table.select("doc_id", F.col("toxic").alias("grade")), "doc_id").where("doc_id >= 400")
    assert got.where("toxic = (grade > 0) AND abs(severity - grade) < 0.5").count() >= 0.95 * got.count()
    odd = spark.createDataFrame([(1, None), (None, "")], "doc_id long, text string")
    assert toxicity.grade_documents(odd, model).where("NOT toxic").count() == 2
    assert toxicity.fit_grades(table.where("false"), table.select("doc_id", "toxic")) is None
    assert toxicity.grade_documents(odd, None).where("severity IS NULL AND NOT toxic").count() == 2


def test_languages(spark, sf_medium):
    found = language.document_languages(spark, sf_medium).where("held_out")
    known = spark.read.parquet(f"{sf_medium}/documents.parquet").select("doc_id", "lang")
    joined = found.join(known, "doc_id")
    assert joined.where("lang = lang_pred").count() >= 0.98 * joined.count()
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 — 3"), (4, "a")], "doc_id long, text string")
    names = {r.doc_id: r.lang_pred for r in language.predict_languages(odd, *language.fit_prototypes(spark.read.parquet(f"{sf_medium}/documents.parquet"))).collect()}
    assert [names[i] == "und" for i in (1, 2, 3, 4)] == [True, True, True, False]
    nothing = language.fit_prototypes(odd.withColumn("lang", F.lit("en")).where("false"))
    assert {r.lang_pred for r in language.predict_languages(odd, *nothing).collect()} == {"und"}


def test_quality_model(spark, sf_medium):
    docs, labels = (spark.read.parquet(f"{sf_medium}/{name}.parquet") for name in ("documents", "labels"))
    trees = quality.fit_quality(docs, labels.where("doc_id % 2 = 0"))
    got = quality.quality_verdicts(docs, trees).join(labels.where("doc_id % 2 = 1"), "doc_id")
    good = got.where("NOT base_failed")
    assert good.where("kept = (quality > 0)").count() >= 0.95 * good.count()
    assert quality.fit_quality(docs, labels.where("false")) is None


@pytest.mark.parametrize("size, caught", [("sf0.001", 0), ("sf0.01", 0.6)])
def test_toxicity_of_texts_held_out_from_the_labels(spark, sf_small, size, caught):
    """Few labels may leave toxic texts unseen, but must not condemn clean ones."""
    folder = sf_small.replace("sf0.001", size)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic IS NOT NULL").withColumn("known", F.expr("crc32(CAST(doc_id AS STRING)) % 2 = 0"))
    graded = toxicity.grade_documents(docs, toxicity.fit_grades(docs, labels.where("known")))
    rows = graded.withColumnRenamed("toxic", "found").join(labels.where("NOT known"), "doc_id").select("toxic", "found").collect()
    clean, toxic = ([r["found"] for r in rows if r["toxic"] == grade] for grade in (0, 1))
    assert sum(clean) <= 0.05 * len(clean) and sum(toxic) >= caught * len(toxic)
