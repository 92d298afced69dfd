"""Classifiers learn from whole texts and every language. Texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from starmart.llm.languages import fit_languages, identify
from starmart.llm.quality_rules import measured
from starmart.llm.shared import within_bytes
from starmart.llm.toxicity import fit_toxicity, score_toxicity


def test_all_of_101_languages_are_learnt(spark):
    rng = random.Random(4)
    rows = []
    for k in range(101):
        words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(4, 8))) for _ in range(12)]
        rows += [(f"l{k:03}", " ".join(rng.choices(words, k=30))) for _ in range(2 if k else 40)]
    table = spark.createDataFrame(rows, "lang string, text string")
    model = fit_languages(table, per_language=5)
    assert len(model.languages) == 101
    found = identify(table, model)
    assert found.where("lang_pred = lang").count() > 0.97 * len(rows)


def test_a_late_toxic_passage_is_learnt_and_found(spark):
    """The telling word stands behind 60,000 characters of harmless ones."""
    rng = random.Random(5)
    plain = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(160):
        text = " ".join(rng.choices(plain, k=15_000 if i % 4 == 0 else 60))
        rows.append((i, text + (" gronk gronk" if i % 4 == 0 else ""), int(i % 4 == 0), "clash", "clash"))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, label int, toxic string, draw string")
    model = fit_toxicity(docs, docs.select("doc_id", F.col("label").alias("toxic")))
    fresh = spark.createDataFrame([(0, " ".join(plain * 60) + " gronk gronk"), (1, " ".join(plain * 60))], "doc_id int, text string")
    scores = {r["doc_id"]: r["toxicity"] for r in score_toxicity(fresh, model).collect()}
    assert scores[0] >= 0.5 > scores[1]


def test_long_texts_make_fewer_rows(spark):
    rows = spark.createDataFrame([("a", i, "x" * 100) for i in range(10)] + [("b", 0, "y" * 9999), ("b", 1, "y")], "g string, at int, text string")
    kept = [(r["g"], r["at"], len(r["text"])) for r in within_bytes(rows, "g", "at", 250).collect()]
    assert sorted(kept) == [("a", 0, 100), ("a", 1, 100), ("a", 2, 100), ("b", 0, 9999)]


def test_clashing_columns_are_replaced(spark):
    docs = spark.createDataFrame([(1, "one two two", "old", "old")], "doc_id int, text string, n_words string, n_lines string")
    row = measured(docs).first()
    assert (row["n_words"], row["n_lines"]) == (3, 1)
