"""Classifiers by held-out accuracy, vector links by comparing all pairs."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from wordmill.llm import language, toxicity, vectors
from wordmill.llm.components import components


def test_language_of_held_out_documents(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "lang")
    held = language.language_predictions(spark, data_dir).where("held_out").join(docs, "doc_id")
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97


def test_language_of_odd_texts(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "123 ½ ² !?", None), (5, "", "de"),
            (None, "the", "en")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trees = language.train_languages(df)
    got = [r[0] for r in df.select(language.predicted_language(F.col("text"), trees)["lang"]).collect()]
    assert got == ["en", "de", "und", "und", "und", "en"]
    nothing = language.train_languages(df.limit(0))
    assert df.select(language.predicted_language(F.col("text"), nothing)["lang"]).first()[0] == "und"


def test_toxicity_of_held_out_documents(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held = toxicity.toxicity_scores(spark, data_dir).where("held_out").join(labels, "doc_id").toPandas()
    assert held.loc[held["toxic"] == 1, "predicted"].mean() > 0.75
    assert held.loc[held["toxic"] == 0, "predicted"].mean() < 0.02


def test_factorization_machine_learns_a_pair():
    rng = np.random.default_rng(1)
    both = rng.integers(0, 2, (400, 2))
    model = toxicity.fit([np.flatnonzero(x) for x in both], both.all(1).astype(np.float32), np.arange(2, dtype=np.uint64))
    assert model.score(np.array([0, 1])) > 0.8 > 0.5 > max(model.score(np.array([0])), model.score(np.array([1])))


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 16))
    points = np.concatenate([base, base[:20] + 0.1 * rng.normal(size=(20, 16)), base[:1].repeat(5, 0)])
    rows = [(i, p.tolist(), int(i % 2), 0) for i, p in enumerate(points)]
    rows += [(1000, None, 0, 0), (1001, [0.0] * 16, 0, 0), (1002, [None] * 16, 0, 0), (1003, [float("nan")] * 16, 0, 0),
             (1004, points[0].tolist(), None, 0), (1005, [1.0], 0, 0), (1006, [], 0, 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, n_links int")
    unit = points.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.arange(len(points)) % 2
    close = (unit @ unit.T >= 0.93) & (label[:, None] == label[None, :]) & ~np.eye(len(points), dtype=bool)
    got = {r["vec_id"]: r for r in vectors.near_vectors(df, 0.93).collect()}
    assert len(got) == len(rows)
    assert [got[i]["n_links"] for i in range(len(points))] == close.sum(1).tolist()
    assert all((got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True) for i in range(1000, 1007))
    assert all(got[i]["component_id"] == got[j]["component_id"] for i, j in zip(*np.nonzero(close), strict=True))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 40)] + [(100, 99), (5, 5), (None, 3)], "x long, y long")
    got = {r["id"]: r["component"] for r in components(links).collect()}
    assert got == {i: 0 for i in range(41)} | {99: 99, 100: 99}
