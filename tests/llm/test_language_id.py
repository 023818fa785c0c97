import numpy as np
from pyspark.sql import functions as F

from llm.rows import documents, empty
from sparecast.llm import bytegru, language_id
from sparecast.llm.queries import document_languages


def test_gradients_equal_differences():
    rng = np.random.default_rng(0)
    layer = bytegru.Direction(rng, 3)
    data = rng.integers(0, 256, (6, 4)).astype(np.uint8)
    wanted = rng.normal(size=(6, 3, 4)).astype(np.float32)
    record = []
    layer.run(data, range(6), record)
    grads = layer.gradients(data, record, wanted)
    for name, at in (("gates", (1, 2)), ("gates", (4, 7)), ("gates", (7, 1)), ("gates", (10, 8)), ("features", (2, data[1, 0]))):
        weight = layer.weights[name]
        if name == "gates" and not layer.used[at]:
            continue
        values = []
        for step in (0.01, -0.02):
            weight[at] += step
            values.append(float((layer.run(data, range(6)) * wanted).sum()))
        weight[at] += 0.01
        assert abs((values[0] - values[1]) / 0.02 - grads[name][at]) < 0.01 + 0.02 * abs(grads[name][at])


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    found = document_languages(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id")
    right = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_odd_texts(spark):
    docs = documents(spark, ["abc def", "123", "", None, "abc" * 50_000, "abc abd"] * 3, ["x", None, "x", "y", "y", "x"] * 3)
    model = language_id.train(docs)
    rows = language_id.predict_language(docs, model, keep=["text"]).collect()
    assert {r.doc.text for r in rows if r.lang_pred == language_id.UNKNOWN} == {"123", "", None}
    assert all(0 <= r.score <= 1 for r in rows)
    assert language_id.train(empty(spark)) is None
    assert {r.lang_pred for r in language_id.predict_language(docs, None).collect()} == {language_id.UNKNOWN}
    assert language_id.keep_known_languages(docs).columns == docs.columns


def test_rare_languages_are_learned(spark):
    """One made-up language has 50 documents among 20,000, and the sample is one in a hundred."""
    names = F.when(F.col("id") % 400 == 7, "rare").when(F.col("id") % 2 == 0, "even").otherwise("odd")
    syllables = {"rare": "zyx wuv", "even": "ana bela", "odd": "kor tum"}
    words = F.create_map(*(F.lit(x) for pair in syllables.items() for x in pair))
    docs = spark.range(20_000).withColumn("lang", names).select(
        F.col("id").alias("doc_id"), "lang", F.concat_ws(" ", F.array_repeat(words[F.col("lang")], 5), F.col("id")).alias("text")
    )
    model = language_id.train(docs, rows=200)
    assert model.classes == ["even", "odd", "rare"]
    found = language_id.predict_language(docs.where("lang = 'rare'"), model)
    assert found.where("lang_pred = 'rare'").count() == 50
