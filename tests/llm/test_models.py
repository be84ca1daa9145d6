"""Classifiers on made-up texts with planted signs, judged on texts that they haven't seen."""

import random

from pyspark.sql import functions as F

from procurisk.llm import language, quality, toxicity

WORDS = ["ba", "lo", "mi", "ter", "son", "ka", "ru", "ven", "dis", "po"]


def sentence(draw, n=30):
    return " ".join("".join(draw.choices(WORDS, k=3)) for _ in range(n))


def test_toxic_words_are_learned(spark, documents):
    draw = random.Random(1)
    rows = [(i, sentence(draw) + (" nasty fool" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.fit(table.filter("doc_id < 300"))
    scored = table.filter("doc_id >= 300").withColumn("score", toxicity.toxicity(F.col("text"), model))
    assert scored.filter((F.col("score") >= 0.3) != (F.col("label") == 1)).count() == 0
    scores = documents.withColumn("score", toxicity.toxicity(F.col("text"), model)).collect()
    assert len(scores) == 7 and all(0 <= r.score <= 1 for r in scores)
    nothing = toxicity.fit(table.limit(0))
    assert documents.filter(toxicity.toxicity(F.col("text"), nothing) != 0).count() == 0


def test_grades_are_ordered(spark, documents):
    draw = random.Random(2)
    ends = ["!!", "*", ""]
    rows = [(i, " ".join(w + ends[i % 3] for w in sentence(draw).split()), i % 3) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = quality.fit(table.filter("doc_id < 200"))
    assert len(model.thresholds) == 2 and model.thresholds[0] < model.thresholds[1]
    graded = table.filter("doc_id >= 200").withColumn("q", quality.quality(F.col("text"), model))
    assert graded.filter(F.abs(F.col("q.expected") - F.col("grade")) > 0.5).count() == 0
    reach = documents.select(quality.quality(F.col("text"), model)["reach"].alias("r")).collect()
    assert len(reach) == 7 and all(1 >= r.r[0] >= r.r[1] >= 0 for r in reach)
    assert quality.fit(table.filter("grade = 1")) is None
    assert documents.filter(quality.quality(F.col("text"), None)["expected"].isNotNull()).count() == 0


def test_languages_are_told_apart(spark, documents):
    draw = random.Random(3)
    kinds = {"xx": ["aba", "ola", "una"], "yy": ["szt", "krz", "chw"], "zz": ["ööt", "äär", "üks"]}
    rows = [(i, " ".join("".join(draw.choices(kinds[k], k=2)) for _ in range(20)), k) for i in range(60) for k in kinds]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(table.filter("doc_id < 40"))
    found = table.filter("doc_id >= 40").withColumn("l", language.language(F.col("text"), model))
    assert found.filter("l.lang <> lang").count() == 0
    none = language.fit(table.limit(0))
    for own in (model, none):
        langs = [r.l for r in documents.orderBy("doc_id").select(language.language(F.col("text"), own)["lang"].alias("l")).collect()]
        assert len(langs) == 7 and langs[:3] == ["und"] * 3
    assert set(langs) == {"und"}
