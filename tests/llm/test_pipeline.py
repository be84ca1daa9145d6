"""Stages that drop documents, on made-up ones whose ids are null or repeated."""

import random

import corpus_pipeline

COPIED = " ".join(f"copied{i}" for i in range(40))
LEAKED = " ".join(f"leaked{i}" for i in range(20))
CLEAN = " ".join(f"clean{i}" for i in range(40))


def kept(docs):
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def test_one_of_near_duplicates_stays_whatever_the_ids(spark):
    rows = [(None, COPIED), (None, COPIED), (7, COPIED), (7, COPIED), (8, COPIED), (8, CLEAN), (None, LEAKED), (None, LEAKED)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert kept(corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")) == [(7, COPIED), (8, CLEAN), (None, LEAKED)]


def test_only_contaminated_rows_are_dropped(spark, tmp_path):
    spark.createDataFrame([(1, LEAKED)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, LEAKED), (None, CLEAN), (5, f"so {LEAKED}"), (5, CLEAN), (6, COPIED)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert kept(corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))) == [(5, CLEAN), (6, COPIED), (None, CLEAN)]


def test_all_stages(spark, tmp_path):
    """Learns from made-up documents: toxic ones curse, poor ones stammer."""
    draw = random.Random(3)

    def text(kind):
        words = [f"w{draw.randrange(3000)}" for _ in range(60)]
        return " ".join(words + {"toxic": ["cursed", "vile"] * 10, "poor": ["uh", "um"] * 20}.get(kind, []))

    kinds = [draw.choice(["good", "good", "toxic", "poor"]) for _ in range(900)]
    rows = [(i, text(kind), "x", i) for i, kind in enumerate(kinds)]
    clean = {i for i, kind in enumerate(kinds) if kind == "good"}
    rows += [(1000, rows[min(clean)][1], "copy", 0), (1001, f"{text('good')} {LEAKED}", "leak", 0)]
    labels = [(i, int(kind != "poor"), int(kind == "toxic")) for i, kind in enumerate(kinds)]
    for name, data, schema in (("documents", rows, "doc_id long, text string, row string, doc int"),
                               ("labels", labels, "doc_id long, quality int, toxic int"), ("benchmark", [(1, LEAKED)], "item_id long, text string")):
        spark.createDataFrame(data, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert len(clean ^ found.keys()) <= len(clean) // 50 and not {1000, 1001} & found.keys()
    assert all(len(r.ids) == r.n_tokens > 0 for r in found.values())


def test_stages_pass_empty_tables_on(spark, tmp_path):
    for name, schema in (("documents", "doc_id long, text string"), ("labels", "doc_id long, quality int, toxic int"),
                         ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
