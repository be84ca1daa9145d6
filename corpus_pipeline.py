"""Turn raw documents into clean, deduplicated, tokenised training text.

``run`` applies the stages in order.  Each works on all that the one before kept,
which is written as Parquet in between; all but the last keep or drop whole
documents and leave their columns as they are.  Documents with a null text count
as empty ones, and empty tables pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurisk.llm import decontamination, queries, quality, simhash, toxicity
from procurisk.llm.storage import materialize, read_table


def numbered(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``doc``, with a number of its own as ``row``, as ids may be null or repeated."""
    return materialize(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered-documents")


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of the numbered ``docs`` but for the rows ``dropped``."""
    return docs.join(materialize(dropped.select("row"), "dropped-documents"), "row", "left_anti").select("doc.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = queries.toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(toxicity.toxicity(F.col("text"), model) < queries.TOXIC_FROM)


def keep_well_written(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without rated documents to learn from, all stay."""
    model = queries.quality_model(docs, read_table(spark, sf_dir, "labels"))
    good = F.get(quality.quality(F.col("text"), model)["reach"], F.lit(0)) >= queries.GOOD_FROM
    return docs.filter(good) if model else docs


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group stays, one without an id only if none has any."""
    docs = numbered(docs)
    keyed = docs.select(F.struct(F.col("doc.doc_id").isNull(), "doc.doc_id", "row").alias("key"), "doc.text")
    found = simhash.near_duplicates(keyed, doc_id="key").select("doc_id.row", F.col("component_id.row").alias("kept"))
    return without(docs, found.filter("row <> kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    docs = numbered(docs)
    found = decontamination.benchmark_overlap(docs.select("row", "doc.text"), read_table(spark, sf_dir, "benchmark"), doc_id="row")
    return without(docs, found.filter("n_hit > 0").withColumnRenamed("doc_id", "row"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, with their number and digests."""
    return queries.encoded_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_well_written),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
