"""The operators applied to the standard corpus tables, each as a function of (spark, data_dir).

Models learn from three quarters of the documents, chosen by id; the rest is
held out, so that predictions can be compared with known labels.  Tokenizer files
are taken from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from procurisk.llm import (bpe, chat, collocations, decontamination, language, minhash, pages, quality, repair, simhash,
                           token_store, toxicity, vector_search)
from procurisk.llm.storage import in_learning_fold, read_table
from procurisk.session import scratch_path

TOXIC_EXAMPLES = 12_000
RATED_EXAMPLES = 6_000
TOXIC_FROM = 0.3
GOOD_FROM = 0.5


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: Column, most: int) -> DataFrame:
    """(doc_id, text, label) of at most ``most`` labelled documents of the learning fold, chosen by a hash of the id."""
    chosen = labels.select("doc_id", label.alias("label")).filter(in_learning_fold() & F.col("label").isNotNull())
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    return toxicity.fit(labelled_texts(docs, labels, F.col("toxic"), TOXIC_EXAMPLES))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel | None:
    """Grades: 0 poor, 1 well written but offensive, 2 well written."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("quality") == 1, 2 - F.coalesce("toxic", F.lit(0)))
    return quality.fit(labelled_texts(docs, labels, grade, RATED_EXAMPLES), grade="label")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document and the probability that it is well written."""
    docs = read_table(spark, data_dir, "documents")
    model = quality_model(docs, read_table(spark, data_dir, "labels"))
    graded = docs.select("doc_id", (~in_learning_fold()).alias("held_out"), quality.quality(F.col("text"), model).alias("q"))
    return graded.select("doc_id", "held_out", F.col("q.expected").alias("expected_grade"),
                         F.get("q.reach", F.lit(0)).alias("p_good")).withColumn(
        "selected", F.coalesce(F.col("p_good") >= GOOD_FROM, F.lit(True)))


def encode_decode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text that they decode to."""
    return encoded_documents(read_table(spark, data_dir, "documents")).drop("ids")


def encoded_documents(docs: DataFrame) -> DataFrame:
    """Token ids of every document, their number, and digests of them and of the text that they decode to."""
    path = tokenizer_file("word_bpe_49k.json")
    encoded = docs.select("doc_id", bpe.encode(F.col("text"), path).alias("ids"))
    return encoded.withColumn("decoded", bpe.decode(F.col("ids"), path)).select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, with the cosine that speaks for it."""
    docs = read_table(spark, data_dir, "documents")
    model = language.fit(docs.filter(in_learning_fold()))
    found = docs.select("doc_id", (~in_learning_fold()).alias("held_out"), language.language(F.col("text"), model).alias("l"))
    return found.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score", "l.rejected")


def store_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents, read them back and describe each document's part."""
    path = scratch_path(spark, "token-ids")
    token_store.write_tokens(read_table(spark, data_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))

    @arrow_udf("long")
    def checksum(lists: pa.Array) -> pa.Array:
        return pa.array([token_store.crc32(np.asarray(ids.values)) for ids in lists], pa.int64())

    return token_store.read_tokens(spark.read.schema(token_store.BLOCKS).parquet(path)).select(
        "doc_id", "start", F.size("tokens").cast("long").alias("n_tokens"), checksum("tokens").alias("ids_crc32"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors with the largest inner product for every hundredth one, in steps of 1/1024."""
    unusable = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = read_table(spark, data_dir, "embeddings").filter(F.col("embedding").isNotNull() & ~unusable).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(1024 * x.cast("double"))).alias("vector"))
    queries = whole.filter("vec_id % 100 = 0").withColumnRenamed("vec_id", "query_id")
    return vector_search.top_k(whole, queries, 10)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document from 0 to 1, and whether it reaches the cut."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity_model(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", (~in_learning_fold()).alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    table = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    found = pages.extract_text(table, pages.infer_rules(table))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    found = decontamination.benchmark_overlap(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    items = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, then describe each by what can be read back from the output."""
    read = chat.format_conversations(conversations).withColumn("r", chat.read_back(F.col("text"), F.col("loss")))
    turns = F.array_join(F.transform("r.turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("r.turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                       F.char_length("r.learned").cast("long").alias("loss_chars"), F.sha2("r.learned", 256).alias("loss_sha256"),
                       F.char_length("text").cast("long").alias("formatted_chars"), "rewrites_history")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best collocations of each language."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document by the similarity of its shingles, and whether it is the one to keep."""
    found = minhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repair_digests(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and edits of every conversation, with a digest of its repaired turns."""
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return repair.repair_conversations(rows, conversations).withColumn("repaired_sha256", F.sha2(lines, 256)).drop("turns")
