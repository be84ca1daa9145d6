"""Cut a job in two at a table in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurisk.session import scratch_path


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet to shared storage and read it back.

    Later stages then neither repeat the work nor depend on the executors that
    did it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_learning_fold(doc_id: str = "doc_id"):
    """Three quarters of the documents, chosen by id; the rest is held out."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) != 2
