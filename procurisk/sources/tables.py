"""Reading, conforming and writing the procurement tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurisk.sources.schemas import TABLES, Table


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def conform_schema(df: DataFrame, table: Table | str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cast to the declared column types and order.

    A declared column absent from the input is supplied with its declared
    default (NULL when it has none).  Casts use ``try_cast`` so that text which
    does not parse becomes NULL instead of failing the job.  Extra input
    columns are dropped, except those in ``keep``.
    """
    table = TABLES[table] if isinstance(table, str) else table
    present = set(df.columns)
    cols = []
    for c in table.columns:
        if c.name in present:
            src = F.col(c.name)
            cols.append((src if dict(df.dtypes)[c.name] == c.dtype.replace(" ", "")
                         else src.try_cast(c.dtype)).alias(c.name))
        else:
            default = F.lit(c.default) if c.default is not None else F.lit(None)
            cols.append(default.cast(c.dtype).alias(c.name))
    return df.select(*cols, *keep)


def read_table(spark: SparkSession, data_dir: str, name: str, conform: bool = True) -> DataFrame:
    """Scan one table stored as ``<data_dir>/<name>.parquet``."""
    df = spark.read.parquet(table_path(data_dir, name))
    return conform_schema(df, name) if conform and name in TABLES else df


def distinct_rows(df: DataFrame) -> DataFrame:
    """The rows of ``df`` with those equal in every column kept once.

    Rows are dealt by content first.  Most rows of a large table differ, so
    comparing them within each part of a file would only fill a task's memory.
    """
    return df.repartition(*df.columns).dropDuplicates()


def read_csv_table(spark: SparkSession, path: str, table: str | None = None) -> DataFrame:
    """Scan a CSV export with a header.

    With a declared table name the declared schema is applied and only empty
    fields are NULL (the text ``NA`` stays text); without one, all columns are texts.
    A text may hold line ends, so each file is read by one task.
    """
    reader = spark.read.option("header", True).option("mode", "PERMISSIVE").option("multiLine", True)
    if table:
        return reader.schema(TABLES[table].spark_schema()).option("nullValue", "").csv(path)
    return reader.csv(path)


def write_csv_table(df: DataFrame, path: str) -> None:
    """Overwrite a CSV export with a header row; blanks around a text are part of it."""
    (df.write.mode("overwrite").option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))


def write_parquet_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_json_document(df: DataFrame, path: str) -> None:
    """Write a (usually one-row) KPI document as JSON lines."""
    df.coalesce(1).write.mode("overwrite").json(path)


def json_round_trip(df: DataFrame, path: str) -> DataFrame:
    """Write a document as JSON and read it back with the same schema."""
    write_json_document(df, path)
    return df.sparkSession.read.schema(df.schema).json(path)


class Tables:
    """Lazy access to the eight procurement tables of one data folder.

    ``Tables(spark, data_dir).fact_purchase_orders`` scans that table with its
    declared types; nothing is read until an action runs.
    """

    def __init__(self, spark: SparkSession, data_dir: str, conform: bool = True):
        self.spark = spark
        self.data_dir = data_dir
        self.conform = conform
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name, self.conform)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        return self[name]

    def distinct(self, name: str) -> DataFrame:
        """The table with rows equal in every column kept once."""
        return distinct_rows(self[name])


def register_tables(spark: SparkSession, data_dir: str, names=None) -> DataFrame:
    """Register the tables of ``data_dir`` as temporary views (replacing any of the same name)
    so they can be queried with ``spark.sql``; returns (table_name, rows) per view."""
    out = None
    for name in names or TABLES:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
        row = spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows")
        out = row if out is None else out.unionByName(row)
    return out


def export_query_pack(results: dict[str, DataFrame], path: str, prefix: str = "sql_") -> dict[str, str]:
    """Write each named result as a CSV export ``<path>/<prefix><name>``; returns the locations."""
    written = {}
    for name, df in results.items():
        target = f"{path.rstrip('/')}/{prefix}{name}"
        write_csv_table(df, target)
        written[name] = target
    return written
