"""The values of text columns: which are common, and what misspelt ones should have been."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurisk.functions.parsing import BLANKS
from procurisk.session import cut_lineage
from procurisk.sources.schemas import TABLES

COUNTERS = 1000
"""Values that a task keeps count of in each column."""


def text_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "string"]


def add_to_summary(summary: dict[str, int], counts: dict[str, int], counters: int = COUNTERS) -> dict[str, int]:
    """Merge two summaries of frequent values into one of at most ``counters`` values.

    When there are more, the count of the first that has to go is taken off all.  So
    no count is too high, and none too low by more than a share of 1 / (counters + 1) of the rows.
    """
    merged = {v: summary.get(v, 0) + counts.get(v, 0) for v in summary.keys() | counts.keys()}
    if len(merged) <= counters:
        return merged
    off = sorted(merged.values(), reverse=True)[counters]
    return {v: n - off for v, n in merged.items() if n > off}


def frequent_values(df: DataFrame, percent: int = 1) -> DataFrame:
    """(column_name, value, occurrences) of values that more than ``percent`` of the rows hold, for all text columns.

    Every task sums up its rows in a summary of fixed size.  What the summaries leave
    possible, some hundred values a column, is then counted exactly.
    """
    columns = text_columns(df)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, dict[str, int]] = {c: {} for c in columns}
        rows = 0
        for batch in batches:
            rows += len(batch)
            for c in columns:
                counted = pc.value_counts(batch.column(c).drop_null())
                found[c] = add_to_summary(found[c], dict(zip(*(counted.field(i).to_pylist() for i in (0, 1)))))
        yield pa.RecordBatch.from_pylist(
            [{"column_name": c, "value": None, "n": rows} for c in columns]
            + [{"column_name": c, "value": v, "n": n} for c in columns for v, n in found[c].items()],
            pa.schema([("column_name", pa.string()), ("value", pa.string()), ("n", pa.int64())]))

    summary = df.select(*columns).mapInArrow(summarise, "column_name string, value string, n long").groupBy(
        "column_name", "value").agg(F.sum("n").alias("n"))
    summary = cut_lineage(summary)
    total = summary.filter("value is null").select("column_name", F.col("n").alias("rows"))
    missed = F.ceil(F.col("rows") / (COUNTERS + 1)) + 1
    possible = summary.filter("value is not null").join(total, "column_name").filter(
        100 * (F.col("n") + missed) > percent * F.col("rows")).select("column_name", "value", "rows")
    cells = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
                      .alias("cell")).select("cell.*")
    exact = cells.join(F.broadcast(possible), ["column_name", "value"]).groupBy("column_name", "value", "rows").agg(
        F.count("*").alias("occurrences"))
    return exact.filter(100 * F.col("occurrences") > percent * F.col("rows")).drop("rows")


def allowed_values() -> dict[tuple[str, str], list[str]]:
    """The declared values of every (table, column) that has a closed list of them."""
    found = {}
    for table in TABLES.values():
        for columns, rule in table.checks:
            if match := re.fullmatch(r"\w+ IN \((.*)\)", rule):
                found[table.name, columns] = re.findall(r"'([^']*)'", match[1])
    return found


def comparable(text: Column) -> Column:
    """A text in lower case (A-Z only) without blanks around it and with single ones inside."""
    single = F.regexp_replace(F.btrim(text, F.lit(BLANKS)), f"[{BLANKS}]+", " ")
    return F.translate(single, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def nearest_allowed(value: Column, allowed: list[str]) -> Column:
    """The one allowed value that is the nearest by edits, of at most a third of its length; NULL if several are."""
    own = comparable(value)
    near = F.array_sort(F.filter(F.array(*[
        F.struct(F.levenshtein(own, comparable(F.lit(a))).alias("distance"), F.lit(a).alias("value"), F.lit(len(a)).alias("size"))
        for a in allowed]), lambda a: 3 * a["distance"] <= a["size"]))
    first, second = F.get(near, F.lit(0)), F.get(near, F.lit(1))
    return F.when(second.isNull() | (first["distance"] < second["distance"]), first["value"])


def domain_repairs(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, value, occurrences, repaired_value) of all values that the schema doesn't allow."""
    parts = []
    for (table, column), allowed in allowed_values().items():
        wrong = tables[table].filter(~F.col(column).isin(allowed)).groupBy(F.col(column).alias("value")).agg(
            F.count("*").alias("occurrences"))
        parts.append(wrong.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "occurrences",
                                  nearest_allowed(F.col("value"), allowed).alias("repaired_value")))
    return reduce(DataFrame.union, parts)


def repaired(df: DataFrame, table: str) -> DataFrame:
    """The table with the nearest allowed values in place of wrong ones; what has none stays."""
    rules = {column: allowed for (name, column), allowed in allowed_values().items() if name == table}
    return df.withColumns({c: F.when(F.col(c).isin(allowed), F.col(c)).otherwise(
        F.coalesce(nearest_allowed(F.col(c), allowed), F.col(c))) for c, allowed in rules.items()})
