"""Find benchmark text inside documents by winnowing.

Every passage of ``WINDOW`` words that a document shares with a benchmark item is
found.  Both sides hash each run of ``GRAM`` words and keep, for every window of
``WINDOW`` words, only its smallest hash.  Equal windows keep the same one, so an
equality join of the kept hashes misses none.  Each hit is then extended word by
word, and counts if it spans a whole window.

Everything is a DataFrame expression over arrays of word hashes; two different
words have the same 64-bit hash only by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurisk.llm.storage import materialize

WINDOW = 10
GRAM = 5
PER_WINDOW = WINDOW - GRAM + 1
PLACE_BITS = 15
"""The low bits of a gram's hash hold its place in the window: of equal hashes the first is smallest."""
BROADCAST_ROWS = 500_000
"""Kept benchmark hashes (some 200 bytes each) up to which they are sent to every task."""

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_word_hashes(texts: DataFrame, text: str) -> DataFrame:
    """Replace ``text`` by ``h``, the hashes of its words.

    Words are letters, digits and all non-ASCII characters, with A-Z in lower case.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    lowered = F.when(F.octet_length(value) == F.char_length(value), F.lower(value)).otherwise(
        F.translate(value, UPPER, LOWER))
    words = texts.withColumn("w", F.split(lowered, SEPARATORS)).drop(text)
    # what precedes the first word and follows the last one is an empty string
    before, after = F.when(F.get("w", F.lit(0)) == "", 1).otherwise(0), F.when(F.element_at("w", -1) == "", 1).otherwise(0)
    inner = F.slice("w", before + 1, F.greatest(F.size("w") - before - after, F.lit(0)))
    return words.withColumn("h", F.transform(inner, lambda w: F.xxhash64(w))).drop("w")


def _computed(value: Column) -> Column:
    """``value`` as a column that later expressions read instead of repeating it."""
    return F.explode(F.array(value))


def _kept_hashes(texts: DataFrame, first: int) -> DataFrame:
    """A row per kept hash: its value ``kept``, the place ``at`` of its gram, and the words around it.

    ``texts`` has the word hashes as ``h``.  With ``first`` = -1 each text also
    gives one row whose place and hash are null.  Every text must have a whole
    window otherwise.
    """
    rest = [F.lit(j) for j in range(1, GRAM)]
    grams = F.transform("h", lambda h, i: F.xxhash64(h, *[F.get("h", i + j) for j in rest]).bitwiseAND(F.lit(~PLACE_BITS)))
    last = F.greatest(F.size("h") - WINDOW, F.lit(first))
    windows = (texts.withColumn("g", grams)
               .withColumn("i", F.explode(F.sequence(F.lit(first), last))))
    smallest = F.least(*[F.get("g", F.col("i") + j).bitwiseOR(F.lit(j)) for j in range(PER_WINDOW)])
    windows = windows.withColumn("smallest", _computed(smallest))
    place, value = (F.col("smallest").bitwiseAND(F.lit(x)) for x in (PLACE_BITS, ~PLACE_BITS))
    # the window before kept another hash if this one has just come in or an earlier one was no larger
    new = (F.col("i") == 0) | (place == PER_WINDOW - 1) | (F.get("g", F.col("i") - 1) <= value)
    kept = windows.filter((F.col("i") < 0) | new).withColumns({
        "at": F.when(F.col("i") >= 0, F.col("i") + place.cast("int")), "kept": F.when(F.col("i") >= 0, value)})
    # as many words on either side as a window can hold besides the gram
    kept = kept.withColumn("before", F.least("at", F.lit(WINDOW - GRAM)))
    return kept.withColumn("words", F.slice("h", F.col("at") - F.col("before") + 1, F.col("before") + WINDOW)).drop(
        "h", "g", "i", "smallest")


def _bounded(rows: DataFrame) -> DataFrame:
    """Send ``rows`` to every task if there are few; otherwise leave the join to shuffles."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def _run(first: int, step: int, most: int) -> Column:
    """How many words are the same from the ``first`` after the start of both grams on, up to ``most``."""
    same = F.transform(F.sequence(F.lit(0), F.lit(most)), lambda j: F.coalesce(
        F.get("words", F.col("before") + first + j * step) == F.get("item_words", F.col("item_before") + first + j * step),
        F.lit(False)) & (j < most))
    return F.array_position(same, False).cast("int") - 1


def _long_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """A row per document (item null) and one per hit: the words from ``start`` to before ``end``."""
    index = _kept_hashes(items.filter(F.size("h") >= WINDOW), 0).select(
        "item_id", "kept", F.col("before").alias("item_before"), F.col("words").alias("item_words"), F.lit(True).alias("hit"))
    index = _bounded(materialize(index.distinct(), "benchmark-hashes"))
    met = _kept_hashes(docs, -1).join(index, "kept", "left").filter("at is null or hit")
    sides = met.withColumn("run", _computed(F.struct(_run(-1, -1, WINDOW - GRAM).alias("left"), _run(0, 1, WINDOW).alias("right"))))
    return sides.filter(F.col("at").isNull() | (F.col("run.right") >= GRAM)
                        & (F.col("run.left") + F.col("run.right") >= WINDOW)).select(
        "doc_id", "n_words", "item_id", (F.col("at") - F.col("run.left")).alias("start"),
        (F.col("at") + F.col("run.right")).alias("end"))


def _short_items(docs: DataFrame, items: DataFrame, lengths: list[int]) -> DataFrame:
    """Hits of whole items of fewer words than a window."""
    def run(start: Column, length: int) -> Column:
        return F.xxhash64(F.lit(length), *[F.get("h", start + j) for j in range(length)])

    index = _bounded(materialize(items.select("item_id", F.coalesce(*[
        F.when(F.size("h") == n, run(F.lit(0), n)) for n in lengths]).alias("run")).filter("run is not null"), "short-items"))
    starts = docs.select("doc_id", "n_words", "h", F.explode(F.sequence(F.lit(0), F.size("h"))).alias("start"))
    runs = starts.select("doc_id", "n_words", "start", F.explode(F.array(*[
        F.struct(F.when(F.col("start") + n <= F.size("h"), run(F.col("start"), n)).alias("run"), F.lit(n).alias("n"))
        for n in lengths])).alias("r"))
    return runs.select("doc_id", "n_words", "start", "r.*").join(index, "run").select(
        "doc_id", "n_words", "item_id", "start", (F.col("start") + F.col("n")).alias("end"))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """(doc_id, n_words, n_hit, items, spans), one row per document id.

    ``n_hit`` counts the words inside any shared passage, ``items`` lists the ids
    of the items they come from, ``spans`` the passages found as word positions
    (they may overlap).  A null text has no words; an item without words is found
    nowhere; an item shorter than a window must occur whole.  Rows that repeat a
    document id are taken together.
    """
    docs = with_word_hashes(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text")
    docs = docs.withColumn("n_words", F.size("h").cast("long"))
    items = materialize(with_word_hashes(benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")),
                                         "text"), "benchmark-words")
    hits = _long_passages(docs, items)
    lengths = sorted(r.n for r in items.filter(F.size("h").between(1, WINDOW - 1)).select(F.size("h").alias("n"))
                     .distinct().collect())
    if lengths:
        hits = hits.union(_short_items(docs, items, lengths))
    span = F.when(F.col("end").isNotNull(), F.struct("start", "end"))
    found = hits.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.collect_set("item_id").alias("items"),
                                       F.collect_set(span).alias("spans"))
    words = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["end"] - 1)))
    return found.select("doc_id", "n_words", F.size(F.array_distinct(words)).cast("long").alias("n_hit"),
                        F.array_sort("items").alias("items"), F.array_sort("spans").alias("spans"))
