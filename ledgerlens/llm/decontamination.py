"""Benchmark decontamination: which words of which documents repeat benchmark text.

A prefix-filtered set join. Every window of benchmark words is described by its
shingles (runs of up to three words). The rarest shingle of a window is its
necessary prefix: no document without it can hold the window. Its position fixes
where the window would start, and all of the window's shingles are then compared
at their positions, which is an exact comparison of the words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.storage import broadcast_if_small, stored
from ledgerlens.sources.tables import table_path

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def benchmark_words(text: Column) -> Column:
    """Words of ASCII letters and digits and any other characters beyond ASCII, with
    A-Z in lower case; punctuation and white space separate them."""
    return F.array_remove(F.split(F.translate(text, _UPPER, _LOWER), _BETWEEN_WORDS), "")


def _runs(words: str, length: int) -> Column:
    """At each word, that word and the next ones up to `length`; the last are shorter."""
    return F.transform(words, lambda word, i: F.concat_ws(
        " ", word, *[F.get(F.col(words), i + F.lit(step)) for step in range(1, length)]))


def contamination(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Per doc_id: n_words, n_hit (words inside any occurrence of a benchmark window),
    n_items (items with an occurring window), items_sha256 (digest of their sorted,
    comma-joined ids) and contaminated (at least one word in twenty is hit).

    `documents` has doc_id and text, `items` item_id and text; other columns are
    ignored. A window is 13 consecutive words of an item, or the whole item if it is
    shorter. Null and empty texts have no words. Rows with the same doc_id (null
    included) count as one document with the hits of all of them; repeated items count
    once; an item without id marks words but is not counted."""
    windows = (
        items.select(F.col("item_id").cast("string").alias("item_id"), benchmark_words(F.col("text")).alias("words"))
        .where(F.size("words") > 0)
        .select("item_id", "words", F.explode(F.expr(
            f"sequence(0, greatest(size(words) - {WINDOW_WORDS}, 0))")).alias("at"))
        .select("item_id", F.slice("words", F.col("at") + 1, F.lit(WINDOW_WORDS)).alias("words"))
        .select("item_id", F.concat_ws(" ", "words").alias("window"), "words"))
    item_windows = stored(windows.select("item_id", "window").distinct(), "item-windows")
    steps = F.expr(f"sequence(0, greatest(size(words) - {SHINGLE_WORDS}, 0))")
    parts = stored(
        windows.select("window", "words").distinct()
        .select("window", F.size("words").alias("length"), "words", F.explode(steps).alias("offset"))
        .select("window", "length", "offset",
                F.concat_ws(" ", F.slice("words", F.col("offset") + 1, F.lit(SHINGLE_WORDS))).alias("shingle")),
        "window-shingles")
    wanted = broadcast_if_small(stored(parts.select("shingle").distinct(), "shingles"))
    widths = [row[0] for row in parts.select(F.least("length", F.lit(SHINGLE_WORDS))).distinct().collect()]

    texts = documents.select("doc_id", benchmark_words(F.col("text")).alias("words"))
    found = None
    for width in widths or [1]:
        # the first word of each document is kept to carry its number of words
        part = (texts.select("doc_id", F.greatest(F.size("words"), F.lit(0)).alias("n_words"),
                             F.posexplode_outer(_runs("words", width)).alias("position", "run"))
                .join(wanted, F.col("run") == F.col("shingle"), "left")
                .where(F.col("shingle").isNotNull() | (F.coalesce("position", F.lit(0)) == 0))
                .select("doc_id", "n_words", "position", "shingle"))
        found = part if found is None else found.unionByName(part)
    found = stored(found, "found-shingles")
    matches = found.where(F.col("shingle").isNotNull()).select("doc_id", "position", "shingle").distinct()

    rarity = matches.groupBy("shingle").agg(F.count(F.lit(1)).alias("occurrences"))
    prefixes = (
        parts.join(rarity, "shingle", "left")
        .groupBy("window", "length")
        .agg(F.min(F.struct(F.coalesce("occurrences", F.lit(0)).alias("n"), "shingle", "offset")).alias("rarest"),
             F.count(F.lit(1)).alias("n_shingles"))
        .where("rarest.n > 0")
        .select("window", "length", "n_shingles", "rarest.shingle", "rarest.offset"))
    places = (
        matches.join(prefixes, "shingle")
        .select("doc_id", (F.col("position") - F.col("offset")).alias("start"), "window", "length", "n_shingles")
        .where("start >= 0").distinct())
    expected = (
        places.join(parts.select("window", "offset", "shingle"), "window")
        .select(F.col("doc_id").alias("at_doc"), "start", "window", "length", "n_shingles",
                (F.col("start") + F.col("offset")).alias("at"), F.col("shingle").alias("part")))
    occurrences = stored(
        expected.join(matches, F.col("at_doc").eqNullSafe(F.col("doc_id")) & (F.col("at") == F.col("position"))
                      & (F.col("part") == F.col("shingle")))
        .groupBy("doc_id", "start", "window", "length", "n_shingles").agg(F.count(F.lit(1)).alias("n"))
        .where("n = n_shingles").select("doc_id", "start", "window", "length"), "occurrences")

    hits = (occurrences.select("doc_id", "start", "length").distinct()
            .select("doc_id", F.explode(F.expr("sequence(start, start + length - 1)")).alias("position"))
            .distinct().groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_hit")))
    named = (occurrences.select("doc_id", "window").distinct().join(item_windows, "window")
             .groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("items")))
    sizes = found.groupBy("doc_id").agg(F.max("n_words").cast("long").alias("n_words"))
    no_items = F.array().cast("array<string>")
    return (
        sizes.withColumns({"n_hit": F.lit(0).cast("long"), "items": no_items})
        .unionByName(hits.withColumns({"n_words": F.lit(0).cast("long"), "items": no_items}))
        .unionByName(named.withColumns({"n_words": F.lit(0).cast("long"), "n_hit": F.lit(0).cast("long")}))
        .groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.max("n_hit").alias("n_hit"),
                               F.max("items").alias("items"))
        .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated")))


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contamination of every document of the corpus with the benchmark's items."""
    return contamination(spark.read.parquet(table_path(base_dir, "documents")),
                         spark.read.parquet(table_path(base_dir, "benchmark")))
