"""Line deduplication: lines that repeat an earlier line, exactly or but for one word.

Near repeats are found by a deletion-neighbourhood join: two lines are within one edit
(a word inserted, deleted or replaced) if they share a variant with at most one word
deleted. Variants are built only for lines that agree with another line outside one
third of their words, which every pair within one edit does."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from ledgerlens.llm.storage import broadcast_if_small, stored
from ledgerlens.llm.text import mixed, text_bytes, word_hashes, words_of
from ledgerlens.sources.tables import table_path

#: Shorter lines, such as headings and table cells, count as repeats only if all words are equal.
MIN_WORDS = 5
BLOCKS = 3
_LINES = pa.schema([("doc_id", pa.int64()), ("line", pa.int64()), ("digest", pa.binary()),
                    ("outlines", pa.list_(pa.int64()))])
_LINE_COLUMNS = "doc_id long, line long, digest binary, outlines array<long>"
_VARIANT_COLUMNS = "doc_id long, line long, variant long, deleted int"


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def outlines(words: list[bytes]) -> list[int]:
    """Hashes of the line without one block of its words, for each block and for both
    lengths that the shorter line of a pair can have. Lines within one edit share one."""
    found = []
    for shorter in (len(words), len(words) - 1):
        edges = [shorter * block // BLOCKS for block in range(BLOCKS + 1)]
        for block in range(BLOCKS):
            after = shorter - edges[block + 1]
            rest = b"%d %d\n%b\n%b" % (shorter, block, b" ".join(words[:edges[block]]),
                                       b" ".join(words[len(words) - after:]))
            found.append(_signed(xxh3_64_intdigest(rest)))
    return found


def deletion_variants(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the line itself (deleted = -1) and of the line without each word. Equal
    words side by side give the same variant at each of their positions, so that a line
    with one of them replaced shares a position with this one."""
    hashes = word_hashes(words)
    powers = np.cumprod(np.full(len(words), 0x9E3779B97F4A7C15, np.uint64))
    kept = hashes * powers
    moved = hashes[1:] * powers[:-1]
    before = np.concatenate([[np.uint64(0)], kept.cumsum(dtype=np.uint64)])
    after = np.concatenate([moved[::-1].cumsum(dtype=np.uint64)[::-1], [np.uint64(0)]])
    sums = np.append(before[-1], before[:-1] + after)
    return mixed(sums).view(np.int64), np.arange(-1, len(words))


def within_one_edit(a: list[str], b: list[str]) -> bool:
    """Whether one word inserted, deleted or replaced turns one line into the other."""
    if abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


def _numbered_from() -> Column:
    """Number of a row's first line. It depends on the text, so that rows with the same
    doc_id and different texts have different line numbers."""
    return F.shiftleft(F.pmod(F.xxhash64("text"), F.lit(1 << 30)), 32)


def document_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """doc_id, line number and digest of the words of every line that is not blank, and
    outlines of lines with enough words."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, start in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1)),
                                           batch.column(2).to_pylist()):
                for number, line in enumerate(text.split(b"\n"), start):
                    words = words_of(line)
                    if words:
                        rows.append((doc_id, number, xxh3_128_digest(b" ".join(words)),
                                     outlines(words) if len(words) >= min_words else []))
            yield pa.record_batch([pa.array(column, field.type) for column, field in
                                   zip(zip(*rows) if rows else [[]] * 4, _LINES)], schema=_LINES)

    return documents.select(F.col("doc_id").cast("long"), "text", _numbered_from()).mapInArrow(split, _LINE_COLUMNS)


def _line_texts(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """Texts of the wanted lines (doc_id, line), in lower case with single spaces."""
    per_document = stored(wanted.groupBy(F.col("doc_id").alias("wanted_in"))
                          .agg(F.collect_set("line").alias("lines")), "wanted-lines")

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc_id, number, b" ".join(words_of(lines[number - start])).decode("utf-8"))
                    for doc_id, text, numbers, start in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1)),
                                                            *(column.to_pylist() for column in batch.columns[2:]))
                    for lines in [text.split(b"\n")] for number in numbers if 0 <= number - start < len(lines)]
            yield pa.record_batch([pa.array(column, kind) for column, kind in
                                   zip(zip(*rows) if rows else [[]] * 3, (pa.int64(), pa.int64(), pa.string()))],
                                  names=["doc_id", "line", "words"])

    return (documents.select(F.col("doc_id").cast("long"), "text")
            .join(broadcast_if_small(per_document), F.col("doc_id") == F.col("wanted_in"))
            .select("doc_id", "text", "lines", _numbered_from()).mapInArrow(take, "doc_id long, line long, words string"))


def _near_repeats(documents: DataFrame, distinct: DataFrame) -> DataFrame:
    """place of each distinct line that is within one edit of an earlier one."""
    keyed = distinct.select("place", F.explode("outlines").alias("outline"))
    shared = (keyed.groupBy("outline").agg(F.min("place").alias("a"), F.max("place").alias("b"))
              .where("a != b").select("outline"))
    wanted = keyed.join(shared, "outline").select("place.*").distinct()
    texts = stored(_line_texts(documents, wanted), "near-lines")

    def variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, line, words in zip(*(column.to_pylist() for column in batch.columns)):
                hashes, deleted = deletion_variants(words.encode("utf-8").split(b" "))
                yield pa.record_batch([pa.array([doc_id] * len(hashes), pa.int64()),
                                       pa.array([line] * len(hashes), pa.int64()), pa.array(hashes),
                                       pa.array(deleted, pa.int32())], names=["doc_id", "line", "variant", "deleted"])

    place = F.struct("doc_id", "line")
    found = stored(texts.mapInArrow(variants, _VARIANT_COLUMNS).select("variant", "deleted", place.alias("place")),
                   "variants")
    # the earliest line of each variant stands for all that reach it by the same deletion:
    # they are within one replacement of each other
    heads = (found.groupBy("variant", "deleted").agg(F.min("place").alias("head"), F.max("place").alias("tail")))
    whole = heads.where("deleted = -1").select("variant", "head")
    cut = heads.where("deleted >= 0").groupBy("variant").agg(F.min("head").alias("head"))
    pairs = (
        found.join(heads.where("deleted >= 0 and head != tail").drop("tail"), ["variant", "deleted"])
        .select("place", "head")
        .unionByName(found.where("deleted >= 0").join(whole, "variant").select("place", "head"))
        .unionByName(found.where("deleted = -1").join(cut, "variant").select("place", "head"))
        .where("head < place").distinct())

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [within_one_edit(a.split(" "), b.split(" "))
                    for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    def text_of(side: str) -> DataFrame:
        return texts.select(place.alias(side), F.col("words").alias(f"{side}_words"))

    return (pairs.join(text_of("place"), "place").join(text_of("head"), "head")
            .select("place.doc_id", "place.line", "place_words", "head_words")
            .mapInArrow(confirm, "doc_id long, line long").distinct().select(place.alias("place")))


def repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """doc_id and the sorted numbers of its lines that repeat an earlier line of the
    corpus, by doc_id and then line number, exactly or within one edited word.

    Lines are compared by their words, without regard to the case of A-Z and to white
    space; lines of fewer than `min_words` words are repeats only of equal ones, and blank
    lines never are. A line near an earlier one is a repeat even if that one repeats a third.
    Rows without doc_id take no part. Rows that share a doc_id are documents of their own
    if their texts differ, and one document if they are equal. Line numbers count from a
    start that depends on the text."""
    documents = documents.where("doc_id is not null").select("doc_id", "text")
    lines = stored(document_lines(documents, min_words), "lines")
    distinct = stored(lines.groupBy("digest").agg(F.min(F.struct("doc_id", "line")).alias("place"),
                                                  F.max(F.struct("doc_id", "line")).alias("last"),
                                                  F.first("outlines").alias("outlines")), "distinct-lines")
    near = stored(_near_repeats(documents, distinct), "near-repeats").withColumn("near", F.lit(True))
    repeats = stored(distinct.select("digest", "place", "last").join(near, "place", "left")
                     .where("near or place != last")
                     .select("digest", "place", F.coalesce("near", F.lit(False)).alias("near")), "repeats")
    return (lines.select("digest", "doc_id", "line").join(broadcast_if_small(repeats), "digest")
            .where(F.col("near") | (F.struct("doc_id", "line") != F.col("place")))
            .groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("repeats")))


def drop_repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS,
                        count_as: str = "lines_removed") -> DataFrame:
    """`documents` with its columns and rows, the repeated lines taken out of `text`, and
    the number of lines taken out as the last column, named `count_as`, in place of any
    column of that name."""
    repeats = stored(repeated_lines(documents, min_words)
                     .select(F.col("doc_id").alias("_repeats_in"), F.col("repeats").alias("_repeats")), "removals")
    joined = documents.join(broadcast_if_small(repeats), F.col("doc_id") == F.col("_repeats_in"), "left")
    joined, lines = joined.withColumn("_start", _numbered_from()), F.split("text", "\n")
    kept = F.filter(lines, lambda _, i: ~F.array_contains("_repeats", i + F.col("_start")))
    removed = F.coalesce(F.size(lines) - F.size(F.when(F.col("_repeats").isNotNull(), kept)), F.lit(0))
    text = F.when(F.col("_repeats").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return joined.select(*[text.alias(c) if c == "text" else F.col(c) for c in documents.columns if c != count_as],
                         removed.alias(count_as))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """doc_id, remaining text and lines_removed of every document of the corpus."""
    documents = spark.read.parquet(table_path(base_dir, "documents")).select("doc_id", "text")
    return drop_repeated_lines(documents)
