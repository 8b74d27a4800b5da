"""Repeated passages: content-defined chunks that occur more than once in the corpus.

A gear rolling hash over the last 16 bytes decides where a text is cut, so equal
passages are cut alike wherever they stand, and an insertion moves only the cuts
beside it. Chunks are compared by digest; neighbouring repeated chunks form a passage."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerlens.llm.storage import stored
from ledgerlens.llm.text import text_bytes
from ledgerlens.sources.tables import table_path

#: One position in so many ends a chunk, on average.
MEAN_BYTES = 32
MIN_BYTES, LONG_BYTES = 8, 128
#: Words in the repeated chunks of a passage. The chunks at its two ends are cut by the
#: surroundings and don't count, so this finds passages about 25 words longer.
MIN_WORDS = 25
_GEAR = np.array([xxh3_64_intdigest(bytes([byte])) & 0xFFFF for byte in range(256)], np.uint16)
_ROWS = 200_000
_COLUMNS = "doc_id long, ordinal int, start int, n_bytes int, n_words int, digest long"


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Ends of the chunks of a text's bytes. A cut within MIN_BYTES of the one before it
    is left out. A stretch of over LONG_BYTES without a cut, such as one word over and
    over, is cut where its hash is lower than all around, at most every MEAN_BYTES."""
    gear = _GEAR[data]
    for reach in (1, 2, 4, 8):
        gear = gear + np.concatenate([np.zeros(min(reach, len(gear)), np.uint16), gear[:-reach] << np.uint16(reach)])
    cuts = np.flatnonzero(gear < 65536 // MEAN_BYTES) + 1
    cuts = cuts[np.diff(cuts, prepend=-MIN_BYTES) >= MIN_BYTES]
    edges = np.concatenate([[0], cuts[cuts < len(data)], [len(data)]])
    more = []
    for gap in np.flatnonzero(np.diff(edges) > LONG_BYTES).tolist():
        start, end = int(edges[gap]), int(edges[gap + 1])
        around = np.lib.stride_tricks.sliding_window_view(gear[start:end], 2 * MEAN_BYTES + 1).min(axis=1)
        lowest = start + MEAN_BYTES + 1 + np.flatnonzero(gear[start + MEAN_BYTES:end - MEAN_BYTES] == around)
        at = 0
        while at < len(lowest) and lowest[at] < end:
            more.append(lowest[at])
            at = int(np.searchsorted(lowest, lowest[at] + MEAN_BYTES))
    return np.unique(np.concatenate([edges[1:], np.array(more, np.int64)]))


def document_chunks(documents: DataFrame) -> DataFrame:
    """One row per chunk of each text: doc_id, ordinal, start, n_bytes, n_words, digest."""
    schema = pa.schema([("doc_id", pa.int64()), ("ordinal", pa.int32()), ("start", pa.int32()),
                        ("n_bytes", pa.int32()), ("n_words", pa.int32()), ("digest", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, rows = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
                if not text:
                    continue
                data = np.frombuffer(text, np.uint8)
                ends = chunk_ends(data)
                starts = np.concatenate([[0], ends[:-1]])
                spaces = np.concatenate([[0], (data <= 32).cumsum()])
                digests = np.fromiter((xxh3_64_intdigest(text[a:b]) for a, b in zip(starts.tolist(), ends.tolist())),
                                      np.uint64, len(ends))
                parts.append((np.full(len(ends), doc_id), np.arange(len(ends)), starts, ends - starts,
                              spaces[ends] - spaces[starts], digests.view(np.int64)))
                rows += len(ends)
                if rows >= _ROWS:
                    yield joined(parts)
                    parts, rows = [], 0
        if parts:
            yield joined(parts)

    def joined(parts: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(np.concatenate(column), field.type) for column, field
                                in zip(zip(*parts), schema)], schema=schema)

    return (documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(cut, _COLUMNS))


def repeated_passages(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per passage of a document (doc_id, text) that also stands elsewhere, in
    another document or in the same one:
    doc_id, start and n_bytes in the UTF-8 text, n_words, first_doc_id and is_first, true
    where it should stay: each of its chunks stands there for the first time.

    A passage that repeats earlier text has is_first false and at least `min_words` words;
    its first_doc_id is the first document by which all its chunks have occurred. Where
    `min_words` repeated words are first in some parts only, those parts have rows, however
    short, and a shorter phrase between them that an earlier document has stays without row.

    Documents without repeated passages have no row; null and empty texts and rows
    without doc_id take no part; rows that share a doc_id are one document."""
    chunks = stored(document_chunks(documents), "chunks")
    repeated = (chunks.groupBy("digest").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last"),
                                             F.min("start").alias("low"), F.max("start").alias("high"))
                .where("first_doc_id != last or low != high").select("digest", "first_doc_id"))
    in_document = Window.partitionBy("doc_id").orderBy("ordinal")
    alike = Window.partitionBy("doc_id", "is_first").orderBy("ordinal")
    earliest = F.min("start").over(Window.partitionBy("doc_id", "digest"))
    return (chunks.join(repeated, "digest").distinct()
            .withColumn("is_first", (F.col("doc_id") == F.col("first_doc_id")) & (F.col("start") == earliest))
            .withColumn("run", F.col("ordinal") - F.row_number().over(in_document))
            .withColumn("passage", F.col("ordinal") - F.row_number().over(alike))
            .groupBy("doc_id", "run", "is_first", "passage")
            .agg(F.min("start").alias("start"), F.sum("n_bytes").alias("n_bytes"),
                 F.sum("n_words").alias("n_words"), F.max("first_doc_id").alias("first_doc_id"))
            .withColumn("run_words", F.sum("n_words").over(Window.partitionBy("doc_id", "run")))
            .where(F.when(F.col("is_first"), F.col("run_words")).otherwise(F.col("n_words")) >= min_words)
            .select("doc_id", "start", "n_bytes", "n_words", "first_doc_id", "is_first"))


def corpus_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages that repeat within or across the documents of the corpus."""
    return repeated_passages(spark.read.parquet(table_path(base_dir, "documents")))
