"""Ranked lexical search: the best-scoring documents of the whole corpus per query item.

Documents are taken in blocks of similar length, with one bitmap per term that tells
which of them hold it. An item's bitmaps, read across, give each document's mask of
matched terms. Documents with the same mask share an upper bound of their score, so
masks are evaluated from the highest bound down until no other mask can reach the
results found so far."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored
from ledgerlens.llm.text import text_bytes
from ledgerlens.sources.tables import table_path

RESULTS = 10
#: Documents per block.
BLOCK_DOCUMENTS = 1024
#: Aimed-at number of query terms that are searched at once; more items take more passes.
PASS_TERMS = 16_384
#: Documents scored between two looks at the next mask's bound.
_STEP = 32
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_TERMS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TERM_BYTES = bytes(byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)).lower()
_BLOCKS = "doc_ids binary, lengths binary, terms binary, documents binary, counts binary"


def terms_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and any characters beyond ASCII, with A-Z in lower case."""
    return text.translate(_TERM_BYTES).split()


def _document_blocks(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Blocks of documents: their ids and numbers of terms, and for every vocabulary
    term in them (term, document's place in the block, occurrences), by term."""
    names = [column.split()[0] for column in _BLOCKS.split(", ")]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, lengths, found = batch.column(0).to_numpy(zero_copy_only=False), [], []
            for text in text_bytes(batch.column(1)):
                words = terms_of(text)
                lengths.append(len(words))
                known = [term for word in words if (term := vocabulary.get(word)) is not None]
                found.append(np.unique(np.array(known, np.int32), return_counts=True))
            lengths = np.array(lengths, np.int64)
            order = np.argsort(lengths, kind="stable")
            order = order[lengths[order] > 0]
            for start in range(0, len(order), BLOCK_DOCUMENTS):
                block = order[start:start + BLOCK_DOCUMENTS]
                terms = np.concatenate([found[row][0] for row in block])
                counts = np.concatenate([found[row][1] for row in block])
                places = np.repeat(np.arange(len(block), dtype=np.int32), [len(found[row][0]) for row in block])
                by_term = np.argsort(terms, kind="stable")
                columns = (doc_ids[block].astype(np.int64), lengths[block], terms[by_term], places[by_term],
                           counts[by_term].astype(np.int64))
                yield pa.record_batch([pa.array([column.tobytes()], pa.binary()) for column in columns], names=names)

    return documents.where("doc_id is not null").select("doc_id", "text").mapInArrow(index, _BLOCKS)


@dataclass
class CorpusStatistics:
    """documents: those with a term. terms: all their terms with repeats. holding: per
    vocabulary term the documents that hold it."""
    documents: int
    terms: int
    holding: np.ndarray


def _statistics(blocks: DataFrame, vocabulary_size: int) -> CorpusStatistics:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, terms = np.zeros(vocabulary_size, np.int64), 0, 0
        for batch in batches:
            for lengths, held in zip(*batch.columns):
                lengths = np.frombuffer(lengths.as_py(), np.int64)
                documents, terms = documents + len(lengths), terms + int(lengths.sum())
                holding += np.bincount(np.frombuffer(held.as_py(), np.int32), minlength=vocabulary_size)
        used = np.flatnonzero(holding)
        yield pa.record_batch([np.append(used, [-1, -2]), np.append(holding[used], [documents, terms])],
                              names=["term", "n"])

    total = dict(blocks.select("lengths", "terms").mapInArrow(count, "term long, n long")
                 .groupBy("term").agg(F.sum("n")).collect())
    holding = np.zeros(vocabulary_size, np.int64)
    for term, n in total.items():
        if term >= 0:
            holding[term] = n
    return CorpusStatistics(total.get(-1, 0), total.get(-2, 0), holding)


class BlockIndex:
    """One block of documents: what each of its terms adds to a document's score, and
    the terms' bitmaps."""

    def __init__(self, columns: tuple[bytes, ...], statistics: CorpusStatistics, weights: np.ndarray):
        self.doc_ids, lengths = (np.frombuffer(column, np.int64) for column in columns[:2])
        terms, places = (np.frombuffer(column, np.int32).astype(np.int64) for column in columns[2:4])
        counts = np.frombuffer(columns[4], np.int64)
        self.size = len(lengths)
        length_factor = 10 + 90 * lengths * statistics.documents // statistics.terms
        self.parts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * length_factor[places]))
        self.keys = terms * self.size + places
        self.highest = np.zeros(len(weights), np.int64)
        np.maximum.at(self.highest, terms, self.parts)
        width = -(-self.size // 8)
        bits = np.bincount(terms * width + places // 8, 128 >> places % 8, minlength=len(weights) * width)
        self.bitmaps = bits.astype(np.uint8).reshape(-1, width)

    def groups(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents ordered by the upper bound of their mask of matched terms, highest
        first and those of one mask together, and these bounds."""
        matched = np.unpackbits(self.bitmaps[terms], axis=1, count=self.size)
        masks = np.ascontiguousarray(np.packbits(matched, axis=0).T)
        _, first, group = np.unique(masks.view(f"V{masks.shape[1]}").ravel(), return_index=True, return_inverse=True)
        bounds = self.highest[terms] @ matched[:, first].astype(np.int64)
        order = np.lexsort((group, -bounds[group]))
        return order, bounds[group[order]]

    def scores(self, documents: np.ndarray, terms: np.ndarray) -> np.ndarray:
        wanted = terms[:, None] * self.size + documents
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.parts[at], 0).sum(axis=0)


class Best:
    """The highest-scoring documents so far, equal scores by ascending id."""

    def __init__(self, size: int):
        self.size = size
        self.scores, self.doc_ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """The score that a document needs to get in."""
        return int(self.scores[-1]) if len(self.scores) == self.size else 1

    def add(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        scores, doc_ids = np.append(self.scores, scores), np.append(self.doc_ids, doc_ids)
        order = np.lexsort((doc_ids, -scores))
        order = order[scores[order] > 0][:self.size]
        self.scores, self.doc_ids = scores[order], doc_ids[order]

    def search(self, block: BlockIndex, terms: np.ndarray) -> None:
        documents, bounds = block.groups(terms)
        for start in range(0, len(documents), _STEP):
            if bounds[start] < self.least():
                break
            some = documents[start:start + _STEP]
            self.add(block.scores(some, terms), block.doc_ids[some])


def _search(documents: DataFrame, item_terms: list[tuple[int, list[str]]], results: int) -> DataFrame:
    """One pass over the documents for some items, given as (item number, terms)."""
    words = sorted({term for _, terms in item_terms for term in terms})
    places = {word: place for place, word in enumerate(words)}
    items = [(item, np.array([places[term] for term in terms], np.int64)) for item, terms in item_terms]
    blocks = stored(_document_blocks(documents, {word.encode(): place for word, place in places.items()}), "terms")
    statistics = _statistics(blocks, len(words))
    weights = np.array([math.floor(1000 * math.log((2 * statistics.documents + 2) / (2 * int(n) + 1)))
                        for n in statistics.holding], np.int64)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(results) for _ in items]
        for batch in batches:
            for columns in zip(*batch.columns):
                block = BlockIndex(tuple(column.as_py() for column in columns), statistics, weights)
                if len(block.keys):
                    for found, (_, terms) in zip(best, items):
                        found.search(block, terms)
        for found, (item, _) in zip(best, items):
            yield pa.record_batch([np.full(len(found.scores), item), found.doc_ids, found.scores],
                                  names=["item", "doc_id", "score"])

    return blocks.mapInArrow(rank, "item long, doc_id long, score long")


def search(documents: DataFrame, items: DataFrame, results: int = RESULTS) -> DataFrame:
    """Per item of `items` (item_id, text) its `results` best documents of `documents`
    (doc_id, text): item_id, rank from 1, doc_id and score. Other columns are ignored.

    A score sums, over the item's different terms, weight * tf / (tf + length factor),
    in whole numbers: rare terms weigh more, and long documents need more occurrences.
    Only scores above 0 count; equal scores go by ascending doc_id. Null and empty texts
    have no terms. Rows with the same item_id, null included, are one item with the
    terms of all; each row of `documents` is a document of its own, and rows without
    doc_id are left out. An item's different terms have to fit in memory."""
    terms = F.array_remove(F.split(F.translate("text", _UPPER, _LOWER), _BETWEEN_TERMS), "")
    pairs = stored(items.select("item_id", F.explode(terms).alias("term")).distinct(), "item-terms")
    numbered = stored(pairs.select("item_id").distinct().withColumn("item", F.monotonically_increasing_id()), "items")
    passes = max(1, -(-pairs.count() // PASS_TERMS))
    same = pairs["item_id"].eqNullSafe(numbered["item_id"])
    ranked = None
    for number in range(passes):
        some = (pairs.join(numbered, same).where(F.pmod(F.xxhash64("item"), F.lit(passes)) == number)
                .groupBy("item").agg(F.collect_list("term")).collect())
        found = _search(documents, [tuple(row) for row in some], results)
        ranked = found if ranked is None else ranked.unionByName(found)
    # each task sends at most `results` rows per item
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return (ranked.withColumn("rank", rank).where(F.col("rank") <= results).join(numbered, "item")
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best documents of the corpus for every benchmark item."""
    return search(spark.read.parquet(table_path(base_dir, "documents")),
                  spark.read.parquet(table_path(base_dir, "benchmark")))
