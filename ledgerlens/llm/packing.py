"""Packing of tokenized documents into sequences of bounded length and even cost."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm.text import text_bytes
from ledgerlens.sources.tables import table_path

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
#: Cost of a document of n tokens in a sequence: n + ATTENTION * n * n.
ATTENTION = 1 / 4096
#: Tokens that a task gathers before it packs them; bounds its memory.
WINDOW_TOKENS = 2_000_000
_KNOWN_WORDS = 500_000
#: Texts are split into words together up to this size.
_GROUP_BYTES = 4_000_000
_WORD_END = re.compile(rb"(?<=[a-z])([.,])(?=[ \n])")
_COLUMNS = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
            "offset long")


class WordEncoder(dict):
    """Encodes texts word by word and remembers a bounded number of words' ids.

    Valid for tokenizers that ignore case and white space, never join across white
    space, and part letters from punctuation: a text's ids are then the ids of its
    words, one after the other, with a full stop or comma at a word's end on its own.
    Texts that spell out one of the vocabulary's special tokens are encoded whole."""

    def __init__(self, path: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content.lower().encode() for token in self.tokenizer.get_added_tokens_decoder().values()]

    def encode(self, texts: Iterable[bytes]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        group, size = [], 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size >= _GROUP_BYTES:
                yield from self._encode(group)
                group, size = [], 0
        yield from self._encode(group)

    def _encode(self, texts: list[bytes]) -> Iterator[bytes]:
        lowered = [text.lower() for text in texts]
        split = [None if any(token in text for token in self.special) else _WORD_END.sub(rb" \1", text).split()
                 for text in lowered]
        if len(self) >= _KNOWN_WORDS:
            self.clear()
        new = list({word for words in split if words for word in words}.difference(self))
        for word, ids in zip(new, self._ids(new)):
            self[word] = ids
        for text, words in zip(texts, split):
            yield next(self._ids([text])) if words is None else b"".join(map(self.__getitem__, words))

    def _ids(self, texts: list[bytes]) -> Iterator[bytes]:
        for encoded in self.tokenizer.encode_batch_fast([text.decode("utf-8") for text in texts],
                                                        add_special_tokens=False):
            yield np.array(encoded.ids, "<u4").tobytes()


def pack_lengths(lengths: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place items of at most `capacity` tokens into as few sequences as their sum needs.

    In descending length, each item goes whole to the sequence of lowest cost that has
    room for it; when none has, it is cut over the cheapest ones with any room. Returns
    (item, start within the item, length, sequence, offset in the sequence)."""
    count = -(-int(lengths.sum()) // capacity)
    cost, free = np.zeros(count), np.full(count, capacity, np.int64)
    placed = []

    def place(item: int, start: int, length: int, sequence: int) -> None:
        placed.append((item, start, length, sequence, capacity - int(free[sequence])))
        free[sequence] -= length
        cost[sequence] += length + ATTENTION * length * length if free[sequence] else np.inf

    for item in np.argsort(-lengths, kind="stable").tolist():
        start, left = 0, int(lengths[item])
        while left:
            whole = np.where(free >= left, cost, np.inf)
            sequence = int(whole.argmin())
            if not np.isfinite(whole[sequence]):
                sequence = int(np.where(free > 0, cost, np.inf).argmin())
            length = min(left, int(free[sequence]))
            place(item, start, length, sequence)
            start, left = start + length, left - length
    return placed


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of a document: doc_id, start (its document's ids before it),
    length, ids_crc32, doc_tokens, sequence_id and offset in that sequence.

    A document is its text's ids and an end token. Whole sequences are cut from long
    documents first; the rests are packed by cost. Each task packs its own documents,
    WINDOW_TOKENS at a time, so nothing is shuffled and every window leaves less than
    one sequence of padding. A null or empty text is the end token alone; rows are
    packed as they come, repeated and null ids included; other columns are ignored."""
    schema = pa.schema([(name.split()[0], pa.int64()) for name in _COLUMNS.split(", ")])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_path)
        end = np.array([END_TOKEN], "<u4").tobytes()
        next_sequence = TaskContext.get().partitionId() << 32
        rests: list[tuple[int | None, int, int, bytes]] = []
        rows: list[tuple] = []
        gathered = 0

        def flush() -> pa.RecordBatch:
            nonlocal next_sequence, rests, rows, gathered
            if rests:
                lengths = np.array([len(ids) // 4 for *_, ids in rests], np.int64)
                for item, start, length, sequence, offset in pack_lengths(lengths, capacity):
                    doc_id, before, total, ids = rests[item]
                    rows.append((doc_id, before + start, length, zlib.crc32(ids[4 * start:4 * (start + length)]),
                                 total, next_sequence + sequence, offset))
                next_sequence += -(-int(lengths.sum()) // capacity)
            batch = pa.record_batch([pa.array(column, pa.int64()) for column in zip(*rows)] or
                                    [pa.array([], pa.int64())] * len(schema), schema=schema)
            rests, rows, gathered = [], [], 0
            return batch

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(text_bytes(batch.column(1)))):
                ids += end
                total = len(ids) // 4
                whole = total // capacity * capacity
                for start in range(0, whole, capacity):
                    rows.append((doc_id, start, capacity, zlib.crc32(ids[4 * start:4 * (start + capacity)]), total,
                                 next_sequence, 0))
                    next_sequence += 1
                if whole < total:
                    rests.append((doc_id, whole, total, ids[4 * whole:]))
                gathered += total
                if gathered >= WINDOW_TOKENS:
                    yield flush()
        yield flush()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, _COLUMNS)


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(spark.read.parquet(table_path(base_dir, "documents")), tokenizer_file("word_bpe_49k.json"))
