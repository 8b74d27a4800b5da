"""Token counts under a sentencepiece vocabulary, without building the tokens.

An Aho-Corasick automaton lists the pieces that end at each character. Under a unigram
vocabulary each character keeps the best score up to it and that path's number of pieces.
A vocabulary of merges has ranks for scores; there each character keeps the one piece that
the merges leave at the end of the text so far, and the number of pieces up to it."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerlens.llm.packing import tokenizer_file
from ledgerlens.llm.text import text_bytes
from ledgerlens.sources.tables import table_path

SPACE = "▁"
#: An unknown character scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0
_CHUNKS = re.compile(r"\n| +[^ \n]*|[^ \n]+")
_KNOWN_CHUNKS, _KNOWN_LENGTH, _KNOWN_PAIRS = 300_000, 64, 300_000
_NO_PIECE = float("-inf")


class PieceCounter(dict):
    """Number of pieces in the best segmentation of a chunk of text.

    Ties follow the usual unigram tokenizer: texts are searched left to right by the
    start of a piece and only a strictly better score replaces an earlier one, so of
    equal paths to a character the one with the longest last piece stays. Characters
    outside the vocabulary count as their UTF-8 bytes. Scores are added in double
    precision. Remembers a bounded number of chunks."""

    def __init__(self, pieces: Iterable[tuple[str, float]]):
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        worst = 0.0
        for piece, score in pieces:
            if "\n" in piece or SPACE in piece.lstrip(SPACE):
                raise ValueError(f"the piece {piece!r} crosses a word's start or a line's end")
            self.automaton.add_word(piece, (len(piece), score, piece))
            worst = min(worst, score)
        self.automaton.make_automaton()
        self.unknown = worst - UNKNOWN_PENALTY

    def count_text(self, text: str) -> int:
        """Pieces of a whole text, which starts a word. No piece spans a word's start or a line's end, so the
        chunks between them are segmented on their own."""
        return sum(map(self.__getitem__, _CHUNKS.findall(text if text[:1] in ("", " ") else " " + text)))

    def __missing__(self, chunk: str) -> int:
        count = self._segment(chunk.replace(" ", SPACE))
        if len(chunk) <= _KNOWN_LENGTH:
            if len(self) >= _KNOWN_CHUNKS:
                self.clear()
            self[chunk] = count
        return count

    def _segment(self, chunk: str) -> int:
        best, pieces = [0.0] * (len(chunk) + 1), [0] * (len(chunk) + 1)
        matches = self.automaton.iter(chunk)
        last, found = next(matches, (-1, None))
        for at, character in enumerate(chunk):
            top, count, known = float("-inf"), 0, False
            while last == at:  # the longest piece comes first
                length, score, _ = found
                start = at + 1 - length
                if best[start] + score > top:
                    top, count = best[start] + score, pieces[start] + 1
                known = known or length == 1
                last, found = next(matches, (-1, None))
            if not known and best[at] + self.unknown > top:
                top, count = best[at] + self.unknown, pieces[at] + len(character.encode("utf-8"))
            best[at + 1], pieces[at + 1] = top, count
        return pieces[-1]


class MergeCounter(PieceCounter):
    """Number of pieces that merging by rank leaves of a chunk of text.

    Neighbouring pieces merge while their union is in the vocabulary, best score first and
    leftmost among equals. A segmentation is the one that merging yields exactly if each
    two neighbours in it stay apart when merged alone. So of the pieces that end at a
    character, one stays apart from the last piece before it, and that is the last piece
    there. Characters outside the vocabulary count as their UTF-8 bytes."""

    def __init__(self, pieces: Iterable[tuple[str, float]]):
        pieces = list(pieces)
        super().__init__(pieces)
        self.scores = dict(pieces)
        self.apart: dict[tuple[str, str], bool] = {}

    def count_text(self, text: str) -> int:
        """Pieces of a whole text, before which the tokenizer puts a space."""
        return sum(map(self.__getitem__, _CHUNKS.findall(" " + text))) if text else 0

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging leaves these two pieces, or the right one whole if none is before
        it. Remembers a bounded number of answers."""
        if len(self.apart) >= _KNOWN_PAIRS:
            self.apart.clear()
        found = self.apart[left, right] = self._merged(left + right) == ([left, right] if left else [right])
        return found

    def _merged(self, text: str) -> list[str]:
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, _NO_PIECE) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == _NO_PIECE:
                break
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _segment(self, chunk: str) -> int:
        last, pieces = [""] * (len(chunk) + 1), [0] * (len(chunk) + 1)
        matches = self.automaton.iter(chunk)
        end, found = next(matches, (-1, None))
        for at, character in enumerate(chunk, 1):
            while end == at - 1:
                if not last[at]:
                    length, _, piece = found
                    left = last[at - length]
                    apart = self.apart.get((left, piece))
                    if self._stay_apart(left, piece) if apart is None else apart:
                        last[at], pieces[at] = piece, pieces[at - length] + 1
                end, found = next(matches, (-1, None))
            if not last[at]:  # nothing merges with a character outside the vocabulary
                pieces[at] = pieces[at - 1] + len(character.encode("utf-8"))
        return pieces[-1]


def piece_counter(pieces: list[tuple[str, float]]) -> PieceCounter:
    """The counter for a vocabulary: merge ranks are whole numbers, log probabilities are not."""
    return (MergeCounter if all(score == int(score) for _, score in pieces) else PieceCounter)(pieces)


def vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a sentencepiece model file, without control and byte pieces."""
    model = SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]


def count_tokens(documents: DataFrame, model_path: str) -> DataFrame:
    """doc_id and n_tokens of every row of `documents` (doc_id, text); other columns are
    ignored. Null and empty texts have no tokens; repeated rows are counted each."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(vocabulary(model_path))
        for batch in batches:
            counts = [counter.count_text(text.decode("utf-8")) for text in text_bytes(batch.column(1))]
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64())], names=["doc_id", "n_tokens"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_tokens long")


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every document of the corpus."""
    return count_tokens(spark.read.parquet(table_path(base_dir, "documents")), tokenizer_file("piece_bpe_32k.model"))
