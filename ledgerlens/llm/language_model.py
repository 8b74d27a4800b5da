"""Katz backoff language model over words, trained and applied by partitioned counts.

Word pairs have Good-Turing discounted counts; the probability that the discount frees
goes to the words not seen after a context, in proportion to their discounted word
counts, with weights that make every distribution sum to one. Every word of the training
texts has its own counts. The most frequent words have short ids and their weights are
known to all tasks; the others are known by 64-bit hashes, and their counts and weights lie
in the same buckets of packed arrays as the pairs that hold them. Each block of texts asks
the buckets once for every different pair that it has and then scores its texts, so no
task holds the whole model and what travels grows with the tokens."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored
from ledgerlens.llm.text import mixed, text_bytes, word_hashes, words_of
from ledgerlens.sources.tables import table_path

#: Words with short ids. Id 0 marks the place of any other word, id 1 a text's end.
VOCABULARY = 65_534
OTHER, END = 0, 1
#: Words without id are known by their hash with the highest bit set.
_RARE = np.uint64(1 << 63)
_IDS = np.uint64(1 << 16)
#: Counts up to this one are discounted.
DISCOUNTED = 5
#: Tokens that a task gathers before it sorts them into buckets, and tokens of a bucket.
BLOCK_TOKENS, BUCKET_TOKENS = 700_000, 2_000_000
_KNOWN_WORDS = 200_000
_PACKED = pa.schema([("bucket", pa.int32()), ("kind", pa.string()), ("docs", pa.binary()), ("lengths", pa.binary()),
                     ("keys", pa.binary()), ("others", pa.binary()), ("counts", pa.binary()), ("block", pa.int64())])
_PACKED_COLUMNS = ("bucket int, kind string, docs binary, lengths binary, keys binary, others binary, "
                   "counts binary, block long")


def discounts(types: np.ndarray) -> np.ndarray:
    """Factor by which each count is reduced, by count from 0 and constant from
    DISCOUNTED + 1 on; `types` has the number of events seen so often. Good-Turing
    estimates with Katz's correction; where they are undefined or not below one, as in
    small corpora, half a count is taken off."""
    factors = np.ones(DISCOUNTED + 2)
    common = (DISCOUNTED + 1) * types[DISCOUNTED + 1] / max(types[1], 1)
    for count in range(1, DISCOUNTED + 1):
        estimate = (count + 1) * types[count + 1] / max(types[count], 1) / count
        factor = (estimate - common) / (1 - common) if common < 1 else 0
        factors[count] = factor if 0 < factor < 1 else (count - 0.5) / count
    return factors


def _by_count(counts: np.ndarray) -> np.ndarray:
    return np.minimum(counts, DISCOUNTED + 1).astype(np.int64)


@dataclass
class WordModel:
    """Ids and counts of the frequent words, and word probabilities."""

    ids: dict[bytes, int]
    counts: np.ndarray
    tokens: int
    types: int
    factors: np.ndarray
    unseen: float
    mass: float

    def probability(self, counts: np.ndarray) -> np.ndarray:
        """Of words by their count; 0 stands for any word not seen in training."""
        seen = self.factors[_by_count(counts)] * counts / max(self.tokens, 1) * (1 - self.unseen) / self.mass
        return np.where(counts > 0, seen, self.unseen)


@dataclass
class PairModel:
    """What turns pair counts into probabilities. `scale` and `backoff` are by the id of a
    frequent context; other contexts have theirs in the buckets."""

    words: WordModel
    factors: np.ndarray
    scale: np.ndarray
    backoff: np.ndarray
    buckets: int


def _context_weights(total: np.ndarray, seen: np.ndarray, covered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factor of a context's discounted pair counts, and of the word probabilities of what
    was not seen after it. `total` has its count, `seen` the sum of its discounted pair counts
    and `covered` the word probability of all that was seen after it."""
    share = seen / np.maximum(total, 1)
    free = np.maximum(1 - share, 1 / (total + 1))
    free[1 - covered < 1e-9] = 0  # every word was seen after it
    scale = np.where(total > 0, (1 - free) / np.maximum(seen, 1e-300), 0)
    return scale, np.where(total > 0, free / np.maximum(1 - covered, 1e-9), 1)


def _blocks(batches: Iterator[pa.RecordBatch], ids: dict[bytes, int]) -> Iterator[tuple[np.ndarray, ...]]:
    """Documents in blocks: doc ids, their numbers of tokens, and all tokens as ids or hashes."""
    docs, lengths, tokens, size = [], [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
            words = words_of(text)
            found = np.fromiter(map(ids.get, words, repeat(OTHER)), np.uint64, len(words))
            rare = np.flatnonzero(found == OTHER)
            found[rare] = word_hashes([words[at] for at in rare.tolist()]) | _RARE
            docs.append(doc_id)
            lengths.append(len(words) + 1)
            tokens += [found, np.array([END], np.uint64)]
            size += len(words) + 1
            if size >= BLOCK_TOKENS:
                yield np.array(docs, np.int64), np.array(lengths, np.int64), np.concatenate(tokens)
                docs, lengths, tokens, size = [], [], [], 0
    if docs:
        yield np.array(docs, np.int64), np.array(lengths, np.int64), np.concatenate(tokens)


def _before(tokens: np.ndarray) -> np.ndarray:
    """Each token's context. Every text ends with END, which starts the next."""
    return np.append(np.uint64(END), tokens[:-1])


def _pair_keys(context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two numbers for each pair. The first decides on its bucket: both ids together, or the
    word's hash, or the context's if only that has one. The second tells the rest: 0, or the
    context, or the word's id above all contexts' ids."""
    rare_word, rare_context = word >= _RARE, context >= _RARE
    keys = np.where(rare_word, word, np.where(rare_context, context, context * _IDS + word))
    return keys, np.where(rare_word, context, np.where(rare_context, word + _IDS, np.uint64(0)))


def _pair_parts(keys: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Context and word of each pair, from its two numbers."""
    rare, after = keys >= _RARE, (others >= _IDS) & (others < _RARE)
    return (np.where(~rare, keys // _IDS, np.where(after, keys, others)),
            np.where(~rare, keys % _IDS, np.where(after, others - _IDS, keys)))


def _joint(keys: np.ndarray, others: np.ndarray) -> np.ndarray:
    return mixed(mixed(keys) + others)


def _distinct(keys: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, ...]:
    """The different pairs, sorted by key, their numbers, and which of them each pair is."""
    _, first, at, counts = np.unique(_joint(keys, others), return_index=True, return_inverse=True, return_counts=True)
    order = keys[first].argsort(kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return keys[first][order], others[first][order], counts[order].astype(np.uint64), place[at]


def _squeezed(values: np.ndarray, sorted_keys: bool = False) -> bytes:
    """The numbers' bytes by significance, sorted keys as their differences, compressed: the
    many zeros then lie together and take little room."""
    if sorted_keys:
        values = np.diff(values, prepend=values.dtype.type(0))
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return zstandard.compress(planes.tobytes(), 1)


def _unsqueezed(data: bytes, kind: type, sorted_keys: bool = False) -> np.ndarray:
    size = np.dtype(kind).itemsize
    values = np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1).T).view(kind).ravel()
    return values.cumsum(dtype=kind) if sorted_keys else values


def _with_hashes(numbers: np.ndarray, rare: np.ndarray) -> np.ndarray:
    """The same numbers, with a word's hash where its place in `rare` is given."""
    numbered = numbers >= _RARE
    found = numbers.copy()
    found[numbered] = rare[(numbers[numbered] ^ _RARE).astype(np.int64)]
    return found


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return mixed(keys) % np.uint64(buckets)


def _pack(kind: str, buckets: int, keys: np.ndarray, others: np.ndarray, counts: np.ndarray | None = None,
          block: int | None = None) -> pa.RecordBatch:
    """One row per bucket with its sorted keys, and either their counts or the block that asks for them."""
    bucket = _bucket(keys, buckets)
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
    rows = []
    for number in np.flatnonzero(np.diff(edges)).tolist():
        own = order[edges[number]:edges[number + 1]]
        rows.append({"bucket": number, "kind": kind, "keys": _squeezed(keys[own], True), "block": block,
                     "others": _squeezed(others[own]), "counts": None if counts is None else _squeezed(counts[own])})
    return pa.RecordBatch.from_pylist(rows, _PACKED)


def _read(rows: pa.Table, kind: str, value: type = np.uint64) -> list[np.ndarray]:
    """keys, others and counts from all rows of a kind; the last two are of type `value`."""
    rows = rows.filter(pa.compute.equal(rows["kind"], kind))
    return [np.concatenate([np.empty(0, kind_of), *[_unsqueezed(data, kind_of, name == "keys")
                                                    for data in rows[name].to_pylist()]])
            for name, kind_of in (("keys", np.uint64), ("others", value), ("counts", value))]


def _find(wanted: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the wanted numbers stand among sorted keys, and whether they do."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def count_words(training: DataFrame) -> DataFrame:
    """word and n over all texts, without the ends."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.record_batch([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())],
                                   names=["word", "n"])

        for batch in batches:
            for text in text_bytes(batch.column(0)):
                found.update(words_of(text))
                if len(found) > _KNOWN_WORDS:
                    yield rows()
                    found.clear()
        yield rows()

    return training.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def fit_words(counts: DataFrame, n_texts: int) -> WordModel:
    """Word model from stored word counts. Only the frequent words reach the driver."""
    top = counts.orderBy(F.desc("n"), "word").limit(VOCABULARY).toArrow()
    spread = {row[0]: (row[1], row[2]) for row in counts.groupBy(F.least("n", F.lit(DISCOUNTED + 2)).alias("count"))
              .agg(F.count(F.lit(1)), F.sum("n")).collect()}
    types = np.array([spread.get(count, (0, 0))[0] for count in range(DISCOUNTED + 3)], np.float64)
    tokens = sum(n for _, n in spread.values()) + n_texts
    factors = discounts(types)
    mass = (sum(factors[min(count, DISCOUNTED + 1)] * n for count, (_, n) in spread.items())
            + factors[min(n_texts, DISCOUNTED + 1)] * n_texts) / max(tokens, 1)
    return WordModel(dict(zip(top["word"].to_pylist(), range(2, 2 + top.num_rows))),
                     np.concatenate([[0, n_texts], top["n"].to_numpy()]).astype(np.float64),
                     tokens, int(types.sum()) + (n_texts > 0), factors,
                     max(1 - mass, 1 / (tokens + 1)), mass or 1.0)


def count_pairs(training: DataFrame, words: WordModel, buckets: int) -> DataFrame:
    """Packed rows of each bucket's distinct pairs and their counts."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, tokens in _blocks(batches, words.ids):
            yield _pack("pairs", buckets, *_distinct(*_pair_keys(_before(tokens), tokens))[:3])

    def merge(rows: pa.Table) -> pa.Table:
        number = rows["bucket"][0].as_py()
        keys, others, counts = _read(rows, "pairs")
        found, partners, _, at = _distinct(keys, others)
        total = np.bincount(at, counts, len(found)).astype(np.uint64)
        return pa.Table.from_pylist([{"bucket": number, "kind": "pairs", "keys": _squeezed(found, True),
                                      "others": _squeezed(partners), "counts": _squeezed(total)}], _PACKED)

    return (training.select("doc_id", "text").mapInArrow(gather, _PACKED_COLUMNS)
            .groupBy("bucket").applyInArrow(merge, _PACKED_COLUMNS))


def _rare_words(keys: np.ndarray, word: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of a bucket's words without id. Each token is the word of one pair."""
    found, at = np.unique(keys[keys >= _RARE], return_inverse=True)
    own = (word == keys)[keys >= _RARE]
    return found, np.bincount(at[own], counts[keys >= _RARE][own], len(found))


def _word_probability(words: WordModel, word: np.ndarray, rare: np.ndarray, rare_counts: np.ndarray) -> np.ndarray:
    """Probabilities of words by id or hash; `rare` has all hashes among them."""
    return words.probability(_by_word(word, words.counts, rare, rare_counts))


def _by_word(word: np.ndarray, common: np.ndarray, rare: np.ndarray, of_rare: np.ndarray) -> np.ndarray:
    """Values of words, from `common` by id or from `of_rare` by place in the sorted hashes `rare`."""
    hashed = word >= _RARE
    found = common[np.where(hashed, np.uint64(0), word).astype(np.int64)].astype(np.float64)
    found[hashed] = of_rare[np.searchsorted(rare, word[hashed])]
    return found


def fit_pairs(pairs: DataFrame, words: WordModel, buckets: int) -> PairModel:
    """Discounts from stored pair counts, and the weights of the frequent contexts."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                keys, others, counts = _read(pa.Table.from_batches([batch.slice(row, 1)]), "pairs")
                context, word = _pair_parts(keys, others)
                lower = _word_probability(words, word, *_rare_words(keys, word, counts))
                # contexts without id only add to how many pairs have which count
                group = np.where(context >= _RARE, np.uint64(OTHER), context) * np.uint64(8) + np.minimum(
                    counts, np.uint64(DISCOUNTED + 2))
                groups, at = np.unique(group.astype(np.int64), return_inverse=True)
                yield pa.record_batch(
                    [pa.array(groups), *[pa.array(np.bincount(at, x, len(groups))) for x in
                                         (np.ones(len(keys)), counts.astype(np.float64), lower)]],
                    names=["part", "types", "tokens", "lower"])

    found = (pairs.mapInArrow(sums, "part long, types double, tokens double, lower double")
             .groupBy("part").agg(F.sum("types"), F.sum("tokens"), F.sum("lower")).toArrow())
    part, types, tokens, lower = (column.to_numpy() for column in found.columns)
    context, count = part // 8, part % 8
    factors = discounts(np.bincount(count, types, DISCOUNTED + 3))
    size = len(words.counts)
    scale, backoff = _context_weights(*[np.bincount(context, x, size) for x in (
        tokens, tokens * factors[_by_count(count)], lower)])
    return PairModel(words, factors, scale, backoff, buckets)


def _sums_by_context(model: PairModel, keys: np.ndarray, others: np.ndarray, counts: np.ndarray,
                     elsewhere: bool) -> tuple[np.ndarray, ...]:
    """Contexts without id in a bucket's pairs, with the sums of their discounted counts and
    of the word probabilities: those whose own bucket is another (`elsewhere`), or this one."""
    context, word = _pair_parts(keys, others)
    lower = _word_probability(model.words, word, *_rare_words(keys, word, counts))
    chosen = (context >= _RARE) & ((word >= _RARE) == elsewhere)
    found, at = np.unique(context[chosen], return_inverse=True)
    seen = (model.factors[_by_count(counts)] * counts)[chosen]
    return found, np.bincount(at, seen, len(found)), np.bincount(at, lower[chosen], len(found))


def _rare_contexts(model: PairModel, known: pa.Table, pairs: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Hashes, counts, scales and backoff weights of a bucket's words without id."""
    keys, others, counts = pairs
    rare, total = _rare_words(keys, _pair_parts(keys, others)[1], counts)
    seen, covered = np.zeros(len(rare)), np.zeros(len(rare))
    for context, some_seen, some_covered in (_sums_by_context(model, *pairs, elsewhere=False),
                                             _read(known, "contexts", np.float64)):
        at = np.searchsorted(rare, context)
        seen += np.bincount(at, some_seen, len(rare))
        covered += np.bincount(at, some_covered, len(rare))
    return rare, total, *_context_weights(total, seen, covered)


def _score(model: PairModel, counts: np.ndarray, scale: np.ndarray, backoff: np.ndarray,
           word_counts: np.ndarray) -> np.ndarray:
    """log10 probability of words after their contexts, by the counts of the pairs."""
    seen = model.factors[_by_count(counts)] * counts * scale
    return np.log10(np.where(counts > 0, seen, backoff * model.words.probability(word_counts)))


def score_texts(documents: DataFrame, pairs: DataFrame, model: PairModel) -> DataFrame:
    """doc_id, n_tokens, n_known, count_score (sum of log10 of each token's count plus
    one) and score (log10 probability of the text)."""
    words, buckets = model.words, model.buckets

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for block, (docs, lengths, tokens) in enumerate(_blocks(batches, words.ids), first):
            # the texts travel without hashes: other words are numbered by their bucket and hash
            hashed = tokens >= _RARE
            rare, number = np.unique(tokens[hashed], return_inverse=True)
            order = _bucket(rare, buckets).argsort(kind="stable")
            number, rare = order.argsort()[number].astype(np.uint64), rare[order]
            tokens[hashed] = number | _RARE
            yield pa.RecordBatch.from_pylist(
                [{"bucket": block % buckets, "kind": "texts", "block": block, "docs": _squeezed(docs),
                  "lengths": _squeezed(lengths), "keys": _squeezed(np.where(hashed, np.uint64(OTHER), tokens).astype(np.uint16)),
                  "others": _squeezed(number.astype(np.uint32))}], _PACKED)
            asked = _distinct(*_pair_keys(_before(tokens), tokens))[:2]
            yield _pack("pairs", buckets, *(_with_hashes(numbers, rare) for numbers in asked), block=block)

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                bucket = _read(pa.Table.from_batches([batch.slice(row, 1)]), "pairs")
                yield _pack("contexts", buckets, *_sums_by_context(model, *bucket, elsewhere=True))

    def answer(rows: pa.Table) -> pa.Table:
        asking = pa.compute.is_valid(rows["block"])
        known = rows.filter(pa.compute.invert(asking))
        keys, others, counts = pairs_of_bucket = _read(known, "pairs")
        rare, *weights = _rare_contexts(model, known, pairs_of_bucket)
        joint = _joint(keys, others)
        order = joint.argsort()
        joint, counts = joint[order], counts[order]
        answers = []
        for row in rows.filter(asking).to_pylist():
            if row["kind"] == "pairs":  # the block's texts only pass through
                asked = _unsqueezed(row["keys"], np.uint64, True)
                at, found = _find(_joint(asked, _unsqueezed(row["others"], np.uint64)), joint)
                row |= {"keys": None, "others": None, "counts": _squeezed(
                    np.where(found, counts[at], 0).astype(np.uint64) if len(counts) else np.zeros(len(at), np.uint64))}
                at, found = _find(np.unique(asked[asked >= _RARE]), rare)
                total, scale, backoff = (np.where(found, x[at], missing) if len(x) else np.full(len(at), missing)
                                         for x, missing in zip(weights, (0.0, 0.0, 1.0)))
                answers.append({"bucket": row["bucket"], "kind": "words", "block": row["block"],
                                "keys": _squeezed(total.astype(np.uint64)), "others": _squeezed(scale.astype(np.float32)),
                                "counts": _squeezed(backoff.astype(np.float32))})
            answers.append(row)
        return pa.Table.from_pylist(answers, _PACKED)

    def answered(rows: pa.Table, kind: str, column: str, value: type) -> list[np.ndarray]:
        """What each bucket answered to a block, by the bucket's number."""
        rows = rows.filter(pa.compute.equal(rows["kind"], kind)).select(["bucket", column])
        found = [np.empty(0)] * buckets
        for bucket, data in zip(rows["bucket"].to_pylist(), rows[column].to_pylist()):
            found[bucket] = _unsqueezed(data, value)
        return found

    def score(rows: pa.Table) -> pa.Table:
        texts = rows.filter(pa.compute.equal(rows["kind"], "texts")).to_pylist()[0]
        docs, lengths = (_unsqueezed(texts[column], np.int64) for column in ("docs", "lengths"))
        tokens = _unsqueezed(texts["keys"], np.uint16).astype(np.uint64)
        tokens[tokens == OTHER] = _unsqueezed(texts["others"], np.uint32).astype(np.uint64) | _RARE
        context = _before(tokens)
        total, scale, backoff = (answered(rows, "words", column, value) for column, value in (
            ("keys", np.uint64), ("others", np.float32), ("counts", np.float32)))
        asked, _, _, at = _distinct(*_pair_keys(context, tokens))
        bucket = _bucket(asked, buckets)
        bucket[asked >= _RARE] = np.repeat(np.arange(buckets), [len(part) for part in total])[
            (asked[asked >= _RARE] ^ _RARE).astype(np.int64)]
        found = np.empty(len(asked))
        found[bucket.argsort(kind="stable")] = np.concatenate(answered(rows, "pairs", "counts", np.uint64))
        total, scale, backoff = map(np.concatenate, (total, scale, backoff))
        rare = np.arange(len(total), dtype=np.uint64) | _RARE
        counts = _by_word(tokens, words.counts, rare, total)
        scores = _score(model, found[at], _by_word(context, model.scale, rare, scale),
                        _by_word(context, model.backoff, rare, backoff), counts)
        starts = np.concatenate([[0], lengths.cumsum()[:-1]])
        return pa.table([docs, lengths.astype(np.float64), *np.add.reduceat(
            [counts > 0, np.log10(counts + 1), scores], starts, axis=1)],
            names=["doc_id", "n_tokens", "n_known", "count_score", "score"])

    packed = (documents.select("doc_id", "text").mapInArrow(blocks, _PACKED_COLUMNS)
              .unionByName(pairs.mapInArrow(contexts, _PACKED_COLUMNS)).unionByName(pairs))
    scored = (packed.groupBy("bucket").applyInArrow(answer, _PACKED_COLUMNS).groupBy("block").applyInArrow(
        score, "doc_id long, n_tokens double, n_known double, count_score double, score double"))
    return scored.groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in scored.columns[1:]])


def held_out(doc_id: str = "doc_id") -> Column:
    """About one document in seven, by a checksum of its id, is kept from training."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 7 == 2


def score_documents(documents: DataFrame) -> DataFrame:
    """Train on the documents (doc_id, text) that are not held out and score all:
    doc_id, held_out, n_tokens (words and one end), n_known (tokens seen in training),
    train_tokens, base_score (log10 probability by add-one word counts) and score (log10
    probability by the backoff model).

    Null and empty texts are an end alone. Rows that share a doc_id are one document with
    the sums of all; rows without doc_id take no part; other columns are ignored."""
    documents = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    training = documents.where(~held_out())
    counts = stored(count_words(training), "word-counts")
    words = fit_words(counts, training.count())
    buckets = max(1, -(-words.tokens // BUCKET_TOKENS))
    pairs = stored(count_pairs(training, words, buckets), "pair-counts")
    model = fit_pairs(pairs, words, buckets)
    base = float(np.log10(words.tokens + words.types + 1))
    return score_texts(documents, pairs, model).select(
        "doc_id", held_out().alias("held_out"), F.col("n_tokens").cast("long"), F.col("n_known").cast("long"),
        F.lit(words.tokens).cast("long").alias("train_tokens"),
        (F.col("count_score") - F.col("n_tokens") * base).alias("base_score"), "score")


def corpus_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language-model scores of all documents of the corpus."""
    return score_documents(spark.read.parquet(table_path(base_dir, "documents")))
