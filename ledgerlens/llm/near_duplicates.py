"""Near duplicates: documents whose sets of word shingles are alike.

Every set gets a SetSketch: registers that hold exponentially spaced, truncated minima
of hashes, so that sketches merge by maximum and equal registers tell of common
shingles. Documents that agree in a band of registers are candidates. Each is compared
with a few others, where the joint likelihood of their registers leaves out unlikely
pairs. Candidates that this has not joined are then compared by their full sets."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh3_64_intdigest

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.storage import broadcast_if_small, stored
from ledgerlens.llm.text import shingle_set, text_bytes
from ledgerlens.sources.tables import table_path

SHINGLE_WORDS = 5
#: Documents are linked when 100 times the common shingles reach this many times all.
PERCENT = 75
#: Sets at the limit agree in no band once in four million pairs.
BANDS, BAND_REGISTERS = 40, 4
#: All registers serve to estimate similarity; the first of them make up the bands.
REGISTERS = 480
#: Spacing of register values, rate of the hashes, and largest value.
BASE, RATE, LARGEST = 1.001, 20.0, 65_535
#: Six standard deviations of the similarity that the registers estimate: one pair at the
#: limit in a thousand million falls short of it.
MARGIN = 0.12
#: Rows of one bucket that a task compares; larger buckets are cut into blocks of about so many.
#: A long document counts as several rows, one for each so many shingles.
BUCKET_ROWS, ROW_SHINGLES = 2000, 1000
_FACTORS = np.array([xxh3_64_intdigest(b"register %d" % i) | 1 for i in range(REGISTERS)], np.uint64).astype(np.uint32)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Registers of a set of 64-bit hashes; that of a union is the larger of the two."""
    short = shingles.astype(np.uint32)
    lowest = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(short), 256):
        np.minimum(lowest, (short[start:start + 256, None] * _FACTORS).min(axis=0), out=lowest)
    exponential = -np.log1p(-(lowest + 0.5) / 2.0 ** 32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, LARGEST).astype(np.uint16)


def joint_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of pairs of sets of known sizes, by how many of
    their registers are larger, smaller and equal (rows of `a` and `b`)."""
    larger, smaller = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    equal = a.shape[1] - larger - smaller
    share_a = (n_a / (n_a + n_b))[:, None]
    share_b = 1 - share_a
    similarity = np.linspace(0, 1, 101) * np.minimum(share_a / share_b, share_b / share_a)

    def chance(x: np.ndarray) -> np.ndarray:
        return np.maximum(-np.log1p(-np.maximum(x, 0) * (BASE - 1) / BASE) / np.log(BASE), 1e-12)

    over, under = chance(share_a - share_b * similarity), chance(share_b - share_a * similarity)
    likelihood = larger * np.log(over) + smaller * np.log(under) + equal * np.log(np.maximum(1 - over - under, 1e-12))
    return np.take_along_axis(similarity, likelihood.argmax(axis=1)[:, None], 1)[:, 0]


def _registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def document_sketches(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, fingerprint of the set and registers of every row."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, registers = [], [], []
            for text in text_bytes(batch.column(1)):
                shingles = shingle_set(text, SHINGLE_WORDS)
                sizes.append(len(shingles))
                prints.append(xxh3_128_digest(shingles.tobytes()))
                registers.append(sketch(shingles).tobytes() if len(shingles) else None)
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
                                   pa.array(registers, pa.binary())],
                                  names=["doc_id", "n_shingles", "fingerprint", "registers"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        build, "doc_id long, n_shingles long, fingerprint binary, registers binary")


def _likely(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose registers allow for the wanted similarity."""
    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(start, 2000) for start in range(0, batch.num_rows, 2000)):
                found = joint_similarity(_registers(part.column(2)), _registers(part.column(3)),
                                         part.column(4).to_numpy(), part.column(5).to_numpy())
                yield part.select([0, 1]).filter(pa.array(found >= PERCENT / 100 - MARGIN))

    def side(name: str) -> DataFrame:
        return sets.select(F.col("doc_id").alias(name), F.col("registers").alias(f"registers_{name}"),
                           F.col("n_shingles").alias(f"n_{name}"))

    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .select("a", "b", "registers_a", "registers_b", "n_a", "n_b").mapInArrow(estimate, "a long, b long"))


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose full shingle sets are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = lru_cache(16)(lambda text: shingle_set(text, SHINGLE_WORDS))
        for batch in batches:
            keep = []
            for a, b in zip(text_bytes(batch.column(2)), text_bytes(batch.column(3))):
                one, other = shingles(a), shingles(b)
                common = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * common >= PERCENT * (len(one) + len(other) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    def side(name: str) -> DataFrame:
        return texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))

    return (pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
            .mapInArrow(compare, "a long, b long"))


def _labelled(buckets: DataFrame, components: DataFrame) -> DataFrame:
    """key, doc_id and component of the rows of buckets that span several components."""
    rows = (buckets.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("key", "doc_id", F.coalesce("component", "doc_id").alias("component")))
    spread = (rows.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
              .where("low != high").select("key"))
    return rows.join(spread, "key")


def _pairs_with_one(rows: DataFrame) -> DataFrame:
    """Pairs of each document with one of its bucket, chosen by hash, if that belongs to
    another component. A document shares many buckets with its near duplicates and so
    meets many of them, which joins most of a large group without comparing all its pairs."""
    chosen = (rows.groupBy("key").agg(F.min(F.struct(F.xxhash64("key", "doc_id").alias("order"),
                                                     F.col("doc_id").alias("b"), F.col("component").alias("other")))
                                      .alias("chosen")).select("key", "chosen.b", "chosen.other"))
    return (rows.join(chosen, "key").where("component != other")
            .select(F.greatest("doc_id", "b").alias("a"), F.least("doc_id", "b").alias("b")).distinct())


def joining_links(ids: np.ndarray, component: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links between sets of different components: enough of them to join all components
    that are linked, and so fewer than there are sets.

    Near copies have most shingles in common, so each set is described by how it differs
    from the usual shingles, those of more than half of the sets. Two sets have in common
    the usual shingles of one and of the other, less all usual ones, plus the differences
    that they share. Only these are looked up, which leaves the common text out of it."""
    component, n = component.copy(), len(sets)
    sizes = np.array([len(s) for s in sets])
    rows = np.repeat(np.arange(n), sizes)
    _, shingle, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    usual = np.flatnonzero(2 * count > n)
    place = np.full(len(count), -1)
    place[usual] = np.arange(len(usual))
    is_usual = place[shingle] >= 0
    missing = np.ones((n, len(usual)), bool)
    missing[rows[is_usual], place[shingle[is_usual]]] = False
    lacking, lacked = np.nonzero(missing)
    extra = ~is_usual & (count[shingle] > 1)
    row, difference = np.append(rows[extra], lacking), np.append(shingle[extra], usual[lacked])

    holders = row[np.argsort(difference, kind="stable")]
    first = np.append(0, np.cumsum(np.bincount(difference, minlength=len(count))))
    differences = np.split(difference[np.argsort(row, kind="stable")], np.cumsum(np.bincount(row, minlength=n))[:-1])
    # similar enough: (100 + PERCENT) * common >= PERCENT * (one size + other size)
    weight = (100 + PERCENT) * (len(usual) - missing.sum(axis=1)) - PERCENT * sizes
    labels, members = np.unique(component, return_counts=True)
    links = []
    for one in np.flatnonzero(component != labels[members.argmax()]):
        shared = np.bincount(np.concatenate([holders[:0], *(holders[first[d]:first[d + 1]] for d in differences[one])]),
                             minlength=n)
        linked = weight[one] + weight + (100 + PERCENT) * (shared - len(usual)) >= 0
        others = np.flatnonzero(linked & (component != component[one]))
        if len(others):
            joined, at = np.unique(component[others], return_index=True)
            links += [(int(ids[one]), int(ids[other])) for other in others[at]]
            component[np.isin(component, joined)] = component[one]
    return links


def _block_pairs(rows: DataFrame) -> DataFrame:
    """The rows of large buckets (key, doc_id, component, weight), once for each pair of
    blocks (one, other) of their bucket that their own block is compared in. Components
    of more than a block's weight have blocks of their own, which are not compared with
    each other; all others share blocks."""
    alone = F.col("n") > BUCKET_ROWS
    components = stored(rows.groupBy("key", "component").agg(F.sum("weight").alias("n"))
                        .select("key", "component", "n", F.when(alone, F.col("component")).otherwise(0).alias("owner"),
                                alone.alias("alone")), "bucket-components")
    blocks = stored(components.groupBy("key", "alone", "owner")
                    .agg(F.ceil(F.sum("n") / BUCKET_ROWS).cast("long").alias("blocks")), "bucket-blocks")
    each = blocks.select("key", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("part"),
                         "alone", "owner").select("key", F.struct("alone", "owner", "part").alias("one"))
    pairs = (each.join(each.withColumnRenamed("one", "other"), "key")
             .where("one < other and not (one.alone and other.alone and one.owner = other.owner)")
             .withColumn("block", F.explode(F.array("one", "other"))))
    placed = (rows.join(components.drop("n"), ["key", "component"]).join(blocks, ["key", "alone", "owner"])
              .select("key", "doc_id", "component", F.struct(
                  "alone", "owner", F.pmod(F.xxhash64("doc_id"), "blocks").alias("part")).alias("block")))
    return placed.join(pairs, ["key", "block"]).select("key", "one", "other", "doc_id", "component")


def _open_links(buckets: DataFrame, sets: DataFrame, texts: DataFrame, components: DataFrame) -> DataFrame:
    """Links (a, b) that join the components of buckets (key, head, doc_id) which still
    span several, found by full shingle sets. The head has been compared with its whole
    bucket already. Buckets that are too large for a task are cut into blocks, and each
    block is compared with each."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = [shingle_set(text, SHINGLE_WORDS).tobytes() for text in text_bytes(batch.column(1))]
            yield pa.record_batch([batch.column(0), pa.array(shingles, pa.binary())], names=["doc_id", "shingles"])

    def compare(bucket: pa.Table) -> pa.Table:
        links = joining_links(bucket["doc_id"].to_numpy(), bucket["component"].to_numpy(),
                              [np.frombuffer(s, np.uint64) for s in bucket["shingles"].to_pylist()])
        return pa.table([pa.array([link[side] for link in links], pa.int64()) for side in (0, 1)], names=["a", "b"])

    labelled = _labelled(buckets.where("doc_id != head"), components)
    weight = F.ceil(F.col("n_shingles") / ROW_SHINGLES).alias("weight")
    rows = stored(labelled.join(sets.select("doc_id", weight), "doc_id"), "open-buckets")
    shingles = stored(texts.join(rows.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", "text")
                      .mapInArrow(build, "doc_id long, shingles binary"), "open-sets")

    def compared(rows: DataFrame, *group: str) -> DataFrame:
        return (rows.select(*group, "doc_id", "component").join(shingles, "doc_id")
                .groupBy(*group).applyInArrow(compare, "a long, b long"))

    large = stored(rows.groupBy("key").agg(F.sum("weight").alias("n")).where(F.col("n") > BUCKET_ROWS).select("key"),
                   "large-buckets")
    links = compared(rows.join(large, "key", "left_anti"), "key")
    if not large.isEmpty():
        links = links.unionByName(compared(_block_pairs(rows.join(large, "key")), "key", "one", "other"))
    return links


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Per row of `documents` (doc_id, text): doc_id, n_shingles (distinct runs of five
    words), component_id (the smallest doc_id reachable over links) and kept, true for
    that document alone.

    Words stand between ASCII white space, with A-Z in lower case. A text of fewer words
    is one shingle; null, empty and blank texts have none and are linked with nothing,
    like rows without doc_id. Each row is compared by its own text, so rows that share a
    doc_id and differ may be in two components. Equal sets are compared once, however
    many documents have them."""
    documents = documents.select("doc_id", "text")
    sketches = stored(document_sketches(documents), "sketches")
    classes = (sketches.where("n_shingles > 0 and doc_id is not null").groupBy("fingerprint")
               .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
                    F.first("registers").alias("registers"), F.count(F.lit(1)).alias("copies")))
    sets = stored(classes, "distinct-sets")
    width = 2 * BAND_REGISTERS
    bands = sets.select("doc_id", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda band: F.xxhash64(band, F.substring("registers", band * width + 1, F.lit(width))))).alias("key"))
    heads = (bands.groupBy("key").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last"))
             .where("head != last").select("key", "head"))
    buckets = stored(bands.join(heads, "key"), "buckets")
    compared = stored(buckets.select(F.col("doc_id").alias("compared")).distinct(), "compared")
    texts = stored(documents.join(broadcast_if_small(compared), F.col("doc_id") == F.col("compared"), "left_semi"),
                   "compared-texts")

    first = buckets.where("doc_id != head").select(F.col("doc_id").alias("a"), F.col("head").alias("b")).distinct()
    links = stored(_confirmed(stored(_likely(first, sets), "likely"), texts), "confirmed")
    components = connected_components(links)
    joined = F.col("node").alias("a"), F.col("component").alias("b")
    met = stored(_likely(_pairs_with_one(_labelled(buckets, components)), sets), "likely")
    components = connected_components(components.select(*joined).unionByName(_confirmed(met, texts)))
    more = _open_links(buckets, sets, texts, components)
    components = connected_components(components.select(*joined).unionByName(more))

    moved = stored(sets.select("fingerprint", "copies", "doc_id")
                   .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                   .where("copies > 1 or component is not null")
                   .select("fingerprint", F.coalesce("component", "doc_id").alias("component")), "classes")
    component = F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("component"))
    return (sketches.select("doc_id", "n_shingles", "fingerprint").join(broadcast_if_small(moved), "fingerprint", "left")
            .select("doc_id", "n_shingles", F.coalesce(component, "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def corpus_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate components of all documents of the corpus."""
    return near_duplicates(spark.read.parquet(table_path(base_dir, "documents")))
