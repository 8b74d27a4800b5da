"""Approximate nearest neighbours by inner product, with multi-index hashing.

Vectors get binary codes from a learned rotation. A code is split into bytes and every
byte is indexed. Codes within a Hamming radius r agree with the query's in some byte up
to r / 8 bits, so probing the nearby values of each byte finds all of them. The vectors
behind those codes are then ranked by their exact inner product."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.sources.tables import table_path

CODE_BYTES = 8
#: Vectors that the rotation is learned from, those with the smallest hashed ids.
FIT_ROWS = 20_000
#: The radius around a query grows until it holds this share of a block's distinct
#: codes, and at least so many.
SHARE, LEAST_CODES = 1 / 6, 1000
VECTOR_BLOCK, QUERY_BLOCK = 16_000, 8_000
_BITS_SET = np.array([bin(value).count("1") for value in range(256)], np.uint8)
#: The byte changes that flip exactly so many bits.
_FLIPS = [np.flatnonzero(_BITS_SET == bits).astype(np.uint8) for bits in range(9)]


@dataclass
class Rotation:
    """Codes for inner products: vectors of different length are first placed on a
    sphere by one more component, which leaves the order of a query's products."""

    longest: float
    centre: np.ndarray
    axes: np.ndarray

    def codes(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        return np.packbits((_on_sphere(vectors, self.longest, queries) - self.centre) @ self.axes > 0, axis=1)


def _on_sphere(vectors: np.ndarray, longest: float, queries: bool = False) -> np.ndarray:
    squares = (vectors ** 2).sum(axis=1, keepdims=True)
    if queries:
        return np.hstack([vectors / np.sqrt(squares), np.zeros_like(squares)])
    return np.hstack([vectors, np.sqrt(np.maximum(longest ** 2 - squares, 0))]) / longest


def learn_rotation(sample: np.ndarray, longest: float, rounds: int = 30) -> Rotation:
    """Principal axes of the sample, rotated so that components lie close to their signs."""
    bits = 8 * CODE_BYTES
    points = _on_sphere(sample, longest)
    centre = points.mean(axis=0)
    _, vectors = np.linalg.eigh((points - centre).T @ (points - centre))
    axes = np.zeros((points.shape[1], bits))
    axes[:, :min(bits, points.shape[1])] = vectors[:, ::-1][:, :bits]
    projected = (points - centre) @ axes
    rotation, _ = np.linalg.qr(np.random.default_rng(0).normal(size=(bits, bits)))
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.sign(projected @ rotation).T @ projected)
        rotation = (left @ right).T
    return Rotation(longest, centre, axes @ rotation)


class CodeIndex:
    """Distinct codes of a block of vectors, listed by the value of each of their bytes."""

    def __init__(self, codes: np.ndarray):
        self.codes, self.code_of = np.unique(codes, axis=0, return_inverse=True)
        self.code_of = self.code_of.reshape(-1)
        self.order = [self.codes[:, byte].argsort(kind="stable") for byte in range(CODE_BYTES)]
        self.starts = [np.searchsorted(self.codes[order, byte], np.arange(257))
                       for byte, order in enumerate(self.order)]

    def near(self, code: np.ndarray, wanted: int) -> np.ndarray:
        """Which vectors' codes lie within the smallest radius that holds `wanted`
        distinct codes, or all codes if there are fewer."""
        distance = np.full(len(self.codes), 255, np.uint8)
        for bits in range(9):
            for byte, (order, starts) in enumerate(zip(self.order, self.starts)):
                for value in (code[byte] ^ _FLIPS[bits]).tolist():
                    hits = order[starts[value]:starts[value + 1]]
                    distance[hits] = 0
            probed = np.flatnonzero(distance < 255)
            distance[probed] = _BITS_SET[self.codes[probed] ^ code].sum(axis=1)
            complete = np.bincount(distance[probed], minlength=256)[:CODE_BYTES * (bits + 1)].cumsum()
            if complete[-1] >= min(wanted, len(self.codes)):
                radius = int(np.searchsorted(complete, min(wanted, len(self.codes))))
                return np.flatnonzero((distance <= radius)[self.code_of])
        return np.arange(len(self.code_of))


def _vectors(table: pa.Table, column: str) -> np.ndarray:
    values = table[column].combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """For each row of `queries` the `k` rows of `vectors` with the largest inner product:
    query_id, rank from 1, vec_id and score, ties to the smaller vec_id, never itself.

    Both have vec_id and embedding. Null and zero vectors, vectors that hold nulls or
    non-finite numbers, vectors of another than the commonest length and rows without
    vec_id take no part; other columns are ignored. Every vector is indexed: blocks of
    vectors meet blocks of queries, and only each block's best `k` leave the task."""
    def usable(rows: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (rows.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
                .select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")))

    vectors, queries = usable(vectors), usable(queries)
    lengths = (vectors.groupBy(F.size("embedding").alias("length"))
               .agg(F.count(F.lit(1)).alias("n"), F.max(F.sqrt(F.aggregate(
                   "embedding", F.lit(0.0), lambda total, x: total + x * x))).alias("longest"))
               .orderBy(F.desc("n"), "length").limit(1).collect())
    result = "query_id long, rank int, vec_id long, score double"
    if not lengths:
        return vectors.sparkSession.createDataFrame([], result)
    length, n_vectors, longest = lengths[0]
    vectors, queries = (rows.where(F.size("embedding") == length) for rows in (vectors, queries))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_ROWS).select("embedding").toArrow()
    rotation = learn_rotation(_vectors(sample, "embedding"), longest)

    vector_blocks = -(-n_vectors // VECTOR_BLOCK)
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    blocks = [F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int") for n in (vector_blocks, query_blocks)]
    stored_vectors = vectors.select(blocks[0].alias("block"), "vec_id", "embedding").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    asked = queries.select(blocks[1].alias("part"), "vec_id", "embedding").withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(vector_blocks - 1))))
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def search(block: pa.Table, part: pa.Table) -> pa.Table:
        if not block.num_rows or not part.num_rows:
            return schema.empty_table()
        ids, points = block["vec_id"].to_numpy(), _vectors(block, "embedding")
        wanted = max(LEAST_CODES, int(SHARE * len(ids)))
        index = CodeIndex(rotation.codes(points))
        wishes = _vectors(part, "embedding")
        found = []
        for query_id, wish, code in zip(part["vec_id"].to_pylist(), wishes, rotation.codes(wishes, queries=True)):
            near = index.near(code, wanted)
            near = near[ids[near] != query_id]
            scores = (points[near] * wish).sum(axis=1)
            best = np.lexsort((ids[near], -scores))[:k]
            found.append((np.full(len(best), query_id), ids[near][best], scores[best]))
        return pa.table([np.concatenate(column) for column in zip(*found)], schema=schema)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (stored_vectors.groupBy("block", "part").cogroup(asked.groupBy("block", "part"))
            .applyInArrow(search, "query_id long, vec_id long, score double")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all embeddings."""
    vectors = spark.read.parquet(table_path(base_dir, "embeddings")).select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
