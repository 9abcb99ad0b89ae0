"""Approximate nearest neighbour search by cosine similarity, using an LSH forest.

The index follows Bawa, Condie and Ganesan (2005). The bottom-up search uses the stopping rule of
Aumüller, Christiani, Pagh and Vesterli (2019), which bounds the miss probability for any data.
Rows are hash-partitioned into shards and queries into blocks, both of bounded size, so neither
duplicates nor dense regions cause skew. Each block searches every shard and the results are merged.

With many shards, most contain none of a query's neighbours, and on their own would search almost
to the root for matches that the merge discards. A first pass therefore collects the longest-prefix
matches from all shards. The best of these either resolve the query or provide a minimum score that
lets every shard stop early in the second pass.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.llm.batches import concat_ranges
from airtally.llm.columns import column
from airtally.workspace import materialize, scratch_folder

HASH_BITS = 48
MAX_TREES = 1 << 15
ROWS_PER_HASH_STEP = 512
MIN_SHARDS = 4
MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score double, depth bigint"


class Matches(NamedTuple):
    """Top-k ids, their cosine similarities, the number of vectors compared and the final depth."""

    ids: np.ndarray
    scores: np.ndarray
    compared: int
    depth: int


class PrefixForest:
    """An LSH forest in which each tree sorts the vectors by a random-hyperplane hash.

    Hashes are prefixed with the tree index, so all trees share one sorted array and the vectors
    that share a prefix with a query form a contiguous range in each tree.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, trees: int, seed: int
    ) -> None:
        self.ids, self.trees = ids, trees
        self.vectors, self.norms = _rescale_vectors(vectors)
        self.units = (self.vectors / self.norms[:, None]).astype(np.float32)
        shape = (vectors.shape[1], trees * HASH_BITS)
        self.planes = np.random.default_rng(seed).standard_normal(shape, np.float32)
        hashes = self.hashes(self.vectors).ravel()
        order = np.argsort(hashes)
        self.sorted_hashes = hashes[order]
        self.rows = (order // trees).astype(np.int32)

    def hashes(self, vectors: np.ndarray) -> np.ndarray:
        """Compute one hash per vector and tree."""
        packed = np.zeros((len(vectors), self.trees, 8), np.uint8)
        for start in range(0, len(vectors), ROWS_PER_HASH_STEP):
            batch = slice(start, start + ROWS_PER_HASH_STEP)
            bits = np.packbits(
                vectors[batch].astype(np.float32) @ self.planes > 0, axis=1
            )
            packed[batch, :, -HASH_BITS // 8 :] = bits.reshape(
                -1, self.trees, HASH_BITS // 8
            )
        return packed.view(">i8")[:, :, 0] | np.arange(self.trees) << HASH_BITS

    def search(
        self,
        query_id: int,
        query: np.ndarray,
        count: int,
        recall: float,
        floor: float = -math.inf,
    ) -> Matches:
        """Return the top ``count`` matches with a cosine similarity of at least ``floor``.

        Each tree descends to the longest prefix it shares with the query. All trees then ascend
        together, one bit at a time, until a vector scoring as high as the k-th best match, or as
        ``floor``, would have been found with probability ``recall``. With a recall of 0, the search
        stops at the first ``count`` matches.
        """
        (query,), (norm,) = _rescale_vectors(query[None])
        (hashes,) = self.hashes(query[None])
        unit_query = (query / norm).astype(np.float32)
        low = high = np.searchsorted(self.sorted_hashes, hashes)
        unseen = self.ids != query_id
        ids = self.ids[:0]
        scores = self.norms[:0]
        compared = 0
        for depth in range(self._starting_depth(hashes, low), -1, -1):
            suffix_bits = HASH_BITS - depth
            prefixes = hashes >> suffix_bits
            start = np.searchsorted(self.sorted_hashes, prefixes << suffix_bits)
            stop = np.searchsorted(self.sorted_hashes, (prefixes + 1) << suffix_bits)
            new_counts = np.concatenate([low - start, stop - high])
            if depth and new_counts.sum() < self.trees:
                continue
            is_candidate = np.zeros_like(unseen)
            is_candidate[
                self.rows[concat_ranges(np.concatenate([start, high]), new_counts)]
            ] = True
            rows = np.flatnonzero(is_candidate & unseen)
            unseen[rows], low, high, compared = False, start, stop, compared + len(rows)

            rows = self._contenders(rows, unit_query, floor)
            if len(rows):
                dot_products = np.einsum(
                    "ij,j->i", self.vectors.take(rows, axis=0), query
                )
                cosines = dot_products / (self.norms[rows] * norm)
                mask = cosines >= floor
                ids = np.concatenate([ids, self.ids[rows[mask]]])
                ids, scores = _select_top_k(
                    ids, np.concatenate([scores, cosines[mask]]), count
                )
                floor = scores[-1] if len(ids) == count else floor
            if floor >= _min_cosine_for_recall(depth, self.trees, recall):
                break
        return Matches(ids, scores, compared, depth)

    def _contenders(
        self, rows: np.ndarray, unit_query: np.ndarray, floor: float
    ) -> np.ndarray:
        """Prefilter to rows that may reach ``floor``, using float32 with a rounding tolerance."""
        tolerance = (len(unit_query) + 4) * np.finfo(np.float32).eps
        return rows[self.units.take(rows, axis=0) @ unit_query >= floor - tolerance]

    def _starting_depth(self, hashes: np.ndarray, positions: np.ndarray) -> int:
        """Return the median length, across trees, of the longest prefix shared with the query.

        A range at this depth also includes all longer matches. In sorted order, the hash with the
        longest common prefix is adjacent to the query's insertion point.
        """
        adjacent_hashes = self.sorted_hashes.take(
            [positions - 1, positions], mode="clip"
        )
        differences = np.sort((adjacent_hashes ^ hashes).min(axis=0))
        return HASH_BITS - int(differences[self.trees // 2]).bit_length()


class ShardedForests:
    """A materialized vector table, searched with one forest per shard of about ``task_bytes``."""

    def __init__(
        self, vectors: DataFrame, trees: int, seed: int, task_bytes: int
    ) -> None:
        self.trees = trees
        self.seed = seed
        self.task_bytes = task_bytes
        self.shards = max(
            MIN_SHARDS, _estimate_num_partitions(vectors, 12 * trees, task_bytes)
        )
        self.rows = vectors.withColumn("shard", _hash_partition_id(self.shards))

    def search(self, queries: DataFrame, count: int, recall: float) -> DataFrame:
        """Return ranked matches for each query, using its ``floor`` column as the minimum score."""
        trees, seed = self.trees, self.seed

        def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
            empty_ids = np.empty(0, np.int64)
            results = [(empty_ids, empty_ids, np.empty(0), empty_ids)]
            if shard.num_rows and block.num_rows:
                forest = PrefixForest(*_to_numpy(shard), trees, seed)
                for query_id, query, floor in zip(
                    *_to_numpy(block), block["floor"].to_pylist()
                ):
                    ids, scores, _, depth = forest.search(
                        query_id, query, count, recall, floor
                    )
                    results.append(np.broadcast_arrays(query_id, ids, scores, depth))
            columns = [np.concatenate(parts) for parts in zip(*results)]
            return pa.table(columns, names=["query_id", "vec_id", "score", "depth"])

        num_blocks = _estimate_num_partitions(queries, 32 * count, self.task_bytes)
        group_keys = ("length", "shard", "block")
        vectors = self.rows.withColumn("block", _explode_partition_ids(num_blocks))
        queries = queries.withColumn(
            "block", _hash_partition_id(num_blocks)
        ).withColumn("shard", _explode_partition_ids(self.shards))
        cogrouped = vectors.groupBy(*group_keys).cogroup(queries.groupBy(*group_keys))
        return _rank_matches(
            cogrouped.applyInArrow(search_shard, MATCHES_SCHEMA), count
        )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 5,
    recall: float = 0.95,
    *,
    trees: int = 128,
    task_bytes: int = 64 * 1024 * 1024,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return nearest neighbours as ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

    Every row is indexed, and each true neighbour is found with probability at least ``recall``.
    Ties go to the smaller id. A query never matches its own id and is only compared with vectors of
    the same dimension. Rows with a null id, or a vector that is null, zero or contains a null or
    non-finite value, are ignored. Matches are deduplicated by id, keeping the highest score.
    """
    if count < 1 or not 0 < recall <= 1 or not 0 < trees < MAX_TREES:
        raise ValueError("Count, recall or the number of trees is out of range.")
    with scratch_folder(vectors.sparkSession) as scratch:
        valid_vectors, valid_queries = (
            materialize(
                _filter_valid_vectors(df, id_column, vector_column).distinct(),
                "vectors",
                scratch,
            )
            for df in (vectors, queries)
        )
        forests = ShardedForests(valid_vectors, trees, seed, task_bytes)
        unbounded = valid_queries.withColumn("floor", F.lit(-math.inf))
        first_pass = materialize(
            forests.search(unbounded, count, 0.0), "first-matches", scratch
        )
        thresholds = F.lit(
            [
                _min_cosine_for_recall(depth, trees, recall)
                for depth in range(HASH_BITS + 1)
            ]
        )
        kth_matches = first_pass.filter(
            (F.col("rank") == count) & (F.col("score") < thresholds[F.col("depth")])
        )
        unresolved = valid_queries.join(
            kth_matches.selectExpr("query_id AS id", "score AS floor"), "id"
        )
        unresolved, top_matches = (
            materialize(unresolved, "unsettled", scratch),
            first_pass,
        )
        if not unresolved.isEmpty():
            top_matches = _rank_matches(
                first_pass.union(forests.search(unresolved, count, recall)), count
            )
        return materialize(top_matches.drop("depth"), "neighbours")


def _min_cosine_for_recall(depth: int, trees: int, recall: float) -> float:
    """Return the minimum cosine that a search to ``depth`` finds with probability ``recall``.

    Two vectors share a hash bit unless its hyperplane separates them.
    """
    if depth == 0:
        return -math.inf
    bit_collision_prob = (1 - (1 - recall) ** (1 / trees)) ** (1 / depth)
    return math.cos(math.pi * (1 - bit_collision_prob))


def _rank_matches(matches: DataFrame, count: int) -> DataFrame:
    """Return each query's top ``count`` ids, with the maximum stopping ``depth`` of its matches."""
    query_window = Window.partitionBy("query_id")
    rank = F.row_number().over(query_window.orderBy(F.desc("score"), "vec_id"))
    depth = F.max("depth").over(query_window)
    return (
        matches.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"), F.max("depth").alias("depth"))
        .select("query_id", rank.alias("rank"), "vec_id", "score", depth.alias("depth"))
        .filter(F.col("rank") <= count)
    )


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.select(
        column(id_column).cast("bigint").alias("id"),
        column(vector_column).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("vector", lambda value: value != 0)
    valid_vectors = vectors.filter(F.col("id").isNotNull() & is_finite & is_nonzero)
    return valid_vectors.withColumn("length", F.size("vector"))


def _estimate_num_partitions(
    df: DataFrame, extra_bytes_per_row: int, task_bytes: int
) -> int:
    (total_bytes,) = df.agg(F.sum(F.col("length") * 8 + extra_bytes_per_row)).first()
    return math.ceil((total_bytes or 1) / task_bytes)


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("id", "vector"), num_partitions).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _to_numpy(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = table["vector"].combine_chunks().flatten().to_numpy()
    return table["id"].to_numpy(), values.reshape(table.num_rows, -1)


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the rescaled vectors and their norms.

    Scaling by a power of two prevents overflow without changing cosine similarities.
    """
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors, -exponents)
    return scaled, np.sqrt(np.einsum("ij,ij->i", scaled, scaled))


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))
    _, first_indices = np.unique(ids[order], return_index=True)
    top_indices = order[np.sort(first_indices)[:count]]
    return ids[top_indices], scores[top_indices]
