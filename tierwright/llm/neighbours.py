"""Approximate nearest neighbour search by cosine similarity, using one robust-pruned graph per shard.

Vectors are hash-partitioned by id into shards of bounded size, so clusters of similar vectors cannot cause task
skew. Each block of queries searches every shard, and the per-shard top-k results are merged.
"""

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    try_divide,
    xxhash64,
)

from tierwright.llm.arrays import MISSING, sizes_to_offsets, spread
from tierwright.llm.batches import ship_package
from tierwright.llm.pruned_graph import beam_search, build_graph
from tierwright.llm.staging import materialize
from tierwright.operators.ranking import top_per_group

_INDEX_SCHEMA = "vec_id long, embedding array<double>, dimensions int, shard int, node int, edges array<int>"
_QUERIES_PER_BLOCK = 16_384
_QUERY_BATCH_SIZE = 256

# Maps a shard's unit vectors, its graph edges and unit query vectors to the candidate nodes for each query.
CandidateGenerator = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the `vec_id`, `embedding` and number of `dimensions` of each valid vector.

    Rows with a null id are dropped, as are vectors that are null, empty, all zeros, or contain a null or non-finite
    component. Rows are deduplicated by id, keeping the vector that sorts first.
    """
    embedding = col("embedding").cast("array<double>")
    is_finite = forall(embedding, lambda value: F.abs(value) < float("inf"))
    return (
        vectors.filter(
            col("vec_id").isNotNull()
            & is_finite
            & exists(embedding, lambda value: value != 0)
        )
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(embedding).alias("embedding"))
        .withColumn("dimensions", size("embedding"))
    )


def build_index(
    vectors: DataFrame,
    shard_size: int = 8192,
    degree: int = 32,
    beam_width: int = 64,
    alpha: float = 1.2,
) -> DataFrame:
    """Index all valid vectors. The result is a regular DataFrame that can be saved and searched later.

    Identical vectors in a shard share one `node`, so duplicates cannot displace other neighbours from its `edges`.
    """
    ship_package(vectors.sparkSession)

    def index_shard(rows: pa.Table) -> pa.Table:
        unique_vectors, inverse = np.unique(
            _to_matrix(rows), axis=0, return_inverse=True
        )
        order = np.random.default_rng(0).permutation(len(unique_vectors))
        edges = build_graph(
            _l2_normalize(unique_vectors[order]), degree, beam_width, alpha
        )
        nodes = np.argsort(order)[inverse].astype(np.int32)
        adjacency_lists = pa.ListArray.from_arrays(
            np.arange(len(nodes) + 1) * edges.shape[1], edges[nodes].ravel()
        )
        return rows.append_column("node", [nodes]).append_column(
            "edges", adjacency_lists
        )

    sharded = filter_valid_vectors(vectors).withColumn(
        "shard", _assign_hash_bucket(ceil(vectors.count() / shard_size))
    )
    return materialize(
        sharded.groupBy("dimensions", "shard").applyInArrow(index_shard, _INDEX_SCHEMA),
        "vector-index",
    )


def search(
    index: DataFrame, queries: DataFrame, k: int, beam_width: int = 96
) -> DataFrame:
    """Return the approximate `k` nearest neighbours of each valid query.

    The output columns are `query_id`, a 1-based `rank`, `vec_id` and `score` (cosine similarity). Scores are computed
    in double precision from the original vectors, and ties are broken by the smaller id. A query matches only vectors
    of the same dimension, excluding the one with its own id. If fewer than `k` vectors are eligible, all of them are
    returned; if none are, the query produces no rows.
    """
    return _search_top_k(
        index,
        queries,
        k,
        lambda vectors, edges, query_vectors: beam_search(
            vectors, edges, query_vectors, max(beam_width, k + 1)
        ),
    )


def measure_recall(
    index: DataFrame, queries: DataFrame, found: DataFrame, k: int
) -> float | None:
    """Compute recall@k of the results in `found`, using brute-force search as the ground truth."""

    def brute_force_search(
        vectors: np.ndarray, _: np.ndarray, query_vectors: np.ndarray
    ) -> np.ndarray:
        return np.argsort(-(query_vectors @ vectors.T), axis=1)[:, : 4 * (k + 1)]

    hits = found.select("query_id", "vec_id", lit(1).alias("hit"))
    joined = _search_top_k(index, queries, k, brute_force_search).join(
        hits, ["query_id", "vec_id"], "left"
    )
    return joined.select(try_divide(count("hit"), count("*"))).first()[0]


def _search_top_k(
    index: DataFrame, queries: DataFrame, k: int, get_candidates: CandidateGenerator
) -> DataFrame:
    ship_package(index.sparkSession)
    last_shard = index.select(F.max("shard")).first()[0] or 0
    n_blocks = max(ceil(queries.count() / _QUERIES_PER_BLOCK), 1)
    cogroup_keys = ["dimensions", "shard", "block"]
    replicated_index = index.withColumn(
        "block", explode(sequence(lit(0), lit(n_blocks - 1)))
    )
    query_blocks = filter_valid_vectors(queries).withColumn(
        "block", _assign_hash_bucket(n_blocks)
    )
    query_blocks = query_blocks.withColumn(
        "shard", explode(sequence(lit(0), lit(last_shard)))
    )

    def search_shard(index_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(index_rows):
            shard = _Shard(index_rows)
            batch_offsets = range(0, len(query_rows), _QUERY_BATCH_SIZE)
            results += [
                shard.nearest(query_rows[i : i + _QUERY_BATCH_SIZE], k, get_candidates)
                for i in batch_offsets
            ]
        return pa.table(
            [np.concatenate(column) for column in zip(*results)],
            ["query_id", "vec_id", "score"],
        )

    cogrouped = replicated_index.groupBy(*cogroup_keys).cogroup(
        query_blocks.groupBy(*cogroup_keys)
    )
    candidates = cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    top_k = top_per_group(candidates, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")


class _Shard:
    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("node", "ascending"), ("vec_id", "ascending")])
        self._ids = rows["vec_id"].to_numpy()
        self._members = sizes_to_offsets(np.bincount(rows["node"].to_numpy()))
        nodes = rows.take(self._members[:-1])
        self._vectors = _rescale_vectors(_to_matrix(nodes))
        self._edges = _to_matrix(nodes, "edges")
        self._units = _l2_normalize(self._vectors)

    def nearest(
        self, queries: pa.Table, k: int, get_candidates: CandidateGenerator
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rerank candidate nodes by exact cosine similarity and return the top `k` vector ids for each query."""
        query_ids = queries["vec_id"].to_numpy()
        query_vectors = _rescale_vectors(_to_matrix(queries))
        candidates = get_candidates(
            self._units, self._edges, _l2_normalize(query_vectors)
        )
        cosines = np.column_stack(
            [
                _cosine_similarity(query_vectors, self._vectors[nodes])
                for nodes in candidates.T
            ]
        )
        query_idx, col_idx = np.nonzero(candidates != MISSING)
        node_idx = candidates[query_idx, col_idx]
        pair_idx, offsets = spread(np.minimum(np.diff(self._members)[node_idx], k + 1))
        query_idx, ids, scores = (
            query_idx[pair_idx],
            self._ids[self._members[node_idx[pair_idx]] + offsets],
            cosines[query_idx, col_idx][pair_idx],
        )
        order = np.lexsort((ids, -scores, query_idx))
        order = order[ids[order] != query_ids[query_idx[order]]]
        top_k = order[spread(np.bincount(query_idx[order]))[1] < k]
        return query_ids[query_idx[top_k]], ids[top_k], scores[top_k]


def _assign_hash_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(max(n_buckets, 1))).cast("int")


def _to_matrix(rows: pa.Table, column: str = "embedding") -> np.ndarray:
    return rows[column].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two so its squares do not overflow or underflow. Cosines are preserved exactly."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_vectors(vectors)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * right).sum(axis=1) / (
        np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
    )
