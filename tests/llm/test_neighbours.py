import numpy as np
import pytest

from tests.support import assert_same_rows
from tierwright.llm import neighbours
from tierwright.llm.arrays import MISSING
from tierwright.llm.neighbours import build_index, measure_recall, search
from tierwright.llm.pruned_graph import robust_prune
from tierwright.llm.queries import nearest_embeddings


def table(spark, rows: list[tuple]):
    vectors_df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return vectors_df.selectExpr(
        "*", "'x' AS shard", "'x' AS score", "'x' AS dimensions"
    )


def find_exact_neighbours(
    embeddings: np.ndarray, query_ids: range, k: int
) -> dict[tuple[int, int], float]:
    unit_vectors = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    scores = {}
    for query_id in query_ids:
        similarities = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        similarities[query_id] = -2
        scores |= {
            (query_id, int(vec_id)): similarities[vec_id]
            for vec_id in np.argsort(-similarities, kind="stable")[:k]
        }
    return scores


def compute_recall(rows: list, ground_truth: dict) -> float:
    hits = [row for row in rows if (row.query_id, row.vec_id) in ground_truth]
    assert [row.score for row in hits] == pytest.approx(
        [ground_truth[row.query_id, row.vec_id] for row in hits], abs=1e-12
    )
    return len(hits) / len(ground_truth)


def test_robust_prune_prefers_diverse_neighbours_and_keeps_more_with_higher_alpha():
    angles = np.radians([0, 10, 12, -30, 170])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    node = np.array([0])
    candidates = np.array([[4, 3, MISSING, 2, 1]])
    assert robust_prune(vectors, node, candidates, 4, alpha=1).tolist() == [
        [1, 3, MISSING, MISSING]
    ]
    assert robust_prune(vectors, node, candidates, 4, alpha=1.2).tolist() == [
        [1, 3, 4, MISSING]
    ]


def test_recall_with_duplicates_and_dense_cluster_across_shards_and_blocks(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    embeddings = rng.normal(size=(6000, 48))
    embeddings[1::3] = embeddings[1] + rng.normal(size=(2000, 48)) * 0.05
    embeddings[2::6] = embeddings[2]
    monkeypatch.setattr(neighbours, "_QUERIES_PER_BLOCK", 200)
    vectors_df = table(spark, list(enumerate(embeddings.tolist())))
    index_df = build_index(vectors_df, shard_size=3000)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    result_df = search(index_df, queries_df, k=5)
    recall = compute_recall(
        result_df.collect(), find_exact_neighbours(embeddings, range(0, 6000, 20), 5)
    )
    assert index_df.count() == 6000
    assert (
        0.95
        < recall
        == pytest.approx(measure_recall(index_df, queries_df, result_df, k=5))
    )


def test_handles_edge_case_vectors_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [1e300, 0.0]),
        (2, [2.0, 0.0]),
        (1, [-1.0, 0.0]),
        (1, [5.0, 5.0]),
    ]
    rows += [
        (None, [1.0, 0.0]),
        (4, [1.0, 0.0, 0.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    vectors_df = table(spark, rows)
    result_df = search(
        build_index(vectors_df, shard_size=5),
        vectors_df.filter("vec_id NOT IN (1, 2, 3)"),
        k=5,
    )
    assert_same_rows(result_df, [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 1, -1.0)])


def test_empty_table(spark):
    empty_df = table(spark, [])
    assert search(build_index(empty_df), empty_df, k=5).collect() == []


def test_job_recall_on_sample_data(spark, sample_root):
    data_dir = sample_root / "sf0.1"
    rows = (
        spark.read.parquet(str(data_dir / "embeddings.parquet"))
        .orderBy("vec_id")
        .collect()
    )
    ground_truth = find_exact_neighbours(
        np.array([row.embedding for row in rows]), range(0, len(rows), 50), 5
    )
    result_df = nearest_embeddings(spark, str(data_dir))
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert compute_recall(result_df.collect(), ground_truth) > 0.95
