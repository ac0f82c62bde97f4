import random
from itertools import combinations

from tests.llm.support import (
    assert_preserves_columns,
    documents,
    make_edge_case_rows,
    generate_words,
    load_sample_texts,
)
from tests.support import as_if_huge, assert_same_rows
from tierwright.llm import near_dedup
from tierwright.llm.components import find_connected_components, merge_components
from tierwright.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tierwright.llm.queries import near_duplicate_groups


def find_components_reference(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def group_duplicates_brute_force(
    texts: dict[int, str], shingle_size: int
) -> list[tuple]:
    words_by_doc = {
        doc_id: text.encode().lower().split() for doc_id, text in texts.items()
    }
    shingles = {
        doc_id: {
            b" ".join(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
        for doc_id, words in words_by_doc.items()
    }
    edges = [
        (left, right)
        for left, right in combinations(shingles, 2)
        if (overlap := len(shingles[left] & shingles[right]))
        and 5 * overlap >= 4 * len(shingles[left] | shingles[right])
    ]
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in find_components_reference(shingles, edges).items()
    ]


def test_matches_brute_force_near_similarity_threshold(spark):
    rng, texts = random.Random(7), []
    for seed, num_words in enumerate([3, 8, 14, 40, 110, 150, 600]):
        variants = [generate_words(seed, num_words)]
        for _ in range(25):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 1 + num_words // 30)):
                pos = rng.choice([0, len(words), rng.randrange(len(words))])
                words[pos : pos + 1] = [rng.choice(["X", "x", "y"])]
            variants.append(words)
        texts += [rng.choice([" ", "\n", "\t "]).join(words) for words in variants]
    passage = generate_words(99, 200)
    texts += [
        " ".join(passage + generate_words(100 + i, rng.randint(15, 60)))
        for i in range(40)
    ]
    rng.shuffle(texts)
    with as_if_huge(spark):
        assert_same_rows(
            group_near_duplicates(documents(spark, texts)),
            group_duplicates_brute_force(dict(enumerate(texts)), 5),
        )


def test_similarity_threshold_is_inclusive(spark):
    words_a = [f"a{i}" for i in range(10)]
    words_b = [f"b{i}" for i in range(100)]
    texts = [" ".join(words) for words in (words_a, words_a[:8], words_b, words_b[:79])]
    result_df = group_near_duplicates(
        documents(spark, texts), SimilarityConfig(shingle_words=1)
    )
    assert_same_rows(
        result_df.select("doc_id", "component_id"), [(0, 0), (1, 0), (2, 2), (3, 3)]
    )


def test_candidate_pairs_are_bounded_for_large_groups_and_shared_passages(
    spark, monkeypatch
):
    base_words = generate_words(1, 150)
    passage = generate_words(2, 150)
    pair_counts = []
    near_duplicates = [
        " ".join([*base_words[: i % 150], f"w{i}", *base_words[i % 150 + 1 :]])
        for i in range(600)
    ]
    shared_passage_texts = [
        " ".join(passage + generate_words(10 + i, 30)) for i in range(600)
    ]
    original_confirmed_links = near_dedup._confirmed_links

    def confirmed_links_spy(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_confirmed_links(pairs, *args)

    monkeypatch.setattr(near_dedup, "_confirmed_links", confirmed_links_spy)
    result_df = group_near_duplicates(
        documents(
            spark, near_duplicates + near_duplicates[:1] * 600 + shared_passage_texts
        )
    )
    assert result_df.filter("kept").count() == 601
    assert sum(pair_counts) < 10 * 1200


def test_handles_edge_case_rows_and_long_texts(spark):
    long_text = " ".join(f"w{i}" for i in range(100_000))
    rows = [
        *make_edge_case_rows("a b"),
        (5, long_text),
        (6, f"{long_text} more"),
        (7, ""),
    ]
    assert_same_rows(
        group_near_duplicates(documents(spark, rows)),
        [(1, 1, 1, True)] * 3
        + [
            (None, 1, 1, False),
            (None, 0, None, True),
            (5, 99_996, 5, True),
            (6, 99_997, 5, False),
        ]
        + [(doc_id, 0, doc_id, True) for doc_id in (2, 3, 4, 7)],
    )
    expected = [row for row in make_edge_case_rows("a b")[1:] if row != (None, "a b")]
    assert_preserves_columns(
        drop_near_duplicates(documents(spark, make_edge_case_rows("a b"))), expected
    )


def test_empty_table(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_finds_connected_components_in_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((300, leaf) for leaf in range(250, 350)),
        (400, 401),
        (401, 400),
    ]
    expected = find_components_reference(range(402), edges)
    result_df = find_connected_components(
        spark.createDataFrame(edges, "one long, other long")
    )
    assert_same_rows(
        result_df, [(node, root) for node, root in expected.items() if node != root]
    )


def test_edges_between_roots_merge_entire_components(spark):
    roots_df = spark.createDataFrame(
        [(5, 2), (6, 3), (7, 3), (9, 8)], "node long, root long"
    )
    edges_df = spark.createDataFrame(
        [(3, 2), (2, 3), (1, 2), (8, 8)], "one long, other long"
    )
    assert_same_rows(
        merge_components(roots_df, edges_df),
        [(2, 1), (3, 1), (5, 1), (6, 1), (7, 1), (9, 8)],
    )


def test_job_matches_brute_force_on_sample_data(spark, sample_root):
    data_dir = sample_root / "sf0.01"
    assert_same_rows(
        near_duplicate_groups(spark, str(data_dir)),
        group_duplicates_brute_force(load_sample_texts(data_dir), 4),
    )
