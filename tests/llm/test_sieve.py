import pytest

from tests.support import as_if_huge, assert_same_rows
from tierwright.llm import sieve


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    retained_ids = {
        row.id
        for row in sieve.apply_bloom_filter(
            spark.range(50_000), spark.range(0, 50_000, 50), ["id"]
        ).collect()
    }
    assert retained_ids >= set(range(0, 50_000, 50)) and len(retained_ids) < 2000


@pytest.mark.parametrize("max_words", [1, sieve.MAX_WORDS])
@pytest.mark.parametrize("n_wanted", [0, 700])
def test_bloom_semi_join_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, max_words, n_wanted
):
    monkeypatch.setattr(sieve, "MAX_WORDS", max_words)
    probe_df = spark.range(3000).selectExpr(
        "nullif(id % 1000 - 500, 7) AS number", "string(id % 2) AS kind"
    )
    build_df = spark.range(n_wanted).selectExpr(
        "nullif(id % 600 - 300, 7) AS number", "'1' AS kind"
    )
    join_keys = probe_df.columns
    with as_if_huge(spark):
        assert_same_rows(
            sieve.bloom_semi_join(probe_df, build_df, join_keys),
            probe_df.join(build_df, join_keys, "left_semi"),
        )
