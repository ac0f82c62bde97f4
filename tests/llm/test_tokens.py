"""Test token counts and the token store against the tokenizers library."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_words,
    load_sample_texts,
    generate_edge_case_texts,
)
from tests.support import assert_same_rows
from tierwright.llm import queries
from tierwright.llm.token_counts import count_tokens
from tierwright.llm.token_store import Shard, read_token_store, write_token_store
from tierwright.llm.vocabulary import resolve_tokenizer_path

LONG_TEXTS = ["a" * 1_200_000, "  ".join(generate_words(1, 200_000)) + " \n "]


def encode_with_reference_tokenizer(
    texts: list, tokenizer_name: str = queries.BYTE_BPE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def test_token_counts_match_reference_on_edge_cases_and_long_texts(spark):
    rows = [
        *enumerate([*generate_edge_case_texts(4000), *LONG_TEXTS], start=10),
        *make_edge_case_rows("it's <|endoftext|> we'r"),
    ]
    expected = [
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text), ids in zip(
            rows, encode_with_reference_tokenizer([text for _, text in rows])
        )
    ]
    assert_same_rows(
        count_tokens(documents(spark, rows), resolve_tokenizer_path(queries.BYTE_BPE)),
        expected,
    )


def test_count_tokens_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            documents(spark, ["a"]), resolve_tokenizer_path("word_bpe_49k.json")
        )


@pytest.mark.parametrize(
    "name, end_id", [(queries.BYTE_BPE, 0), ("word_bpe_49k.json", 70_000)]
)
def test_store_returns_reference_token_ids_in_doc_id_order(
    spark, tmp_path, name, end_id
):
    texts = [*generate_edge_case_texts(1500), None, LONG_TEXTS[1]]
    doc_ids = [
        -(2**63),
        *(i * 7919 % 10_007 - 5000 for i in range(len(texts) - 2)),
        2**63 - 1,
    ]
    write_token_store(
        documents(spark, list(zip(doc_ids, texts))),
        str(tmp_path),
        resolve_tokenizer_path(name),
        end_id,
        shards=3,
    )
    expected, offset = [], 0
    for doc_id, tokens in sorted(
        zip(doc_ids, encode_with_reference_tokenizer(texts, name))
    ):
        expected.append(
            (
                doc_id,
                offset,
                len(tokens) + 1,
                np.array([*tokens, end_id], "<u4").tobytes(),
            )
        )
        offset += len(tokens) + 1
    assert_same_rows(read_token_store(spark, str(tmp_path)), expected)


def test_store_with_edge_case_rows_supports_random_access_and_ignores_orphan_files(
    spark, tmp_path
):
    store_dir = tmp_path / "a store"
    write_token_store(
        documents(spark, make_edge_case_rows("hello")),
        str(store_dir),
        resolve_tokenizer_path(queries.BYTE_BPE),
        9,
        shards=1,
    )
    # Simulate a partial file left behind by a failed task.
    (store_dir / "shards" / "stray.tokens").write_bytes(b"half a file")
    rows = read_token_store(spark, str(store_dir)).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [None, None, 1, 1, 1, 2, 3, 4]
    (manifest_entry,) = pq.read_table(store_dir / "manifest").to_pylist()
    with Shard(str(store_dir), manifest_entry["file"]) as shard:
        assert [shard[i].astype("<u4").tobytes() for i in range(len(shard))] == [
            row.ids for row in rows
        ]
        assert (shard.places_of(1), shard[shard.places_of(2)[0]].tolist()) == (
            range(2, 5),
            [9],
        )
        assert not shard.places_of(0) and not shard.places_of(7)


def test_handles_empty_input(spark, tmp_path):
    empty_df = documents(spark, [])
    tokenizer_path = resolve_tokenizer_path(queries.BYTE_BPE)
    write_token_store(empty_df, str(tmp_path), tokenizer_path, 0)
    assert (
        read_token_store(spark, str(tmp_path)).collect()
        == count_tokens(empty_df, tokenizer_path).collect()
        == []
    )


def test_jobs_match_reference_on_sample_data(spark, sample_root):
    sample_dir = sample_root / "sf0.001"
    texts = dict(sorted(load_sample_texts(sample_dir).items()))
    encoded = dict(zip(texts, encode_with_reference_tokenizer(list(texts.values()))))
    expected_counts = [
        (doc_id, len(texts[doc_id].encode()), len(ids), len(ids) > 512)
        for doc_id, ids in encoded.items()
    ]
    assert_same_rows(
        queries.document_token_counts(spark, str(sample_dir)), expected_counts
    )
    offsets = np.cumsum([0] + [len(ids) + 1 for ids in encoded.values()]).tolist()
    expected_shard_rows = [
        (doc_id, offset, len(ids) + 1, zlib.crc32(np.array([*ids, 0], "<u4")))
        for (doc_id, ids), offset in zip(encoded.items(), offsets)
    ]
    assert_same_rows(queries.token_shards(spark, str(sample_dir)), expected_shard_rows)
