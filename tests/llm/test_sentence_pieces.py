import random
import struct

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_words,
    load_sample_texts,
    generate_edge_case_texts,
)
from tests.support import assert_same_rows
from tierwright.llm import queries
from tierwright.llm.piece_model import parse_model
from tierwright.llm.sentence_pieces import decode, encode
from tierwright.llm.vocabulary import resolve_tokenizer_path


@pytest.fixture(scope="module")
def model():
    return resolve_tokenizer_path(queries.PIECE_MODEL)


def encode_with_sentencepiece(model_path, rows: list[tuple]) -> list[tuple]:
    processor = SentencePieceProcessor(model_file=str(model_path))
    encoded = processor.encode([text or "" for _, text in rows])
    return [
        (doc_id, ids, len(ids), processor.decode(ids) == (text or ""))
        for (doc_id, text), ids in zip(rows, encoded)
    ]


def build_unigram_model(scores: dict[str, float], byte_fallback: bool = True) -> bytes:
    """Build a serialized unigram model protobuf from synthetic pieces and scores."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    pieces = [("<unk>", 0, 2), *((f"<0x{byte:02X}>", 0, 6) for byte in range(256))]
    pieces += [(text, score, 1) for text, score in scores.items()]
    entries = [
        encode_field(1, text.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for text, score, piece_type in pieces
    ]
    specs = encode_field(
        2, b"\x18\x01\x98\x02" + bytes([byte_fallback])
    ) + encode_field(3, encode_field(1, b"identity"))
    return b"".join(encode_field(1, entry) for entry in entries) + specs


def test_encode_matches_sentencepiece_on_edge_cases_and_long_texts(spark, model):
    texts = [
        *generate_edge_case_texts(4000),
        " ".join(generate_words(1, 300_000)),
        *(" " * count + "x" for count in range(70)),
    ]
    rows = [*enumerate(texts, start=10), *make_edge_case_rows("Hello, 世界")]
    assert_same_rows(
        encode(documents(spark, rows), model), encode_with_sentencepiece(model, rows)
    )


@pytest.mark.parametrize("collapses_blanks", [True, False])
def test_character_map_normalisation_matches_sentencepiece(
    spark, model, tmp_path, collapses_blanks
):
    options = {
        "add_dummy_prefix": True,
        "escape_whitespaces": True,
        "remove_extra_whitespaces": collapses_blanks,
    }
    # Settings that are appended to a model file override the earlier ones.
    normalizer_proto = SentencePieceNormalizer(
        rule_name="nmt_nfkc_cf", **options
    ).serialized_model_proto()
    (tmp_path / "folding.model").write_bytes(model.read_bytes() + normalizer_proto)
    unicode_texts = ["ﬁ ½ ｶﾞ ㍿ A\u0301\u0323 \u1112\u1161\u11ab", "e", "\u0301"]
    rows = list(
        enumerate([*generate_edge_case_texts(1500), *unicode_texts, "\x01", None])
    )
    actual_df = encode(documents(spark, rows), tmp_path / "folding.model")
    assert_same_rows(
        actual_df, encode_with_sentencepiece(tmp_path / "folding.model", rows)
    )


def test_unigram_model_selects_highest_scoring_segmentation(spark, tmp_path):
    rng = random.Random(5)
    model_path = tmp_path / "unigram.model"
    pieces = {"▁", "a", "b", "c"} | {
        rng.choice(["", "▁"]) + "".join(rng.choices("abc", k=3)) for _ in range(12)
    }
    model_path.write_bytes(
        build_unigram_model({piece: -rng.uniform(1, 9) for piece in sorted(pieces)})
    )
    rows = [(doc_id, "".join(rng.choices("aabbcc  é", k=12))) for doc_id in range(300)]
    processor = SentencePieceProcessor(model_file=str(model_path))
    encoded_rows = (
        encode(documents(spark, rows), model_path).orderBy("doc_id").collect()
    )
    for actual, expected in zip(
        encoded_rows, encode_with_sentencepiece(model_path, rows), strict=True
    ):
        assert sum(map(processor.get_score, actual.ids)) == pytest.approx(
            sum(map(processor.get_score, expected[1]))
        )
        assert (processor.decode(actual.ids), actual.round_trips) == (
            processor.decode(expected[1]),
            expected[3],
        )


def test_decode_matches_sentencepiece_on_arbitrary_ids(spark, model):
    rng = random.Random(2)
    processor = SentencePieceProcessor(model_file=str(model))
    id_lists = [
        [rng.randrange(rng.choice([3, 300, 32_000])) for _ in range(rng.randrange(8))]
        for _ in range(2000)
    ]
    edge_cases = {-1: (None, None), -2: ([None, 99_999], " ⁇  ⁇ ")}
    rows = [
        *enumerate(id_lists),
        *((doc_id, ids) for doc_id, (ids, _) in edge_cases.items()),
    ]
    expected = [
        *enumerate(map(processor.decode, id_lists)),
        *((doc_id, text) for doc_id, (_, text) in edge_cases.items()),
    ]
    assert_same_rows(
        decode(spark.createDataFrame(rows, "doc_id long, ids array<int>"), model),
        expected,
    )


def test_sample_texts_round_trip_through_encode_and_decode(spark, sample_root, model):
    encoded_df = queries.sentence_piece_ids(spark, str(sample_root / "sf0.001"))
    assert_same_rows(
        decode(encoded_df, model), load_sample_texts(sample_root / "sf0.001").items()
    )


def test_handles_empty_input_and_rejects_unsupported_model(spark, model):
    assert decode(encode(documents(spark, []), model), model).collect() == []
    with pytest.raises(ValueError, match="byte fallback"):
        parse_model(build_unigram_model({"a": -1}, byte_fallback=False))
