"""All names, numbers, addresses and credentials in this file are synthetic test data."""

import hmac
import re
import unicodedata

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    assert_no_python_udfs,
    documents,
    make_edge_case_rows,
    load_sample_texts,
)
from tests.support import as_if_huge, assert_same_rows
from tierwright.llm.given_names import GIVEN_NAMES
from tierwright.llm.queries import pseudonymised_documents
from tierwright.llm.surrogate_values import hmac_sha256
from tierwright.llm.surrogates import assign_surrogates, replace_personal_data

KEY = b"a key for the test"
# Each case is (prefix, PII value, entity kind, regex that the surrogate must match).
PII_CASES = [
    (
        "",
        "Jo.Doe7@Mail.example.org",
        "email",
        r"[A-Z][a-z]\.[A-Z][a-z]{2}\d@[A-Z][a-z]{3}\.[a-z]{7}\.org",
    ),
    ("", "иван@пример.рф", "email", r"[а-яёі]{4}@[а-яёі]{6}\.рф"),
    ("+1 ", "(202) 555-0143", "phone", r"\(\d{3}\) \d{3}-\d{4}"),
    ("+49", " 30 5550123", "phone", r" \d\d \d{7}"),
    ("", "4111 1111 1111 1111", "card", r"4\d{3}( \d{4}){3}"),
    ("", "9111111111111112", "account_number", r"\d{16}"),
    ("", "DE89 3704 0044 0532 0130 00", "iban", r"DE\d\d( \d{4}){4} \d\d"),
    ("", "123-45-6789", "ssn", r"\d{3}-\d\d-\d{4}"),
    ("", "192.0.2.17", "ipv4", r"(1\d\d|2[0-4]\d|25[0-5])\.\d\.\d\.\d\d"),
    ("", "2001:db8::8a2e:370", "ipv6", r"\d{4}:[a-f]{2}\d::\d[a-f]\d[a-f]:\d{3}"),
    ("", "00:1B:44:11:3A:B7", "mac", r"[0-9A-F]{2}(:[0-9A-F]{2}){5}"),
    ("", "12 Made Up Street", "street", r"\d\d [A-Z][a-z]{3} [AEIOU][a-z] Street"),
    ("AKIA", "EXAMPLE0EXAMPLE0", "secret", r"[A-Z]{7}\d[A-Z]{7}\d"),
    ("password=", "00ff00ff00ff", "secret", r"[0-9a-f]{12}"),
    (
        'API_KEY: "',
        "Not-A-Real-Key",
        "secret",
        r"[A-Z][a-z]{2}-[A-Z]-[A-Z][a-z]{3}-[A-Z][a-z]{2}",
    ),
]
TEXT_WITHOUT_PII = "Order 4111 1111 1111 1112 of 2023-01-15 cost 1,234.50, v1.2.3.4.5 at 12:30:45; 999.1.1.1. Password: unknown"


def run_pii_replacement(spark, texts: list, key: bytes = KEY) -> list:
    return (
        replace_personal_data(documents(spark, texts), key).orderBy("doc_id").collect()
    )


def surrogates_in(row) -> list[str]:
    return [row.text[entity.start : entity.end] for entity in row.entities]


def test_surrogates_preserve_kind_and_format_and_are_detected_as_pii(spark):
    rows = run_pii_replacement(
        spark, [f"😀 see {prefix}{value}!! end" for prefix, value, _, _ in PII_CASES]
    )
    for row, (prefix, value, kind, pattern) in zip(rows, PII_CASES):
        (surrogate,) = surrogates_in(row)
        assert row.text == f"😀 see {prefix}{surrogate}!! end"
        assert (
            row.entities[0].kind == kind
            and re.fullmatch(pattern, surrogate)
            and surrogate != value
        )
    second_pass_rows = run_pii_replacement(spark, [row.text for row in rows])
    assert [row.entities for row in second_pass_rows] == [row.entities for row in rows]


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    texts = [
        "Mary Quill met John Quill. Later Quill left, and Mary stayed.",
        "Анна Петрова и Mr. Quill",
        "Quill pens",
    ]
    first, second, third = run_pii_replacement(spark, texts)
    mary, quill, john, *later_mentions = surrogates_in(first)
    anna, petrova, second_doc_quill = surrogates_in(second)
    assert (
        later_mentions == [quill, quill, mary]
        and quill == second_doc_quill != "Quill"
        and mary != "Mary"
    )
    assert (
        mary in GIVEN_NAMES["latin", "female"] and john in GIVEN_NAMES["latin", "male"]
    )
    assert anna in GIVEN_NAMES["cyrillic", "female"] and re.fullmatch(
        "[А-Я][а-яёі]{3}ова", petrova
    )
    assert " Later " in first.text and third.text == "Quill pens"


def test_rare_letters_are_replaced_within_their_script(spark):
    def get_scripts(text: str) -> list[str]:
        return [unicodedata.name(character).split()[0] for character in text]

    text = "Dr Васильєв, Dr Ђорђевић, Dr Ζαΐμης, Dr Պետրոսյան, Dr Weiß, ნინო@ფოსტა.ge"
    (row,) = run_pii_replacement(spark, [text])
    assert len(row.entities) == 6 and not [
        surrogate for surrogate in surrogates_in(row) if surrogate in text
    ]
    assert get_scripts(row.text) == get_scripts(text)


def test_surrogates_are_deterministic_per_entity_and_key(spark):
    texts = ["4111-1111-1111-1111 a@b.org", "A@B.ORG 4111111111111111"]
    with as_if_huge(spark):
        (card, email), (uppercase_email, unformatted_card) = map(
            surrogates_in, run_pii_replacement(spark, texts)
        )
    assert (card.replace("-", ""), email.upper()) == (unformatted_card, uppercase_email)
    assert surrogates_in(run_pii_replacement(spark, texts[:1])[0]) == [card, email]
    assert (
        surrogates_in(run_pii_replacement(spark, texts, b"another key")[0])[0] != card
    )


def test_surrogates_are_unique_and_disjoint_from_inputs_when_value_space_is_dense_or_exhausted(
    spark,
):
    addresses = [("ipv4", ".".join(f"{i:04d}")) for i in range(3000)]
    surnames = [("surname", first + second) for first in "aeiou" for second in "aeiou"]
    mappings = assign_surrogates(
        spark.createDataFrame(addresses + surnames, "kind string, value string"), KEY
    ).collect()
    assert sorted((row.kind, row.value) for row in mappings) == sorted(
        addresses + surnames
    )
    assert len(
        {row.surrogate for row in mappings} - {row.value for row in mappings}
    ) == len(mappings)


def test_handles_edge_case_rows_pii_free_texts_and_long_texts(spark):
    long_text = "x" * 300_000 + " word" * 100_000 + " a@b.org" * 3000
    actual = run_pii_replacement(
        spark, [*make_edge_case_rows("a@b.org"), (5, TEXT_WITHOUT_PII), (6, long_text)]
    )
    surrogate_email = actual[-1].text[-7:]
    expected = [
        *make_edge_case_rows(surrogate_email),
        (5, TEXT_WITHOUT_PII),
        (6, long_text.replace("a@b.org", surrogate_email)),
    ]
    assert surrogate_email != "a@b.org"
    expected_with_counts = [
        (doc_id, text, (text or "").count("@")) for doc_id, text in expected
    ]
    assert_same_rows(
        [(row.doc_id, row.text, len(row.entities)) for row in actual],
        expected_with_counts,
    )
    assert run_pii_replacement(spark, []) == []


@pytest.mark.parametrize("key", [KEY, KEY * 9])
def test_hmac_sha256_matches_standard_library(spark, key):
    (digest,) = spark.range(1).select(hmac_sha256(key, lit("é"))).first()
    assert digest == hmac.digest(key, "é".encode(), "sha256").hex()


def test_job_modifies_only_documents_with_pii(spark, sample_root):
    pii_pattern = re.compile(
        r"\S+@\S+\w|\(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\d+(?:\.\d+){3}|AKIA\w{16}|(?<=[=\"])[0-9a-fA-F]{16,}"
    )
    texts = load_sample_texts(sample_root / "sf0.01")
    result_df = pseudonymised_documents(spark, str(sample_root / "sf0.01"))
    assert_no_python_udfs(result_df)
    rows = result_df.collect()
    assert len(rows) == len(texts) and sum(row.n_entities for row in rows) > 20
    for row in rows:
        pii_values = pii_pattern.findall(texts[row.doc_id])
        assert row.n_entities == len(pii_values) and not [
            value for value in pii_values if value in row.text
        ]
        assert pii_values or row.text == texts[row.doc_id]
