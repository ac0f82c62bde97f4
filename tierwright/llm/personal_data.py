"""Column expressions for detecting personally identifiable information (PII) and credentials in text."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_except,
    array_join,
    coalesce,
    concat,
    conv,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
)

from tierwright.llm.corpus import let
from tierwright.llm.given_names import GIVEN_NAMES


class PiiPattern(NamedTuple):
    """A regex for one kind of PII. `lead` matches a prefix that signals the value but is not itself replaced."""

    kind: str
    value: str
    lead: str = ""


# Caseless scripts are assumed not to separate words with spaces, so their letters do not count as word characters.
_WORD_CHARS = r"\p{Ll}\p{Lu}\p{N}"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEX = "[0-9A-Fa-f]"
_SECRET_FIELD_NAME = (
    r"(?i:password|passwd|pwd|secret|token|(?:api|access|secret|private)[_-]?key)"
)
# An unquoted value after a colon must contain a digit, to avoid matching ordinary prose.
_ASSIGNMENT = r"""["']? ?(?:= ?["']?|: ?["']|: ?(?=\S{0,40}\d))"""
_TOKEN_PREFIX = (
    r"(?:gh[pousr]_|github_pat_|xox[abprs]-|[sr]k_live_|AIza|sk-(?=[\w-]{0,40}\d))"
)
_STREET_TYPES = "Street|Avenue|Road|Boulevard|Lane|Drive|Terrace"
_DOMAIN = rf"(?:[{_WORD_CHARS}-]{{1,63}}+\.){{1,8}}[\p{{Ll}}\p{{Lu}}]{{2,24}}"

# Listed in priority order: the first matching pattern is used.
PII_PATTERNS = [
    PiiPattern(
        "secret", r"[A-Za-z0-9+/=\s]{32,}+", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
    ),
    PiiPattern("secret", r"[0-9A-Z]{16}", "A[KS]IA"),
    PiiPattern("secret", r"[\w-]{20,}+", _TOKEN_PREFIX),
    PiiPattern("secret", r"[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+", "eyJ"),
    PiiPattern("secret", r"[\w.~+/-]{19,}\w", r"Bearer (?=\S{0,40}\d)"),
    PiiPattern(
        "secret", r"""[^\s"',;]{7,}[A-Za-z0-9]""", _SECRET_FIELD_NAME + _ASSIGNMENT
    ),
    PiiPattern("email", rf"[{_WORD_CHARS}][{_WORD_CHARS}._%+-]{{0,63}}+@{_DOMAIN}"),
    PiiPattern("iban", r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?"),
    PiiPattern(
        "card",
        r"(?<!\d\.)(?:\d{16}|[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5}))",
    ),
    PiiPattern("ssn", r"(?<!\d-)(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?!-\d)"),
    PiiPattern("ipv4", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    PiiPattern(
        "ipv6",
        rf"{_HEX}{{4}}(?:(?::{_HEX}{{1,4}}){{7}}|(?::{_HEX}{{1,4}}){{0,5}}:(?::{_HEX}{{1,4}}){{1,6}})",
    ),
    PiiPattern("mac", rf"{_HEX}{{2}}(?::{_HEX}{{2}}){{5}}"),
    PiiPattern(
        "street",
        rf"[1-9]\d{{0,4}}(?: \p{{Lu}}\p{{Ll}}{{1,30}}){{1,3}} (?:{_STREET_TYPES})",
    ),
    PiiPattern("phone", r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}", r"(?:\+1[ .-]?)?"),
    PiiPattern(
        "phone", r"(?:[ .()-]{0,2}\d){7,12}", r"\+(?:[17]|[2-689]\d(?:\d(?=[ .-]))?)"
    ),
]
# Kinds whose values are normalised by stripping separators, keeping only letters and digits.
NUMERIC_KINDS = ("iban", "card", "ssn", "phone")

_TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Mlle Monsieur Madame Sra Señor Señora Господин Госпожа".split()
_GIVEN_NAME = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_NAME = r"(?:Ma?c|O')?\p{Lu}\p{Ll}{1,40}+"
_SURNAME = rf"{_NAME}(?:-{_NAME})?"
_PERSON = (
    rf"(?=\p{{Lu}}\p{{Ll}}{{1,12}}+\.? \p{{Lu}})"
    rf"(?:(?:{'|'.join(_TITLES)})\.? {_SURNAME}(?: {_SURNAME})?|(?:(?:{_GIVEN_NAME}) ){{1,2}}(?:\p{{Lu}}\. )?{_SURNAME})"
)


def _build_combined_pattern(*extra_patterns: str) -> str:
    alternatives = [f"{pattern.lead}{pattern.value}" for pattern in PII_PATTERNS]
    return f"(?<![{_WORD_CHARS}])(?:{'|'.join([*alternatives, *extra_patterns])})(?![{_WORD_CHARS}])"


def may_contain_personal_data(text: Column) -> Column:
    return coalesce(text.rlike(_build_combined_pattern(_PERSON)), lit(False))


def extract_name_words(text: Column) -> Column:
    """Extract the words of person names, excluding titles. A name is a title or known given name followed by a surname."""
    full_names = regexp_extract_all(
        text, lit(f"(?<![{_WORD_CHARS}]){_PERSON}(?![{_WORD_CHARS}])"), 0
    )
    return array_except(
        regexp_extract_all(array_join(full_names, " "), lit(_NAME), 0), lit(_TITLES)
    )


def split_at_candidates(text: Column, names: Column) -> Column:
    """Split text into PII `candidates` and the surrounding `gaps`.

    If `names` is non-empty, every capitalised word is also a candidate.
    """

    def split_on_pattern(pattern: str) -> Column:
        candidates = regexp_extract_all(text, lit(pattern), 0)
        return struct(
            split(text, pattern).alias("gaps"), candidates.alias("candidates")
        )

    return when(
        size(names) > 0, split_on_pattern(_build_combined_pattern(_NAME))
    ).otherwise(split_on_pattern(_build_combined_pattern()))


def classify_candidate(candidate: Column, names: Column) -> Column:
    """Return a candidate's entity key (`kind` and normalised `value`), prefix (`lead`) and raw value (`written`).

    `kind` is null for a false positive, such as a number with an invalid check digit. Sixteen consecutive digits may
    still be a mistyped card number or another account, so they are classified as `account_number`.
    """

    def build_match(kind: str, prefix: Column) -> Column:
        return struct(lit(kind).alias("kind"), prefix.alias("lead"))

    pattern_matches = [
        when(
            candidate.rlike(anchored_regex),
            build_match(pattern.kind, regexp_extract(candidate, anchored_regex, 1)),
        )
        for pattern in PII_PATTERNS
        for anchored_regex in [rf"\A({pattern.lead}){pattern.value}\z"]
    ]
    name_match = (
        when(~array_contains(names, candidate), build_match("other", lit("")))
        .when(
            candidate.rlike(rf"\A(?:{_GIVEN_NAME})\z"),
            build_match("given_name", lit("")),
        )
        .otherwise(
            build_match(
                "surname", regexp_extract(candidate, r"\A(Ma?c|O')(?=\p{Lu})", 1)
            )
        )
    )

    def build_entity(match: Column) -> Column:
        raw_value = substr(candidate, length(match.lead) + 1)
        value = (
            when(
                match.kind.isin(*NUMERIC_KINDS),
                regexp_replace(raw_value, "[^0-9A-Z]", ""),
            )
            .when(match.kind == "secret", raw_value)
            .otherwise(lower(raw_value))
        )
        is_valid = (
            when(match.kind == "card", luhn_remainder(value) == 0)
            .when(match.kind == "iban", iban_remainder(value) == 1)
            .otherwise(match.kind != "other")
        )
        kind = when(is_valid, match.kind).when(
            raw_value.rlike(r"\A\d{16}\z"), "account_number"
        )
        fields = {
            "kind": kind,
            "value": value,
            "lead": match.lead,
            "written": raw_value,
        }
        return struct(*(column.alias(name) for name, column in fields.items()))

    return let(coalesce(*pattern_matches, name_match), build_entity)


def split_characters(text: Column) -> Column:
    return regexp_extract_all(text, lit("(?s)."), 0)


def luhn_remainder(digits: Column) -> Column:
    """Compute the Luhn checksum modulo 10, which is 0 for a valid card number."""

    def weight_digit(digit: Column, position: Column) -> Column:
        return (
            when(position % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    return (
        aggregate(
            transform(split_characters(reverse(digits)), weight_digit),
            lit(0),
            lambda acc, x: acc + x,
        )
        % 10
    )


def iban_remainder(iban: Column) -> Column:
    """Compute the mod-97 checksum, which is 1 for a valid IBAN."""

    def update_remainder(acc: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (acc * when(number < 10, 10).otherwise(100) + number) % 97

    rotated = concat(substr(iban, lit(5)), left(iban, lit(4)))
    return aggregate(split_characters(rotated), lit(0), update_remainder)
