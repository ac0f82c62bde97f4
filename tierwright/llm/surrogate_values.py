"""Column expressions that generate realistic surrogate values deterministically from a secret key."""

import hashlib
import hmac
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    format_string,
    get,
    greatest,
    left,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    repeat,
    sha2,
    split,
    str_to_map,
    substr,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
)

from tierwright.llm.corpus import let
from tierwright.llm.given_names import GIVEN_NAMES
from tierwright.llm.personal_data import (
    NUMERIC_KINDS,
    split_characters,
    iban_remainder,
    luhn_remainder,
)

# From this attempt on, the original format is considered exhausted and progressively longer values are tried.
_SAME_FORMAT_ATTEMPTS = 21

# Each character is replaced by one from the same class. Vowels map to vowels, so words stay pronounceable.
_PHONETIC_CLASSES = [
    digits,
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâãäåèéêëìíîïòóôõöøùúûü",
    "çćčłńñřśšźżž",
    "аеёиіоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "йъь",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
    "ς",
]
# Fallback alphabets, by script, for letters outside the classes above. Other scripts fall back to Latin.
_SCRIPT_LETTERS = {
    "Cyrillic": "абвгдезиклмнопрстуф",
    "Greek": "αβγδεζηικλμνοπρτυφ",
    "Armenian": "աբգդեզիլխկհմնոպսվտր",
    "Georgian": "აბგდევზთიკლმნოპრსტუ",
}
_HEXADECIMAL = [digits, "abcdef", "ABCDEF"]
_ALPHANUMERIC = [digits, ascii_lowercase, ascii_uppercase]
# Patterns for the prefix and suffix that a surrogate keeps from the original value.
_PRESERVED_AFFIXES = {
    "card": (r"\d", r"\d"),
    "iban": (r"[A-Z]{2}\d\d", ""),
    "email": ("", r"\.[^.]+"),
    "street": ("", r" \w+"),
    "surname": (
        "",
        "(?<=..)(?:[ое]ва?|ина?|ская|ский|[οηα]ς|ου|ová|sk[ai]|dóttir|son)|",
    ),
}


def generate_surrogate(
    kind: Column, value: Column, attempt: Column, key: bytes
) -> Column:
    """Generate an entity's candidate surrogate for the given attempt, in the same canonical form as `value`."""
    message = concat_ws("\x00", kind, attempt, value)
    n_extra = greatest(attempt - _SAME_FORMAT_ATTEMPTS + 1, lit(0))

    def generate_from_seed(seed: Column) -> Column:
        return (
            when(kind == "given_name", _given_name_map(key)[value])
            .when(kind == "ipv4", _generate_ip_address(value, seed, n_extra > 0))
            .when(kind == "ssn", _generate_ssn(seed))
            .otherwise(
                let(
                    _randomize_characters(kind, value, seed, n_extra),
                    lambda candidate: _with_check_digits(kind, candidate),
                )
            )
        )

    return let(hmac_sha256(key, message), generate_from_seed)


def apply_original_format(original: Column, kind: Column, surrogate: Column) -> Column:
    """Apply the separators or letter case of the original mention to a canonical surrogate."""

    def apply_layout(character: Column, index: Column) -> Column:
        surrogate_position = regexp_count(left(original, index + 1), lit("[0-9A-Z]"))
        return when(
            character.rlike("[0-9A-Z]"), surrogate.substr(surrogate_position, lit(1))
        ).otherwise(character)

    def apply_case(character: Column, index: Column) -> Column:
        return when(
            original.substr(index + 1, lit(1)).rlike(r"\p{Lu}"), upper(character)
        ).otherwise(character)

    remainder = substr(surrogate, regexp_count(original, lit("[0-9A-Z]")) + 1)
    return (
        when(kind == "secret", surrogate)
        .when(
            kind.isin(*NUMERIC_KINDS),
            concat(
                array_join(transform(split_characters(original), apply_layout), ""),
                remainder,
            ),
        )
        .otherwise(array_join(transform(split_characters(surrogate), apply_case), ""))
    )


def hmac_sha256(key: bytes, message: Column) -> Column:
    padded_key = (key if len(key) <= 64 else hashlib.sha256(key).digest()).ljust(
        64, b"\x00"
    )
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return sha2(
        concat(outer_key, unhex(sha2(concat(inner_key, message.cast("binary")), 256))),
        256,
    )


def _given_name_map(key: bytes) -> Column:
    """Map each name to the next of the same script and gender in HMAC order: one-to-one and never to itself."""
    pairs = []
    for names in GIVEN_NAMES.values():
        ordered = sorted(
            map(str.lower, names),
            key=lambda name: hmac.digest(key, name.encode(), "sha256"),
        )
        pairs += [
            f"{name}:{next_name}"
            for name, next_name in zip(ordered, ordered[1:] + ordered[:1])
        ]
    return str_to_map(lit(",".join(pairs)))


def _seeded_random_int(
    seed: Column, index: Column | int, upper_bound: Column | int
) -> Column:
    return pmod(xxhash64(lit(index), seed), lit(upper_bound)).cast("int")


def _randomize_characters(
    kind: Column, value: Column, seed: Column, n_extra: Column
) -> Column:
    patterns = {
        name: rf"(?s)\A({prefix})(.+?)({suffix})\z"
        for name, (prefix, suffix) in _PRESERVED_AFFIXES.items()
    }
    pattern = coalesce(
        *(when(kind == name, regex) for name, regex in patterns.items()),
        lit(r"(?s)()(.+)()"),
    )
    prefix, body, suffix = (
        regexp_extract_all(value, pattern, group)[0] for group in (1, 2, 3)
    )
    alphabets = (
        when(kind.isin("surname", "email", "street"), lit(_PHONETIC_CLASSES))
        .when(value.rlike(r"\A[0-9A-Fa-f:-]+\z"), lit(_HEXADECIMAL))
        .otherwise(lit(_ALPHANUMERIC))
    )

    def randomize_body(char_classes: Column) -> Column:
        def replace_character(character: Column, index: Column) -> Column:
            char_class = get(
                F.filter(char_classes, lambda alphabet: alphabet.contains(character)), 0
            )
            alphabet = coalesce(char_class, _letters_of_script(character), character)
            return let(
                alphabet,
                lambda chars: chars.substr(
                    _seeded_random_int(seed, index, length(chars)) + 1, lit(1)
                ),
            )

        padding = repeat(regexp_extract(body, r"[\p{L}\p{N}]", 0), n_extra)
        return array_join(
            transform(split_characters(concat(padding, body)), replace_character), ""
        )

    return concat(prefix, let(alphabets, randomize_body), suffix)


def _letters_of_script(character: Column) -> Column:
    """Return the fallback alphabet for the character's script, or null if it is not a letter or digit."""
    cases = (
        when(character.rlike(rf"\p{{Is{script}}}"), letters)
        for script, letters in _SCRIPT_LETTERS.items()
    )
    return when(
        character.rlike(r"[\p{L}\p{N}]"), coalesce(*cases, lit(ascii_lowercase))
    )


def _with_check_digits(kind: Column, value: Column) -> Column:
    """Set the check digits. Plain account numbers deliberately fail the Luhn check so they cannot be real cards."""
    payload = left(value, length(value) - 1)
    country = value.substr(1, 2)
    account = substr(value, lit(5))
    card_check = pmod(-luhn_remainder(concat(payload, lit("0"))), lit(10))
    iban_check = 98 - iban_remainder(concat(country, lit("00"), account))
    return (
        when(kind == "card", format_string("%s%d", payload, card_check))
        .when(
            kind == "account_number",
            format_string("%s%d", payload, (card_check + 5) % 10),
        )
        .when(kind == "iban", format_string("%s%02d%s", country, iban_check, account))
        .otherwise(value)
    )


def _generate_ip_address(
    value: Column, seed: Column, allow_any_width: Column
) -> Column:
    def generate_octet(original: Column, index: Column) -> Column:
        return (
            when(allow_any_width, _seeded_random_int(seed, index, 256))
            .when(length(original) == 1, _seeded_random_int(seed, index, 10))
            .when(length(original) == 2, 10 + _seeded_random_int(seed, index, 90))
            .otherwise(100 + _seeded_random_int(seed, index, 156))
        ).cast("string")

    return array_join(transform(split(value, r"\."), generate_octet), ".")


def _generate_ssn(seed: Column) -> Column:
    return format_string(
        "%03d%02d%04d",
        *(
            1 + _seeded_random_int(seed, i, limit)
            for i, limit in enumerate((665, 99, 9999))
        ),
    )
