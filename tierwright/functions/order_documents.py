"""Layout of the web shop's order document, and expressions to parse, validate, repair and cast it.

The JSON schema, validation and casts are all derived from a single layout definition, so an amount field
added to the layout is automatically validated, repaired and cast.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import or_
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    exists,
    expr,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, DecimalType, StringType

from tierwright import schemas
from tierwright.functions.columns import holds


@dataclass(frozen=True)
class NumericField:
    """A numeric field's data type and maximum number of digits before the decimal point."""

    type: DataType
    digits: int

    @property
    def is_whole(self) -> bool:
        return not isinstance(self.type, DecimalType)

    @property
    def pattern(self) -> str:
        fraction = "" if self.is_whole else r"(?:\.[0-9]+)?"
        return rf"\A-?[0-9]{{1,{self.digits}}}{fraction}\z"


AMOUNT = NumericField(schemas.AMOUNT, digits=9)
RATE = NumericField(schemas.FRACTION, digits=3)
QUANTITY = NumericField(schemas.INT, digits=6)
TEXT = schemas.STRING

# A dict describes a JSON object, a single-element list an array of that element, and anything else a scalar.
Layout = dict | list | NumericField | StringType

_TAX_LINES = [{"title": TEXT, "price": AMOUNT, "rate": RATE}]
_PRICE_SET = {"presentment_money": {"amount": AMOUNT}}

DETAIL_LAYOUT = {
    "id": TEXT,
    "name": TEXT,
    "currency": TEXT,
    "created_at": TEXT,
    "financial_status": TEXT,
    "gateway": TEXT,
    "subtotal_price": AMOUNT,
    "total_tax": AMOUNT,
    "customer": {"id": TEXT},
    "discount_codes": [{"code": TEXT}],
    "line_items": [
        {
            "id": TEXT,
            "sku": TEXT,
            "quantity": QUANTITY,
            "fulfillment_status": TEXT,
            "price_set": _PRICE_SET,
            "total_discount_set": {"shop_money": {"amount": AMOUNT}},
            "tax_lines": _TAX_LINES,
        }
    ],
    "shipping_lines": [
        {"title": TEXT, "price_set": _PRICE_SET, "tax_lines": _TAX_LINES}
    ],
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_LOSSLESS_JSON_PATTERN = (
    rf'(?:[^"0-9-]++|{_JSON_STRING}|(?:0|-?[1-9][0-9]*+)(?![.eE]))*+'
)
# Matches from the end of the previous match through the next numeric JSON value that is not a plain integer.
_NEXT_LOSSY_NUMBER_PATTERN = (
    rf"\G({_LOSSLESS_JSON_PATTERN})({_JSON_NUMBER})(?=\s*[,\]}}])"
)
# Marks both ends of the envelope. Random so that a payload cannot forge it.
_SENTINEL = uuid4().hex
_DECIMAL_COMMA = r"\A(-?[0-9]+),([0-9]{1,2})\z"


def _build_schema(
    layout: Layout, get_numeric_type: Callable[[NumericField], DataType]
) -> DataType:
    if isinstance(layout, dict):
        return schemas.build_struct(
            **{
                name: _build_schema(field, get_numeric_type)
                for name, field in layout.items()
            }
        )
    if isinstance(layout, list):
        return ArrayType(_build_schema(layout[0], get_numeric_type))
    return get_numeric_type(layout) if isinstance(layout, NumericField) else layout


# Parse numbers as strings first, because Spark's decimal parser would read "1,5" as 15.
TEXT_DETAIL_SCHEMA = _build_schema(DETAIL_LAYOUT, lambda number: TEXT)
TYPED_DETAIL_SCHEMA = _build_schema(DETAIL_LAYOUT, lambda number: number.type)


def parse(payload: Column) -> Column:
    """Parse a JSON payload into the struct expected by `is_well_formed` and `detail`.

    Spark converts numbers with a decimal point or exponent to doubles, so they are quoted to preserve the original
    text. Spark also stops reading after the first JSON value. Wrapping the payload in an array between two sentinel
    elements makes any leading or trailing content an error too.
    """
    quoted = regexp_replace(payload, _NEXT_LOSSY_NUMBER_PATTERN, '$1"$2"')
    sentinel = f'{{"seal":"{_SENTINEL}"}}'
    envelope = concat(
        lit(f'{{"documents":[{sentinel},'), quoted, lit(f",{sentinel}]}}")
    )
    documents_schema = ArrayType(
        schemas.build_struct(detail=TEXT_DETAIL_SCHEMA, seal=TEXT)
    )
    return from_json(
        envelope,
        schemas.build_struct(documents=documents_schema, corrupt=TEXT),
        _STRICT_JSON_OPTIONS,
    )


def is_well_formed(parsed: Column) -> Column:
    """Check that the payload is exactly one JSON object whose objects and arrays match the layout or are null."""
    opening, document, closing = (get(parsed["documents"], index) for index in range(3))
    has_sentinels = (opening["seal"] == _SENTINEL) & (closing["seal"] == _SENTINEL)
    return holds(has_sentinels & isnotnull(document) & isnull(parsed["corrupt"]))


def detail(parsed: Column) -> Column:
    return get(parsed["documents"], 1)["detail"]


def _iter_numeric_fields(
    layout: Layout, path: str, array_depth: int = 0
) -> Iterator[tuple[NumericField, str, int]]:
    """Yield each numeric field with its dotted path and array nesting depth."""
    if isinstance(layout, dict):
        for name, field in layout.items():
            yield from _iter_numeric_fields(field, f"{path}.{name}", array_depth)
    elif isinstance(layout, list):
        # Flatten nested arrays so that dot notation can reach the fields of their elements.
        element_path = f"flatten(array_compact({path}))" if array_depth else path
        yield from _iter_numeric_fields(layout[0], element_path, array_depth + 1)
    elif isinstance(layout, NumericField):
        yield layout, path, array_depth


def has_invalid_number(detail_column: str) -> Column:
    """Check whether any non-null amount, rate or quantity in a string-typed detail is malformed or out of range."""

    def has_invalid_value(number: NumericField) -> Column:
        array_exprs = [
            f"coalesce({path}, array())" if array_depth else f"array({path})"
            for field, path, array_depth in _iter_numeric_fields(
                DETAIL_LAYOUT, detail_column
            )
            if field == number
        ]
        return exists(
            concat(*map(expr, array_exprs)),
            lambda text: holds(~text.rlike(number.pattern)),
        )

    return reduce(or_, map(has_invalid_value, (AMOUNT, RATE, QUANTITY)))


def _map_numeric_fields(
    value: Column, layout: Layout, convert: Callable[[Column, NumericField], Column]
) -> Column:
    """Recursively apply `convert` to each numeric field, preserving nulls at every level."""
    if not any(_iter_numeric_fields(layout, "")):
        return value
    if isinstance(layout, dict):
        fields = (
            _map_numeric_fields(value[name], field, convert).alias(name)
            for name, field in layout.items()
        )
        return when(isnotnull(value), struct(*fields))
    if isinstance(layout, list):
        return transform(
            value, lambda element: _map_numeric_fields(element, layout[0], convert)
        )
    return convert(value, layout)


def read_number(value: Column, number: NumericField) -> Column:
    """Cast a validated field to its type, rounding half away from zero. Already cast values are unchanged."""
    return value.try_cast(number.type.simpleString())


def cast_numeric_fields(text_detail: Column) -> Column:
    return _map_numeric_fields(text_detail, DETAIL_LAYOUT, read_number)


def normalize_decimal_separators(text_detail: Column) -> Column:
    """Convert amounts like "12,50" to "12.50". Commas that could be thousands separators are left unchanged."""

    def replace_decimal_comma(text: Column, number: NumericField) -> Column:
        return (
            regexp_replace(text, _DECIMAL_COMMA, "$1.$2") if number == AMOUNT else text
        )

    return _map_numeric_fields(text_detail, DETAIL_LAYOUT, replace_decimal_comma)
