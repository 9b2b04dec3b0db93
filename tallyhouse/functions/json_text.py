"""Strict JSON parsing: text that is not exactly one valid JSON value yields no fields.

No Spark parser enforces this on its own. All ignore content after the first value, so the text is
wrapped in an array, followed by a sentinel the input cannot predict. The variant parser is used
because, unlike ``from_json``, it does not recover from errors. It does reject some valid input:
very large documents and objects with duplicate keys. Only those use a slower fallback, which has
no size limit. No Spark parser supports a nesting depth of 1,000, so such input raises an error
rather than being reported as invalid.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat,
    decode,
    equal_null,
    from_json,
    get_json_object,
    greatest,
    json_array_length,
    lit,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    split,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

from tallyhouse.functions.columns import ColumnOrName

# JSON tokens. Possessive quantifiers prevent backtracking, giving linear time and no stack growth.
_STRING = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_JSON_TOKENS_PATTERN = (
    rf"\A(?:[ \t\r\n\[\]{{}}:,]++|{_STRING}|{_NUMBER}|true|false|null)*+\z"
)

_MAX_NESTING_DEPTH = 999
_PARSER_OPTIONS = {"maxStringLen": str(2**31 - 1)}
_SURROGATE_PAIR = r"\\uD[89AB]\p{XDigit}{2}\\uD[C-F]\p{XDigit}{2}"


def is_json(text: ColumnOrName) -> Column:
    """Check whether the entire text is valid JSON. Null and empty strings are invalid."""
    return _is_fully_parsed(text, _as_variant(text)) | _is_valid_at_any_size(text)


def parse_json(text: ColumnOrName, schema: DataType | str) -> Column:
    """Parse JSON that is known to be valid using ``schema``, with no limit on string length."""
    return from_json(text, schema, _PARSER_OPTIONS)


def read_json(text: ColumnOrName, schema: DataType) -> Column:
    """Parse the text using ``schema``, returning null if it is not valid JSON.

    String fields accept any value, with objects and arrays returned as JSON text. Other fields
    are null on a type mismatch.
    """

    def extract_value(variant: Column) -> Column:
        first_element = try_variant_get(variant, "$[0]", schema.simpleString())
        value = when(_is_fully_parsed(text, variant), first_element)
        return value.when(_is_valid_at_any_size(text), parse_json(text, schema))

    # Wrap the variant in a single-element array so it is parsed once but can be referenced twice.
    return transform(array(_as_variant(text)), extract_value)[0]


def member_as_json(text: ColumnOrName, field_name: str, value: ColumnOrName) -> Column:
    """Serialize a field of ``text`` as compact JSON, given its ``value`` parsed as a variant.

    Variants sort object keys, so objects are extracted from the text to preserve their key order.
    """
    compact_json = to_json(value)
    source_json = _unescape_surrogates(get_json_object(text, f"$.{field_name}"))
    return when(compact_json.rlike(r"\A[\[{]"), source_json).when(
        compact_json != "null", compact_json
    )


def _end_sentinel(text: ColumnOrName) -> Column:
    return xxhash64(text).cast("string")


def _as_variant(text: ColumnOrName) -> Column:
    return try_parse_json(
        concat(lit("["), text, lit(","), _end_sentinel(text), lit("]"))
    )


def _is_fully_parsed(text: ColumnOrName, variant: Column) -> Column:
    return equal_null(try_variant_get(variant, "$[1]", "string"), _end_sentinel(text))


def _is_valid_at_any_size(text: ColumnOrName) -> Column:
    """Validate the structure with a lenient parser that stores no values, and the tokens by regex.

    Two suffixes are checked because text that closes the wrapping array early would produce the
    same array length for both.
    """

    def has_array_length(suffix: str, expected_length: int) -> Column:
        wrapped = concat(lit("["), text, lit(suffix))
        return equal_null(json_array_length(wrapped), lit(expected_length))

    depth_error = raise_error(
        f"JSON that is nested more than {_MAX_NESTING_DEPTH} deep cannot be read"
    )
    is_single_value = has_array_length(",0]", 2) & has_array_length("]", 1)
    is_well_formed = (
        when(is_single_value, True)
        .when(_is_too_deep(text), depth_error)
        .otherwise(False)
    )
    return when(rlike(text, lit(_JSON_TOKENS_PATTERN)), is_well_formed).otherwise(False)


def _is_too_deep(text: ColumnOrName) -> Column:
    """Check whether a string of JSON tokens exceeds the nesting limit and is not just truncated."""

    def make_state(depth: Column, max_depth: Column) -> Column:
        return struct(depth.alias("now"), greatest(depth, max_depth).alias("most"))

    def update_depth(acc: Column, bracket: Column) -> Column:
        return make_state(
            acc.now + when(bracket.isin("[", "{"), 1).otherwise(-1), acc.most
        )

    return aggregate(
        split(regexp_replace(text, rf'{_STRING}|[^"\[\]{{}}]++', ""), ""),
        make_state(lit(0), lit(0)),
        update_depth,
        lambda acc: (acc.now == 0) & (acc.most > _MAX_NESTING_DEPTH),
    )


def _unescape_surrogates(json: Column) -> Column:
    """Decode the escaped surrogate pairs Spark emits for emoji and other non-BMP characters."""
    tokens = regexp_extract_all(json, lit(rf"{_SURROGATE_PAIR}|\\.|[^\\]+"), 0)

    def unescape(token: Column) -> Column:
        character = decode(unhex(replace(token, lit("\\u"))), "UTF-16BE")
        return when(token.rlike(_SURROGATE_PAIR), character).otherwise(token)

    return array_join(transform(tokens, unescape), "")
