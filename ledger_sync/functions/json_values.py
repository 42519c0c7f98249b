"""Parse JSON pages and extract their documents and field values.

Pages are parsed into variants, which preserve each value's JSON type and support mixed-type arrays.
A variant stores a number with an exponent or more than 38 digits (a *wide* number) as a double, which may lose
precision. :func:`field_text` returns ``WIDE_NUMBER_MARKER`` for such a value, signaling that the page must be
reparsed with :func:`parse_page_lossless`. Other pages avoid that cost. A string that already starts with the marker
is escaped with a second marker before parsing and unescaped on read.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Maximum length of a staged field, in code points.
FIELD_WIDTH = 500

# Maximum nesting depth supported by Spark's JSON parser.
MAX_DEPTH = 1000

# A Unicode noncharacter, reserved for a program's internal use.
WIDE_NUMBER_MARKER = "\ufdd0"

_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# Two cheap prechecks. False positives inside strings cost time but do not affect results.
_BARE_FRACTION = r"\d[.eE][\d.eE+-]*+\s*[,\]}]"
_MAYBE_WIDE_NUMBER = r"\d(?:[eE][+-]?\d++(?![a-z\"])|[\d.]{38})"
# From the end of the previous match, consume strings, punctuation and narrow numbers, then capture one wide number.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NARROW_NUMBER = r"-?+[\d.]{1,38}+(?![\d.eE])"
_NEXT_WIDE_NUMBER = (
    rf'\G((?:{_STRING}|[^"\d-]++|{_NARROW_NUMBER})*+)((?>{_NUMBER}))(?!\s*:)'
)
# Matches the opening quote of a string value (not a key) that starts with the marker, literal or Unicode-escaped.
_QUOTE_BEFORE_MARKER = rf'(?<!\\)(?="(?:{WIDE_NUMBER_MARKER}|\\u(?i:{ord(WIDE_NUMBER_MARKER):x})))(?!{_STRING}\s*:)"'

# Per-value rules are SQL lambdas, so a wide table applies them in a loop instead of repeating them for each field.
_SCALAR_TEXT_SQL = f"""value -> CASE
    WHEN is_variant_null(value) THEN NULL
    WHEN left(schema_of_variant(value), 3) IN ('STR', 'BIG', 'DEC', 'BOO') THEN try_cast(value AS string)
    WHEN schema_of_variant(value) = 'DOUBLE' THEN '{WIDE_NUMBER_MARKER}' END"""

# Zero-pad a marked number on both sides so that the decimal point can be inserted by position.
_PADDED_NUMBER_SQL = f"""named_struct(
    'sign', if(text LIKE '_-%', '-', ''),
    'digits', repeat('0', {FIELD_WIDTH}) || regexp_replace(text, '[eE].*|[^0-9]', '') || repeat('0', {FIELD_WIDTH}),
    'point', {FIELD_WIDTH} + length(regexp_substr(text, '[0-9]+'))
        + try_cast(nvl(regexp_substr(text, '(?<=[eE]).+'), '0') AS smallint))"""
_PLAIN_DECIMAL_SQL = """n -> CASE
    WHEN n.digits NOT RLIKE '[1-9]' THEN '0'
    WHEN n.point > 0 AND n.point <= length(n.digits)
    THEN n.sign || regexp_replace(overlay(n.digits, '.', n.point + 1, 0), '^0+(?=[0-9])|[.]?0*+$', '') END"""
_LENGTH_CHECKED_TEXT_SQL = f"if(text != '' AND (octet_length(text) <= {FIELD_WIDTH} OR length(text) <= {FIELD_WIDTH}), text, NULL)"
_STAGED_TEXT_SQL = f"""text -> CASE
    WHEN text IS NULL OR NOT startswith(text, '{WIDE_NUMBER_MARKER}') OR text = '{WIDE_NUMBER_MARKER}' THEN {_LENGTH_CHECKED_TEXT_SQL}
    WHEN startswith(text, '{WIDE_NUMBER_MARKER * 2}') THEN transform(array(substr(text, 2)), text -> {_LENGTH_CHECKED_TEXT_SQL})[0]
    ELSE transform(transform(array({_PADDED_NUMBER_SQL}), {_PLAIN_DECIMAL_SQL}), text -> {_LENGTH_CHECKED_TEXT_SQL})[0] END"""


def transform_array(values: Column, sql_lambda: str) -> Column:
    """Apply a SQL lambda to every element of an array."""
    return F.call_function("transform", values, F.expr(sql_lambda))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark does no subexpression elimination inside lambdas."""
    return F.get(F.transform(F.array(value), lambda x: func(x)), 0)


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. By default Spark rejects the whole page."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_page(body: Column) -> Column:
    """Parse a response body as a variant, returning null if it is missing or malformed.

    The parser also fails on numbers of over a thousand digits, so rejected bodies fall back to lossless parsing.
    """
    return F.coalesce(
        F.when(~_may_contain_marker(body), F.try_parse_json(body)),
        parse_page_lossless(body),
    )


def parse_page_lossless(body: Column) -> Column:
    """Parse a response body as a variant, preserving wide numbers as marker-prefixed strings."""
    return F.try_parse_json(mark_wide_numbers(body))


def documents(page: Column) -> Column:
    """Return the elements of a parsed page, or null if parsing failed. A non-array value is a single document."""
    return F.coalesce(
        page.try_cast("array<variant>"), F.when(F.isnotnull(page), F.array(page))
    )


def extract_document_fields(page: Column, keys: Sequence[str]) -> Column:
    """Extract the given keys into one struct for each of a parsed page's :func:`documents`."""
    schema = f"struct<{', '.join(f'`{key}`: variant' for key in keys)}>"
    return F.coalesce(
        page.try_cast(f"array<{schema}>"),
        F.when(F.isnotnull(page), F.array(page.try_cast(schema))),
    )


def extract_document_json(body: Column) -> Column:
    """Return the JSON text of each document in a response body, preserving numeric precision.

    ``from_json`` is several times faster than serializing variants, but it converts decimals to doubles and
    unquotes strings. It is only used for arrays of objects with no unquoted decimals, which covers nearly every page.
    """
    raw_json = F.from_json(
        body,
        "array<string>",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    needs_lossless_parse = (
        body.contains('"{') | body.contains(r'"\u007') | body.rlike(_BARE_FRACTION)
    )
    variants = evaluate_once(parse_page_lossless(body), documents)
    lossless_json = F.transform(
        variants, lambda document: unmark_wide_numbers(F.to_json(document))
    )
    objects = transform_array(
        F.array(raw_json),
        "texts -> if(forall(texts, text -> startswith(text, '{')), texts, NULL)",
    )
    return F.coalesce(F.when(~needs_lossless_parse, F.get(objects, 0)), lossless_json)


def array_length(value: Column) -> Column:
    """Return the length of a JSON array, or null for other values. The cast skips objects to avoid copying them."""
    return F.array_size(value.try_cast("array<array<variant>>"))


def json_type(value: Column) -> Column:
    """Return a value's JSON type: ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``."""
    type_names = F.expr(
        "map('OBJ', 'object', 'ARR', 'array', 'STR', 'string', 'BOO', 'boolean', 'VOI', 'null')"
    )
    type_prefix = F.substring(F.schema_of_variant(value), 1, 3)
    type_name = F.coalesce(
        F.try_element_at(type_names, type_prefix), F.when(F.isnotnull(value), "number")
    )
    return F.when(
        (type_prefix == "STR")
        & value.try_cast("string").rlike(rf"^{WIDE_NUMBER_MARKER}[-\d]"),
        "number",
    ).otherwise(type_name)


def exceeds_max_depth(body: Column) -> Column:
    """Check whether a body's brackets are balanced but nested too deeply to parse, even if the JSON is valid."""
    open_count = F.octet_length(body) - F.octet_length(
        F.replace(F.replace(body, F.lit("[")), F.lit("{"))
    )
    brackets = F.split(F.regexp_replace(body, rf'{_STRING}|[^"\[\]{{}}]++', ""), "")

    def update_depth(acc: Column, bracket: Column) -> Column:
        depth = acc[0] + F.when(bracket.isin("[", "{"), 1).otherwise(-1)
        return F.array(depth, F.greatest(depth, acc[1]))

    is_too_deep = F.aggregate(
        brackets,
        F.expr("array(0, 0)"),
        update_depth,
        lambda acc: (acc[0] == 0) & (acc[1] > MAX_DEPTH),
    )
    return F.when(open_count > MAX_DEPTH, is_too_deep).otherwise(False)


def to_string_variant(text: Column) -> Column:
    """Convert text to a string variant, escaping any leading marker so that the value round-trips."""
    return F.regexp_replace(
        text, f"^{WIDE_NUMBER_MARKER}", WIDE_NUMBER_MARKER * 2
    ).cast("variant")


def get_member(value: Column, key: str) -> Column:
    """Return the value of a top-level key (case-sensitive), or null if it is missing."""
    return F.try_variant_get(value, f"$.{key}", "variant")


def field_text(value: Column) -> Column:
    """Convert a JSON scalar to a staged string. Arrays, objects and null, empty or oversized values return null."""
    return F.get(texts_of(F.array(value)), 0)


def texts_of(values: Column) -> Column:
    """Return the :func:`field_text` of every element in an array of JSON values."""
    return transform_array(transform_array(values, _SCALAR_TEXT_SQL), _STAGED_TEXT_SQL)


def unwrap_singleton_array_sql(value: str) -> str:
    """Build SQL that unwraps a single-element array and leaves any other value unchanged."""
    return f"if(size(try_cast({value} AS array<variant>)) = 1, try_variant_get({value}, '$[0]'), {value})"


def single_tag(tags: Column) -> Column:
    """Return a document's tag if it has exactly one, otherwise null."""
    return F.get(
        texts_of(
            transform_array(
                F.array(tags), f"tags -> {unwrap_singleton_array_sql('tags')}"
            )
        ),
        0,
    )


def joined_tags(tags: Column) -> Column:
    """Return a document's tags in order as a comma-separated string, or null if it has none."""
    return F.nullif(F.array_join(texts_of(documents(tags)), ","), F.lit(""))


def mark_wide_numbers(body: Column) -> Column:
    """Rewrite every wide number in JSON text as a string prefixed with ``WIDE_NUMBER_MARKER``."""
    marked = F.regexp_replace(
        _escape_markers(body), _NEXT_WIDE_NUMBER, f'$1"{WIDE_NUMBER_MARKER}$2"'
    )
    return F.when(body.rlike(_MAYBE_WIDE_NUMBER), marked).otherwise(
        _escape_markers(body)
    )


def unmark_wide_numbers(text: Column) -> Column:
    """Restore wide numbers and unescape markers, reversing :func:`mark_wide_numbers`."""
    numbers_restored = F.regexp_replace(
        text, f'{_QUOTE_BEFORE_MARKER}{WIDE_NUMBER_MARKER}({_NUMBER})"', "$1"
    )
    unmarked = F.regexp_replace(
        numbers_restored, _QUOTE_BEFORE_MARKER + WIDE_NUMBER_MARKER, '"'
    )
    return F.when(text.contains(WIDE_NUMBER_MARKER), unmarked).otherwise(text)


def _may_contain_marker(body: Column) -> Column:
    return (
        body.contains(WIDE_NUMBER_MARKER)
        | body.contains(r"\uf")
        | body.contains(r"\uF")
    )


def _escape_markers(body: Column) -> Column:
    return F.when(
        _may_contain_marker(body),
        F.regexp_replace(body, _QUOTE_BEFORE_MARKER, f'"{WIDE_NUMBER_MARKER}'),
    ).otherwise(body)
