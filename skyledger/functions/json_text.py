"""Strict JSON parsing that preserves the original text of values.

Spark's JSON functions stop at the end of the first value, so they accept trailing garbage, and they
normalize numbers (``1.50`` becomes ``1.5``). Raw records are an audit trail of what a service sent,
so neither is acceptable here.
"""

from __future__ import annotations

from skyledger.functions.sql import literal

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
_NEXT_NUMBER_PATTERN = rf'\G((?:[^"\d-]++|{_STRING})*+)({_NUMBER})(?!\s*+:)'
_NEXT_BRACKET_PATTERN = rf'\G(?:[^"\[\]{{}}]++|{_STRING})*+[\[\]{{}}]'


def json_object(text: str) -> str:
    """Parse ``text`` as a variant; null unless the entire string is one valid JSON object."""
    # Append the text's hash as a sentinel. It parses as the second element only if nothing trails the object.
    with_sentinel = f"try_parse_json(concat('[', {text}, ',', xxhash64({text}), ']'))"
    sentinel_matches = f"try_variant_get(pair, '$[1]', 'bigint') = xxhash64({text})"
    parsed = f"transform(array({with_sentinel}), pair -> IF({sentinel_matches}, variant_get(pair, '$[0]'), NULL))[0]"
    object_start_pattern = literal(r"\A\s*\{")
    return f"CASE WHEN {text} RLIKE {object_start_pattern} THEN {parsed} END"


def _extract_if_type(
    document: str, path: str, type_pattern: str, target_type: str
) -> str:
    value = f"variant_get({document}, {literal(path)})"
    return f"CASE WHEN schema_of_variant({value}) RLIKE '^({type_pattern})' THEN try_cast({value} AS {target_type}) END"


def json_string(document: str, path: str) -> str:
    """Extract the string at ``path`` in a variant; null for any other type."""
    return _extract_if_type(document, path, "STRING", "string")


def json_number(document: str, path: str) -> str:
    """Extract the number at ``path`` in a variant; null for any other type, including quoted numbers."""
    return _extract_if_type(document, path, "BIGINT|DECIMAL|DOUBLE", "double")


def json_integer(document: str, path: str) -> str:
    """Extract the integer at ``path`` in a variant; null for any other type."""
    return _extract_if_type(document, path, "BIGINT", "int")


def json_length(value: str) -> str:
    """Return the length of a variant array; null if the value is not an array."""
    return f"array_size(try_cast({value} AS array<variant>))"


def quote_json_numbers(text: str) -> str:
    """Quote every number in JSON text so that parsing preserves its formatting. Invalid JSON stays invalid."""
    return f"""regexp_replace({text}, {literal(_NEXT_NUMBER_PATTERN)}, '$1"$2"')"""


def spelled_object(text: str) -> str:
    """Parse like ``json_object``, but keep each number as a string with its original formatting."""
    return f"transform(array({quote_json_numbers(text)}), quoted -> {json_object('quoted')})[0]"


def _extract_raw_nested(text: str, key: str) -> str:
    """Extract the raw text of a top-level array or object member, regardless of any member's nesting depth.

    The text is split after each bracket. Tracking the depth across those segments produces a flat object in which
    each nested value is replaced by the indices of its first and last segment.
    """
    is_opening = "right(pieces[i], 1) IN ('[', '{')"
    flat_segment = f"""CASE
        WHEN so_far.depth = 1 AND {is_opening} THEN concat(left(pieces[i], length(pieces[i]) - 1), '[', i, ',')
        WHEN so_far.depth <= 1 THEN pieces[i]
        WHEN so_far.depth = 2 AND NOT {is_opening} THEN concat(i, ']') END"""
    merge_step = f"struct(so_far.depth + IF({is_opening}, 1, -1), coalesce(concat(so_far.flat, {flat_segment}), so_far.flat))"
    flat_json = f"aggregate(sequence(0, size(pieces) - 1), struct(0 AS depth, '' AS flat), (so_far, i) -> {merge_step}).flat"
    span = f"variant_get(parse_json({flat_json}), '$.{key}', 'array<int>')"
    raw_value = "concat(right(pieces[span[0]], 1), array_join(slice(pieces, span[0] + 2, span[1] - span[0]), ''))"
    segments = f"regexp_extract_all({text}, {literal(_NEXT_BRACKET_PATTERN)}, 0)"
    return f"transform(array({segments}), pieces -> transform(array({span}), span -> {raw_value})[0])[0]"


def extract_raw_member(text: str, parsed: str, key: str) -> str:
    """Extract a top-level value as text. Strings are decoded, JSON null becomes null, and the rest is verbatim.

    ``parsed`` is the ``spelled_object`` of ``text``. Keys are compared after unescaping.
    """
    is_nested = f"schema_of_variant(variant_get({parsed}, '$.{key}')) NOT IN ('STRING', 'BOOLEAN', 'VOID')"
    return f"IF({is_nested}, {_extract_raw_nested(text, key)}, variant_get({parsed}, '$.{key}', 'string'))"
