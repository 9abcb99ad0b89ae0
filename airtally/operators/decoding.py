"""Strict decoding of JSON log lines into record columns."""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.fields import in_stage
from airtally.schema import LOG_FIELDS, RECORD_COLUMNS, Stage

_JSON_KEYS = dict(zip(RECORD_COLUMNS, LOG_FIELDS))
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_LIST_KEY = "airtally_line"
# The sentinel key is random so that input lines cannot spoof it.
_END_KEY = f"end_{secrets.token_hex(8)}"
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_UNQUOTED_VALUE_PATTERN = r':[^"]'
_INEXACT_NUMBER_PATTERN = r":\s*+(?:-|\d++[.eE])"
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)([-+.\deE]++)'


def decode(
    lines: DataFrame, text_column: str, columns: Sequence[str] = RECORD_COLUMNS
) -> DataFrame:
    """Add ``is_readable`` and the requested record columns, parsing each line once.

    A line is readable if it is exactly one JSON object. Otherwise its record columns are null.

    The parser converts fractional numbers to doubles, which turns ``12345678.5`` into
    ``1.23456785E7``. Only lines that may contain one are reparsed, with their numbers quoted.
    """
    keys = [_JSON_KEYS[column] for column in columns]
    record_type = f"struct<{', '.join(f'{key}: string' for key in [*keys, _END_KEY])}>"
    quoted_json = (
        f"""regexp_replace({text_column}, r'{_NEXT_NUMBER_PATTERN}', '$1"$2"')"""
    )
    fields = ", ".join(
        f"'{key}', IF(left(exact.{key}, 1) IN ('[', '{{'), object.{key}, exact.{key})"
        for key in [*keys, _END_KEY]
    )
    reparsed = f"""transform(
        array(from_json({quoted_json}, '{record_type}')), exact -> named_struct({fields}))"""
    needs_reparse = (
        f"object IS NOT NULL AND {text_column} RLIKE r'{_INEXACT_NUMBER_PATTERN}'"
    )
    record = f"explode_outer(IF({needs_reparse}, {reparsed}, array(object)))"
    return (
        _with_json_object(lines, text_column, record_type)
        .withColumn("record", F.expr(record))
        .selectExpr(
            "* EXCEPT (object, record)",
            "record IS NOT NULL AS is_readable",
            *(f"record.{key} AS {column}" for key, column in zip(keys, columns)),
        )
    )


def decode_stages(
    lines: DataFrame, text_column: str, stages: Sequence[Stage], columns: Sequence[str]
) -> DataFrame:
    """Decode records of the given stages, prefiltering to avoid parsing lines that cannot match."""
    return decode(
        lines.filter(may_contain_stage(text_column, stages)), text_column, columns
    ).filter(in_stage(*stages))


def may_contain_stage(text_column: str, stages: Sequence[Stage]) -> Column:
    """Build a cheap raw-text prefilter for the given stages, with no false negatives.

    A matching line contains either the literal stage name or a Unicode escape that may be part of it.
    """
    names = "|".join(stage.service for stage in stages)
    line = F.col(text_column)
    return line.rlike(rf'"serviceName"\s*:\s*"(?i:{names})"') | line.contains(r"\u00")


def with_json_shape(lines: DataFrame, text_column: str) -> DataFrame:
    """Filter to readable lines and extract their JSON keys and value types without a schema.

    Adds ``json_keys`` and ``json_types`` (one entry per top-level key, including duplicates, in
    source order) and ``servicename``. The parser does not distinguish ``"1"`` from ``1``, so the
    few lines with an unquoted value are reparsed with a marker prefixed to every string.
    """
    marked_json = (
        f"""regexp_replace({text_column}, r'{_JSON_STRING_PATTERN}', '"s$1"')"""
    )
    mixed_types = f"""transform(
        map_values(from_json({marked_json}, 'map<string, string>')),
        value -> CASE coalesce(left(value, 1), 'n')
            WHEN 's' THEN 'string' WHEN 'n' THEN 'null'
            WHEN '{{' THEN 'object' WHEN '[' THEN 'array'
            WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number' END)"""
    all_strings = "array_repeat('string', size(object))"
    position_from_end = "array_position(reverse(map_keys(object)), 'serviceName')"
    parsed = _with_json_object(lines, text_column, "map<string, string>").filter(
        "object IS NOT NULL"
    )
    return parsed.selectExpr(
        "* EXCEPT (object)",
        "map_keys(object) AS json_keys",
        f"IF({text_column} RLIKE r'{_UNQUOTED_VALUE_PATTERN}', {mixed_types}, {all_strings}) AS json_types",
        f"get(map_values(object), int(size(object) - {position_from_end})) AS servicename",
    )


def _with_json_object(
    lines: DataFrame, text_column: str, object_type: str
) -> DataFrame:
    """Parse each line into ``object``, which is null unless the line is exactly one JSON object.

    ``from_json`` stops after the first value, so it accepts concatenated records. To reject them,
    the line is parsed as the first element of an array whose second element must be the sentinel.
    """
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"{_LIST_KEY}":['), text_column, F.lit(f',{{"{_END_KEY}":""}}]}}')
        ),
        f"{_LIST_KEY} array<{object_type}>, broken string",
        _STRICT_JSON,
    )
    is_valid = (
        f"broken IS NULL AND size(items) = 2 AND get(items, 1).{_END_KEY} IS NOT NULL"
    )
    # The generator blocks predicate pushdown, so downstream filters do not parse the JSON again.
    return (
        lines.withColumn("envelope", envelope)
        .selectExpr("* EXCEPT (envelope)", "inline(array(envelope)) AS (items, broken)")
        .selectExpr(
            "* EXCEPT (items, broken)", f"IF({is_valid}, get(items, 0), NULL) AS object"
        )
    )
