"""Permissive parsers for untrusted text: malformed values become null instead of raising."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadlens.functions.reuse import bind_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}
_END_OF_LINE_SENTINEL = "threadlens:end-of-line"

_NUMBER_MARKER = "threadlens:number:"
# Captures the text before the next number with a fraction or exponent, and the number itself.
_NEXT_FLOAT_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE])|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'
)
_MARKED_NUMBER_PATTERN = rf'"?{_NUMBER_MARKER}([\d.eE+-]++)"?'
# Matches a double as the parser serialises it, or the start of an array or object that may hold one.
_MAYBE_ROUNDED_PATTERN = (
    r'\A(?:-?\d++\.\d++(?:E-?\d++)?\z|"-?Infinity"\z|\[[-\d"\[{tfn]|\{")'
)


def parse_integer(text: Column) -> Column:
    """Parse a string of digits, with an optional minus sign, as a 64-bit integer."""
    return F.when(text.rlike(r"\A-?\d+\z"), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse `text` as a double, ignoring surrounding spaces: ` 1 `, `+1` and `1.0` all give 1."""
    is_numeric = text.rlike(r"\A *+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *+\z")
    return F.when(is_numeric, text.try_cast("double"))


def parse_json_object(line: Column, data_type: str) -> Column:
    """Parse a line of exactly one JSON object into a string map or a struct with an `id` field.

    `from_json` ignores anything after the first value, so two concatenated records would parse as
    one. The line is therefore parsed as the first element of an array that must end in a sentinel.
    Wrapping that array in an object makes the parser report errors it would otherwise skip.
    """
    wrapped = F.concat(
        F.lit('{"values":['), line, F.lit(f',{{"id":"{_END_OF_LINE_SENTINEL}"}}]}}')
    )

    def extract_record(parsed: Column) -> Column:
        values = parsed["values"]
        is_single_record = (F.size(values) == 2) & (
            F.get(values, 1)["id"] == _END_OF_LINE_SENTINEL
        )
        return F.when(is_single_record & parsed["damaged"].isNull(), F.get(values, 0))

    schema = f"values array<{data_type}>, damaged string"
    return bind_once(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS), extract_record)


def preserve_number_literals(
    line: Column, record: Column, names: Sequence[str]
) -> Column:
    """Select string fields `names` from a `parse_json_object` result, preserving number literals.

    The parser converts non-integer numbers to doubles, which can lose precision. If a field may be
    affected, the line is reparsed with those numbers as marked strings. Other lines skip this step.
    """
    marked_line = F.regexp_replace(line, _NEXT_FLOAT_PATTERN, f'$1"{_NUMBER_MARKER}$2"')

    def strip_markers(fields: Column) -> Column:
        columns = [
            F.regexp_replace(fields[name], _MARKED_NUMBER_PATTERN, "$1").alias(name)
            for name in names
        ]
        return F.struct(*columns)

    schema = ", ".join(f"{name} string" for name in names)
    needs_reparse = reduce(
        or_, [F.left(record[n], F.lit(32)).rlike(_MAYBE_ROUNDED_PATTERN) for n in names]
    )
    parsed = F.struct(*[record[name].alias(name) for name in names])
    return F.when(
        needs_reparse, bind_once(F.from_json(marked_line, schema), strip_markers)
    ).otherwise(parsed)


def json_field_types(line: Column) -> Column:
    """Return a JSON object's (`field_name`, `json_type`) pairs, keeping the last duplicate key."""
    # Parsing into a string map would hide which values were quoted, so prefix the strings first.
    prefixed = F.regexp_replace(line, r'(?s)"((?:[^"\\]++|\\.)*+"?)', '"s$1')

    def infer_field_type(field: Column) -> Column:
        first_char = F.substring(field["value"], 1, 1)
        json_type = (
            F.when(first_char == "s", "string")
            .when(first_char.isNull(), "null")
            .when(first_char.isin("t", "f"), "boolean")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .otherwise("number")
        )
        name = F.substr(field["key"], F.lit(2))
        return F.struct(name.alias("field_name"), json_type.alias("json_type"))

    def deduplicate_keys(fields: Column) -> Column:
        names = F.map_keys(fields)
        entries = F.map_entries(fields)
        deduplicated = F.filter(
            entries,
            lambda field, i: ~F.array_contains(
                F.slice(names, i + 2, F.size(names)), field["key"]
            ),
        )
        return F.when(
            F.size(F.array_distinct(names)) == F.size(names), entries
        ).otherwise(deduplicated)

    fields = parse_json_object(prefixed, "map<string,string>")
    return F.transform(bind_once(fields, deduplicate_keys), infer_field_type)


def parse_csv_record(line: Column, schema: str) -> Column:
    """Parse a CSV line. Missing or empty fields are null; an unclosed quote runs to end of line."""
    # Strip an opening quote at the end of the line, which would be parsed as the field's value.
    return F.from_csv(
        F.regexp_replace(line, r'(?<![^,])"\z', ""), schema, {"escape": '"'}
    )
