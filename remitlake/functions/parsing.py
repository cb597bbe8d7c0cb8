"""Strict versions of Spark's JSON, CSV, XML and date parsers. Each returns null for malformed input.

The built-in parsers are lenient: they ignore trailing content after the first value, pad
short CSV records, and accept any XML root. The JSON and XML functions therefore wrap the input
in an envelope that ends with the input's checksum. The checksum is parsed at the expected position
only if the input was exactly one value.

Spark's JSON parser also loses type information: it reads 1.50 as "1.5", a null as a missing key, and an
array as its string representation. :func:`parse_json_value` therefore returns a lossless *tagged* value,
in which every scalar is encoded as the string ``<literal>:<string>`` with one side empty. The
``json_`` functions extract data from tagged values.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from remitlake.schemas import STRING, build_struct

JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
XML_ATTRIBUTE_PREFIX = "attr_"

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_JSON_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_JSON_SCALAR = rf'\G([\s,:\[\]{{}}]*+)(?:({JSON_NUMBER}|true|false|null)(?=\s*+[,\]}}])|"({_JSON_STRING_BODY})")'
_TAGGED_SCALAR = rf'"([^":]++):"|("):({_JSON_STRING_BODY}")'
_CSV_CELL = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_XML_OPTIONS = {
    "attributePrefix": XML_ATTRIBUTE_PREFIX,
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": "broken",
}
_XML_MISC = r"(?s:[ \t\r\n]++|<!--.*?-->|<\?(?!xml\s).*?\?>)*+"
_XML_ATTRIBUTE_ASSIGNMENT = r"""\s*=\s*(?:"[\w.-]*"|'[\w.-]*')"""
_XML_DECLARATION = rf"<\?xml\s+version{_XML_ATTRIBUTE_ASSIGNMENT}(?:\s+(?:encoding|standalone){_XML_ATTRIBUTE_ASSIGNMENT})*\s*\?>"
_XML_PROLOG = rf"\A﻿?(?:{_XML_DECLARATION})?(?:{_XML_MISC}<!DOCTYPE[^>\[]*+>)?"


def evaluate_once(expression: Column) -> Column:
    """Evaluate an expensive expression once per row, as a top-level column of a ``select``.

    Catalyst inlines a column's definition into every filter that references it, but it cannot
    inline the output of a generator.
    """
    return F.explode(F.array(expression))


def bind(expression: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive expression, evaluating it once however often it is referenced."""
    return F.transform(F.array(expression), lambda value: func(value))[0]


def full_match_or_null(text: Column, pattern: str) -> Column:
    """Return the text if it fully matches the pattern, otherwise null."""
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text)


def parse_strict_date(text: Column) -> Column:
    """Parse a valid calendar date in exact YYYY-MM-DD format."""
    return full_match_or_null(text, DATE_PATTERN).try_cast("date")


def _checksum(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def parse_json_value(text: Column) -> Column:
    """Parse exactly one strict JSON value of any type into its tagged form."""

    def unwrap_envelope(items: Column) -> Column:
        is_valid = (F.size(items) == 2) & (
            F.get(items, 1) == F.concat(_checksum(text), F.lit(":"))
        )
        return F.when(is_valid, F.get(items, 0))

    envelope = F.concat(F.lit("["), text, F.lit(","), _checksum(text), F.lit("]"))
    tagged = F.regexp_replace(envelope, _JSON_SCALAR, '$1"$2:$3"')
    return bind(F.from_json(tagged, ArrayType(STRING), _JSON_OPTIONS), unwrap_envelope)


def json_members(value: Column, keys: Sequence[str]) -> Column:
    """Return an object's tagged members as a struct, or null if the value is not an object.

    Missing keys become null fields. For duplicate keys, the last value is used.
    """
    tagged_schema, output_schema = (
        build_struct(**{tag + key: STRING for key in keys}) for tag in (":", "")
    )
    return F.when(
        value.startswith("{"), F.from_json(value, tagged_schema).cast(output_schema)
    )


def json_items(value: Column) -> Column:
    """Return an array's tagged elements, or null if the value is not an array."""
    return F.when(value.startswith("["), F.from_json(value, ArrayType(STRING)))


def json_string(value: Column) -> Column:
    """Return the untagged string, or null if the value is not a string."""
    return F.when(value.startswith(":"), F.substr(value, F.lit(2)))


def json_text(value: Column) -> Column:
    """Untag a value, returning strings as is, JSON null as null, and anything else as compact JSON.

    Number formatting and member order are preserved.
    """
    return (
        F.when(value.startswith(":"), F.substr(value, F.lit(2)))
        .when(~value.endswith(":"), F.regexp_replace(value, _TAGGED_SCALAR, "$1$2$3"))
        .when(value != "null:", F.substring_index(value, ":", 1))
    )


def json_texts(value: Column, keys: Sequence[str]) -> Column:
    """Like :func:`json_members`, but with :func:`json_text` applied to each member."""

    def untag_members(members: Column) -> Column:
        return F.when(
            members.isNotNull(),
            F.struct(*[json_text(members[key]).alias(key) for key in keys]),
        )

    return bind(json_members(value, keys), untag_members)


def has_only_strings(text: Column) -> Column:
    """Check that JSON has no numbers, booleans or nulls, so :func:`parse_json_record` is lossless."""
    return text.rlike(rf'\A(?:[\s,:\[\]{{}}]++|"{_JSON_STRING_BODY}")*+\z')


def parse_json_record(text: Column, schema: StructType) -> Column:
    """Parse exactly one strict JSON object matching ``schema``, whose first field must be a string.

    This is the fast path for input that passes :func:`has_only_strings`, where string fields match
    the output of :func:`json_text`. For duplicate keys, the last value is used.
    """
    field = schema.names[0]
    envelope_schema = build_struct(items=ArrayType(schema), broken=STRING)

    def parse(text: Column) -> Column:
        def unwrap_envelope(parsed: Column) -> Column:
            first, value, last = (F.get(parsed["items"], index) for index in range(3))
            checksums_match = (first[field] == _checksum(text)) & (
                last[field] == first[field]
            )
            return F.when(
                parsed["broken"].isNull()
                & (F.size(parsed["items"]) == 3)
                & checksums_match,
                value,
            )

        sentinel = F.concat(F.lit(f'{{"{field}":"'), _checksum(text), F.lit('"}'))
        envelope = F.concat(
            F.lit('{"items":['), F.concat_ws(",", sentinel, text, sentinel), F.lit("]}")
        )
        return bind(
            F.from_json(envelope, envelope_schema, _JSON_OPTIONS), unwrap_envelope
        )

    return bind(text, parse)


def parse_json_as_strings(text: Column, schema: StructType) -> Column:
    """Parse exactly one strict JSON object, reading each string field of ``schema`` as :func:`json_text` does."""
    fallback = bind(
        parse_json_value(text), lambda value: json_texts(value, schema.names)
    )
    return F.when(has_only_strings(text), parse_json_record(text, schema)).otherwise(
        fallback
    )


def parse_csv_record(text: Column, schema: StructType) -> Column:
    """Parse exactly one RFC 4180 record with one cell per string field of ``schema``.

    Most records have no quotes or line breaks and are simply split, which is far cheaper.
    """

    def unquote(cell: Column) -> Column:
        return F.replace(
            F.regexp_replace(cell, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
        )

    def to_struct(cells: Column) -> Column:
        fields = [cells[index].alias(name) for index, name in enumerate(schema.names)]
        return F.when(F.size(cells) == len(schema), F.struct(*fields))

    is_simple = ~(text.contains('"') | text.contains("\n") | text.contains("\r"))
    is_single_record = text.rlike(rf"\A{_CSV_CELL}(?:,{_CSV_CELL})*+(?:\r?\n)?\z")
    raw_cells = F.regexp_extract_all(
        F.concat(F.lit(","), text), F.lit(f",({_CSV_CELL})")
    )
    cells = F.when(is_simple, F.split(text, ",")).when(
        is_single_record, F.transform(raw_cells, unquote)
    )
    return bind(cells, to_struct)


def parse_xml_record(text: Column, root: str, schema: StructType) -> Column:
    """Parse exactly one well-formed XML document with root element ``root`` into a struct.

    Fields of ``schema`` that map to XML attributes start with :data:`XML_ATTRIBUTE_PREFIX`.
    """
    content = F.regexp_replace(text, _XML_PROLOG, "")
    start_pattern = rf"\A{_XML_MISC}<{root}(?=[\s/>])"
    end_pattern = rf"""(?:</{root}\s*>|{start_pattern}(?:[^<>"'/]++|"[^"]*+"|'[^']*+')*+/>){_XML_MISC}\z"""
    envelope = F.from_xml(
        F.concat(
            F.lit("<e>"),
            content,
            F.lit("<seal>"),
            _checksum(text),
            F.lit("</seal></e>"),
        ),
        build_struct(**{root: ArrayType(schema)}, seal=STRING, broken=STRING),
        _XML_OPTIONS,
    )

    def unwrap_envelope(parsed: Column) -> Column:
        is_valid = parsed["broken"].isNull() & (parsed["seal"] == _checksum(text))
        return F.when(is_valid & (F.size(parsed[root]) == 1), F.get(parsed[root], 0))

    return F.when(
        content.rlike(start_pattern) & content.rlike(end_pattern),
        bind(envelope, unwrap_envelope),
    )
