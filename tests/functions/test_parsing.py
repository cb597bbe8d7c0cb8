"""Differential tests of the strict parsers against Python's standard library, using fuzzed documents."""

import csv
import json
import re
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from remitlake.functions import parsing
from remitlake.schemas import STRING, build_struct
from tests.support import fuzz_samples, index_by_key

CELLS_SCHEMA = build_struct(a=STRING, b=STRING, c=STRING)

JSON_SAMPLES = [
    '{"a": "x y", "b": -1.50, "z": [1, {"a": null}, true], "c": "\\"a\\": 1 \\u00e9"}',
    '{"a":"1","a":"2","b":null,"c":false}',
    "{}",
    '[{"a": "1"}]',
    '"a"',
    "10",
]
XML_SAMPLES = [
    '<?xml version="1.0"?>\n<b c="IE"><n>a &amp; b</n>\n<r v="1"/><r v=\'&lt;2\'></r></b>',
    '<b c=" x "><n><![CDATA[a & <r v="0"/>]]></n><!-- note --><r v="1"/></b>\n',
    '<b><n>see <i>this</i> <r v="0"/></n>text<r v="1">text</r><n/><r/></b>',
    "<b/>",
]


def assert_matches_reference(
    spark, texts: list[str], spark_parser, reference_parser
) -> None:
    df = spark.createDataFrame(pa.table({"text": texts})).repartition(8)
    parsed = index_by_key(
        df.withColumn("parsed", spark_parser(F.col("text"))), "text", "parsed"
    )
    mismatches = [
        (t, parsed[t], reference_parser(t))
        for t in texts
        if parsed[t] != reference_parser(t)
    ]
    assert not mismatches


def parse_strict_json(text: str, **options):
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return [json.loads(text, parse_constant=reject_constant, **options)]
    except ValueError:
        return []


def test_json_validation_matches_stdlib(spark):
    assert_matches_reference(
        spark,
        fuzz_samples(JSON_SAMPLES, "{}[]\",:\\ \n\t\f\x00'0.e-+N/é"),
        lambda text: parsing.parse_json_value(text).isNotNull(),
        lambda text: bool(parse_strict_json(text)),
    )


def test_json_record_parsing_matches_stdlib(spark):
    def parse_with_stdlib(text):
        match parse_strict_json(text, parse_int=str, parse_float=str):
            case [dict(members)]:
                values = {name: members.get(name) for name in CELLS_SCHEMA.names}
                return {
                    name: (
                        v
                        if isinstance(v, str | None)
                        else json.dumps(v, separators=",:")
                    )
                    for name, v in values.items()
                }

    def parse_with_spark(text):
        return parsing.parse_json_as_strings(text, CELLS_SCHEMA)

    texts = fuzz_samples(JSON_SAMPLES, "{}[]\",:\\ \n\t\f\x00'0.e-+N/é")
    assert_matches_reference(spark, texts, parse_with_spark, parse_with_stdlib)


def test_nested_json_preserves_number_format_and_key_order(spark):
    values = ['{"b":5}', '{"z":1.50,"a":[2.0,null,-1e3,true]}', '[{"b":"5:","a":""}]']
    expected_by_text = {f'{{"a": {value}}}': value for value in values}
    assert_matches_reference(
        spark,
        list(expected_by_text),
        lambda text: parsing.parse_json_as_strings(text, CELLS_SCHEMA)["a"],
        expected_by_text.get,
    )


def test_csv_record_parsing_matches_stdlib(spark):
    def parse_with_stdlib(text):
        field_pattern = r'("([^"]|"")*"|[^",\r\n]*)'
        if re.fullmatch(
            rf"{field_pattern},{field_pattern},{field_pattern}(\r?\n)?", text
        ):
            return next(csv.reader([text]))

    def parse_with_spark(text):
        record = parsing.parse_csv_record(text, CELLS_SCHEMA)
        fields = F.array(
            *[F.coalesce(record[name], F.lit("")) for name in CELLS_SCHEMA.names]
        )
        return F.when(record.isNotNull(), fields)

    samples = ["x, y ,z", '"x,1","say ""hi""", z ', ',"","a\r\nb"\r\n', 'x,y,"z"']
    assert_matches_reference(
        spark,
        fuzz_samples(samples, '",\\ \n\r\t\x00#é﻿'),
        parse_with_spark,
        parse_with_stdlib,
    )


def test_xml_record_parsing_matches_stdlib(spark):
    def parse_with_stdlib(text):
        try:
            root = ElementTree.fromstring(text)
        except ElementTree.ParseError:
            return None
        if root.tag == "b":
            return [
                root.get("c", ""),
                *(rate.get("v", "") for rate in root.findall("r")),
            ]

    def parse_with_spark(text):
        schema = build_struct(attr_c=STRING, r=ArrayType(build_struct(attr_v=STRING)))
        record = parsing.parse_xml_record(text, "b", schema)
        attributes = F.concat(
            F.array(record["attr_c"]), F.coalesce(record["r"]["attr_v"], F.array())
        )
        return F.when(
            record.isNotNull(),
            F.transform(attributes, lambda v: F.coalesce(v, F.lit(""))),
        )

    assert_matches_reference(
        spark,
        fuzz_samples(XML_SAMPLES, "<>/\"'&;= \n!?-]x\x01é"),
        parse_with_spark,
        parse_with_stdlib,
    )
