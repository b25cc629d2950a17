"""Parsing of JSON records."""

from __future__ import annotations

import re

from playstar.plans.model import STAGING_EVENTS
from playstar.sources.json_records import bindings_by_name, bindings_by_path_list, parse_records


def test_generated_code_is_short_enough_to_be_compiled(spark, capsys):
    lines = spark.createDataFrame([("{}",)], "line string")
    parse_records(lines, "line", bindings_by_name(STAGING_EVENTS.schema), STAGING_EVENTS.byte_limits, ["line"]).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # the JVM only interprets longer methods


def test_text_after_a_record_is_malformed(spark):
    texts = ['{"a":"1"}', '{"a":"},{"}', '{"a":{"b":1},"c":2}', '{"a":[{}]} ', '{"a":"1"},{"a":"2"}', '{"a":"1"}] x', '{"a":"1"},"b":2', '{"a":"1"}}', '{"a":"1"} x', '{"a":"1"']
    lines = spark.createDataFrame(list(enumerate(texts)), "n int, line string")
    found = parse_records(lines, "line", bindings_by_name(spark.createDataFrame([], "a string").schema), keep=["n"])
    assert [r._reason for r in found.orderBy("n").collect()] == [None] * 4 + ["malformed"] * 6


def test_values_of_a_record_are_taken_in_one_pass(spark, capsys):
    lines = spark.createDataFrame([('{"a":"x","A":1.50,"b":{"c":7},"d":null,"e`":"","a.b":[1]}',), ('[1]',), ("",)], "line string")
    schema = spark.createDataFrame([], "p string, q string, r int, s string, t string, u string, v string").schema
    paths = ["$.a", "$['A']", "$.b.c", "$['d']", "$['e`']", "$['a.b']", "$['b']"]
    found = parse_records(lines, "line", bindings_by_path_list(schema, paths))
    assert [tuple(r) for r in found.collect()][0] == (False, None, "x", "1.5", 7, None, "", "[1]", '{"c":7}')
    parse_records(lines, "line", bindings_by_name(STAGING_EVENTS.schema)).explain()
    assert capsys.readouterr().out.count("try_variant_get(") == 1
