"""Column functions against hand-worked values."""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import functions as F

from lakeward.functions import text


def one(spark, column):
    return spark.range(1).select(column.alias("v")).first()["v"]


def test_json_path_values(spark):
    bodies = {'{"job": {"results": [{"code": 0}, {"code": 2.50}]}, "s": "DONE", "n": null}': ("2.50", "DONE", None),
              ' {"s": 1e3, "n": "null", "job": {"results": 7}} ': (None, "1e3", "null"),
              '{"s": true, "n": 12345678901234567890.10, "s": false}': (None, "false", "12345678901234567890.10"),
              '{"s": "DONE"} x': (None,) * 3, '{"s": "DONE"}}': (None,) * 3, "{'s': 'DONE'}": (None,) * 3, '{"s": NaN}': (None,) * 3,
              '{"s": 1}] x [': (None,) * 3, '[{"s": 1}]': (None,) * 3, '"DONE"': (None,) * 3, "null": (None,) * 3, "": (None,) * 3,
              '{"s": "5 \\" -1.0", "n": {"a": 1.0}, "t": ' + '"' + "\\n 1" * 50000 + '"}': (None, '5 " -1.0', '{"a":1.0}'),
              "<html>": (None,) * 3, None: (None,) * 3}
    df = spark.createDataFrame([(b,) for b in bodies], "b string")
    got = df.select(text.json_path("b", "job.results[1].code"), text.json_path("b", "s"), text.json_path("b", "n")).collect()
    assert [tuple(r) for r in got] == list(bodies.values())


def test_schema_id_from_frame_and_headers(spark):
    rows = [(bytes.fromhex("0000000102") + b"{}", None),
            (b'{"a": 1}', [("schema-id", b"205"), ("schema_id", b"9")]),
            (b'{"a": 1}', [("schema_id", b"x1")]),
            (b"\x00\x01", None),
            (None, [])]
    df = spark.createDataFrame(rows, "value binary, headers array<struct<key:string,value:binary>>")
    got = [r[0] for r in df.select(text.schema_id("value", "headers")).collect()]
    assert got == [258, 205, None, None, None]


def test_pipe_line_cleans_fields(spark):
    fields = [F.lit("t|x"), F.lit(None).cast("string"), F.lit("a\u0001bé\tc")]
    assert one(spark, text.pipe_line(fields, F.lit(7))) == "t¦x|NULL|ab\tc|7"


def test_error_parsing(spark):
    df = spark.createDataFrame([("Error Code: REQUIRED_FIELD_MISSING; Field: Company__c; missing",),
                                ("duplicate value found",), ("Error Code:  INVALID_X",), ("lock",)], "t string")
    got = [tuple(r) for r in df.select(text.error_code("t"), text.error_field("t"), text.error_type("t")).collect()]
    assert got == [("REQUIRED_FIELD_MISSING", "Company__c", "REQUIRED_FIELD"), (None, None, "DUPLICATE_VALUE"),
                   ("INVALID_X", None, "INVALID_VALUE"), (None, None, "UNKNOWN")]
