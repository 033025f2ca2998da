import json

import duckdb
import pytest
from support import data_dir


def _kind(v):
    if isinstance(v, bool):
        return "BOOLEAN"
    if isinstance(v, int):
        return "BIGINT"
    if isinstance(v, float):
        return "DOUBLE"
    if isinstance(v, str):
        return "STRING"
    return None


def _merge(a, b):
    if a is None:
        return b
    if b is None or a == b:
        return a
    if {a, b} == {"BIGINT", "DOUBLE"}:
        return "DOUBLE"
    return "STRING"


def _walk(value, prefix, out):
    if isinstance(value, dict):
        for k, v in value.items():
            _walk(v, f"{prefix}.{k}" if prefix else k, out)
    elif isinstance(value, list):
        for v in value:
            _walk(v, f"{prefix}[]", out)
    else:
        out[prefix] = _merge(out.get(prefix), _kind(value)) if prefix in out else _kind(value)


def test_malformed_reasons(spark):
    from pyspark.sql import functions as F
    from moodlake.functions.jsontext import clean_text, malformed_reason
    # Made-up response texts covering each reason.
    rows = [("[]",), ("﻿ [1]\n",), ("",), (" \n",), ("﻿",), ('[{"a": 1',), ('{"a": 1}',),
            ("null",), ("nul",), ('"x"',)]
    df = spark.createDataFrame(rows, "value string")
    got = [r[0] for r in df.select(malformed_reason(clean_text(F.col("value")))).collect()]
    assert got == [None, None, "empty", "empty", "empty", "invalid_json", "not_array", "not_array",
                   "invalid_json", "not_array"]


def test_each_response_is_parsed_in_full_or_set_aside(spark):
    from pyspark.sql import functions as F
    from moodlake.functions.jsontext import malformed_reason, parse_faces
    # Made-up response texts; the last three are not valid JSON.
    rows = [('[{"faceId": "a"}, 5, null, {"faceId": "b", "capturetime": 17}]',), ('[{"faceId": "a", "x": 1, "x": 2}]',),
            ("[5]",), ("[]",), ("[{'faceId': 'a'}]",), ('[{"faceId": "a\nb"}]',), ('[{"faceId": "a", "age": NaN}]',)]
    df = spark.createDataFrame(rows, "t string")
    got = df.select(malformed_reason(F.col("t")).alias("reason"), parse_faces(F.col("t")).alias("faces")).collect()
    assert [r.reason for r in got] == [None] * 4 + ["invalid_json"] * 3
    ids = [None if r.faces is None else [f and f.faceId for f in r.faces] for r in got]
    assert ids == [["a", None, None, "b"], ["a"], [None], [], None, None, None]
    assert got[0].faces[3].capturetime == "17"
