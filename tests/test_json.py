"""Test decoding, strict parsing and canonical JSON. The malformed payloads are synthetic."""

import base64
import random
import struct

from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce
from pyspark.sql.types import DataType

from stitchwork.functions import fields
from stitchwork.functions.jsonparse import canonical_json, parse_object
from stitchwork.functions.render import double_text, to_canonical_json
from stitchwork.operators import records
from stitchwork.operators.conform import blank_json_nulls
from stitchwork.plans.dataset import FIELD_ENCRYPTION_POLICY
from tests.helpers import evaluate_column_function, make_df, collect_rows
from tests.model import values


def classify(spark, payloads, **options):
    messages_df = make_df(spark, [(payload,) for payload in payloads], "payload binary")
    outcome = coalesce("reason", fields.record_json(F.col("record")))
    return dict(
        collect_rows(
            records.classify(messages_df, **options).select("payload", outcome)
        )
    )


def test_payloads_are_parsed_or_rejected_with_reason(spark):
    expected = {
        base64.b64encode(b'{"quoteId":"q1","age":30}'): '{"age":30,"quoteId":"q1"}',
        b'{"quoteId":0,"a":NULL,"b":None,"c":NaN, }': '{"a":null,"b":null,"c":null,"quoteId":0}',
        b'{"quoteId":"q\n1","names":"Nonesuch"}': '{"names":"nullsuch","quoteId":"q1"}',
        b'{"quoteId":"q1","a":1,"a":2}': '{"a":2,"quoteId":"q1"}',
        base64.b64encode(b'"{\\"quoteId\\":\\"q1\\"}"'): '{"quoteId":"q1"}',
        b'{"quoteId":"q1","tags":[1,]}': "undecodable",
        b"{'quoteId':'q1'}": "undecodable",
        b'{"quoteId":"q1"} x': "undecodable",
        b'{"quoteId":-Infinity}': "undecodable",
        b"\xffA": "undecodable",
        b"": "undecodable",
        None: "undecodable",
        base64.b64encode(b"[1,2]"): "not_object",
        b'{"quoteId":null}': "no_key",
        b'{"quoteId":"NONE"}': "placeholder_key",
        b'{"quoteId":"none"}': "unconvertible_key",
    }
    assert classify(spark, expected) == expected


def test_repairs_can_be_disabled(spark):
    expected = {
        b'{"quoteId":"Nonesuch"}': '{"quoteId":"Nonesuch"}',
        b'{"a":None}': "undecodable",
    }
    assert classify(spark, expected, repairs=False) == expected


def test_canonical_json_preserves_numeric_values(spark):
    large_integer = "9" * 5000
    text = f"[1.50, 1e3, -0, -0.0, 1E-7, 2e23, 1e400, {large_integer}]"
    expected = f"[1.5,1000.0,0,-0.0,0.0000001,200000000000000000000000.0,1e400,{large_integer}]"
    assert evaluate_column_function(spark, canonical_json, [text]) == [expected]


def test_encrypts_deeply_nested_documents(spark):
    prefix, suffix = '{"a":[' * 30_000, "]}" * 30_000
    body = f'{prefix}{{"email":"x"}}{suffix}'
    documents_df = make_df(spark, [(body,), (body[:-1],)], "body string")
    encrypted_df = FIELD_ENCRYPTION_POLICY.encrypt_documents(
        documents_df, "body"
    ).select("kind", "result")
    results = dict(collect_rows(encrypted_df))
    assert results.keys() == {"object", "text"}
    assert results["object"] == f'{prefix}{{"email":"{values.encrypt("x")}"}}{suffix}'


def test_unpaired_surrogates_do_not_fail_parsing(spark):
    text = '{"\\udc00":1,"email":"a\\ud800"}'
    emails = evaluate_column_function(
        spark, lambda col: fields.to_text(parse_object(col)["fields"]["email"]), [text]
    )
    assert emails == ["a?"]


def test_replaces_nulls_with_empty_strings_at_every_depth(spark):
    texts = [
        '{"a":NULL,"b":[null," Null "],"c":{"d":0,"NULL":"ANNULLED"}}',
        "nUll",
        "{",
    ]
    expected = ['{"a":"","b":["",""],"c":{"d":0,"null":"ANNULLED"}}', '""', None]
    assert evaluate_column_function(spark, blank_json_nulls, texts) == expected


def test_doubles_use_shortest_round_trip_representation(spark):
    rng = random.Random(3)
    numbers = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(3000)]
    numbers += [2.0**power for power in range(-1000, 1000, 7)] + [
        0.001,
        1e7,
        9999999.0,
        0.1 + 0.2,
    ]
    assert evaluate_column_function(spark, double_text, numbers, "double") == list(
        map(values.text_form, numbers)
    )


def test_typed_and_parsed_values_serialize_to_same_json(spark):
    dtype = "struct<z:array<double>,m:map<string,string>,s:struct<b:boolean,a:string>>"
    value = {
        "z": [1e7, None],
        "m": {"b": "\x1f", "a\\u001F": None},
        "s": {"b": True, "a": "ñ\n"},
    }
    serialized = evaluate_column_function(
        spark,
        lambda col: to_canonical_json(col, DataType.fromDDL(dtype)),
        [value, None],
        dtype,
    )
    assert serialized == [values.canonical(value), "null"]
