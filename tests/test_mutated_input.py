"""Fuzz tests comparing regex-based expressions with the reference model on nearly valid inputs.

The inputs are synthetic, generated by randomly mutating known values.
"""

import base64
import random

import pytest
from pyspark.sql.types import DataType

from stitchwork.functions import convert, payloads
from stitchwork.functions.encoding import from_base64
from stitchwork.operators.conform import blank_json_nulls
from stitchwork.plans.dataset import SAMPLE_CIPHER
from tests import odd_tables
from tests.helpers import assert_rows, evaluate_column_function
from tests.model import aes, table_jobs, values

MUTATION_COUNT = 30_000


def generate_mutations(seeds, tokens):
    """Return the seeds and their distinct mutations of up to three inserts, deletes or replacements."""
    rng, mutations = random.Random(11), set(seeds)
    for _ in range(MUTATION_COUNT):
        text = rng.choice(seeds)
        for _ in range(rng.randint(1, 3)):
            index = rng.randint(0, len(text))
            text = (
                text[:index]
                + rng.choice(["", *tokens])
                + text[index + rng.randrange(2) :]
            )
        mutations.add(text)
    return sorted(mutations)


def assert_matches_model(spark, column_fn, model_fn, texts):
    actual = evaluate_column_function(spark, column_fn, texts)
    assert_rows(list(zip(texts, actual)), [(text, model_fn(text)) for text in texts])


@pytest.mark.parametrize("name", ["to_date", "to_instant", "to_wall_time"])
def test_datetime_parsing_matches_model(spark, name):
    texts = generate_mutations(odd_tables.DATETIME_STRINGS, "0123569-/:T Z+.,\n")
    assert_matches_model(spark, getattr(convert, name), getattr(values, name), texts)


@pytest.mark.parametrize(
    ("dtype", "model"),
    [
        ("bigint", values.to_integer),
        ("double", values.to_double),
        ("decimal(38,9)", values.to_decimal),
    ],
)
def test_numeric_parsing_matches_model(spark, dtype, model):
    texts = generate_mutations(odd_tables.NUMERIC_STRINGS, "0159._eE+- dfn\xa0")
    assert_matches_model(
        spark, lambda col: convert.from_text(col, DataType.fromDDL(dtype)), model, texts
    )


def test_base64_decoding_matches_model(spark):
    texts = generate_mutations(
        ["", "QQ==", "QUI=", "QUJD", "QUJDRA=="], "Az9+/=-_ \n\x00é"
    )
    assert_matches_model(spark, from_base64, values.unbase64, texts)


def test_payload_repair_matches_model(spark):
    tokens = ["N", "Na", "one", "ULL", "\n", ",", "}", " ", "\xa0", "\r"]
    texts = generate_mutations(["NaNone", "NULL,}", ", ,\n}", "No\nne"], tokens)
    assert_matches_model(spark, payloads.repair, values.repair, texts)


def test_blank_json_nulls_matches_model(spark):
    tokens = [
        "null",
        "NULL",
        '"',
        "\\",
        "\\n",
        "\\u000b",
        " ",
        "\xa0",
        "_",
        "é",
        "𝐀",
        ":",
    ]
    texts = generate_mutations(
        ['{"null":"null","a":[null,"x"]}', '["\\"null"," ",Null]'], tokens
    )

    def run_model(body):
        tables = {"quote_documents": [{"document_id": 0, "body": body}]}
        return next(table_jobs.blank_json_nulls(tables))[-1]

    assert_matches_model(spark, blank_json_nulls, run_model, texts)


def test_decrypting_malformed_utf8_matches_model(spark):
    rng = random.Random(11)
    boundary_bytes = bytes.fromhex(
        "00 01 10 1f 20 7f 80 8f 90 9f a0 bd bf c0 c2 df e0 e1 ed ef f0 f1 f4 f5"
    )
    plaintexts = (
        bytes(rng.choices(boundary_bytes, k=16)) for _ in range(MUTATION_COUNT // 10)
    )
    ciphertexts = (
        aes.encrypt_blocks(data, values.KEY, values.IV) for data in plaintexts
    )
    texts = [base64.b64encode(data).decode() for data in ciphertexts]
    assert_matches_model(spark, SAMPLE_CIPHER.decrypt, values.decrypt, texts)
