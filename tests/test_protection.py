"""Tests for the cipher and the operators that use it. All keys and personal data are synthetic."""

from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from stitchwork.functions import fields
from stitchwork.functions.cipher import Cipher, decode_cipher_blocks
from stitchwork.functions.jsonparse import parse_object
from stitchwork.operators import cipher_upkeep
from stitchwork.operators.merge import DynamicSchemaMerge
from stitchwork.operators.protect import EncryptionPolicy
from stitchwork.operators.subjects import SubjectSearch
from stitchwork.plans.dataset import (
    COLUMN_ENCRYPTION_POLICY,
    QUOTE_JOB,
    SAMPLE_CIPHER,
    Dataset,
)
from stitchwork.plans.deployment import SAMPLE_GCM
from stitchwork.plans.ingestion import encrypted_event_archive
from tests import odd_tables
from tests.helpers import (
    assert_rows,
    time_at,
    evaluate_column_function,
    make_df,
    collect_rows,
)
from tests.model import message_jobs, values
from tests.model.table_jobs import match_subject_requests
from tests.model.tables import Tables, sessions

EMAIL_PROTECTION = EncryptionPolicy(SAMPLE_CIPHER, ["email"])

# Generated with `openssl enc -aes-128-cbc` using the sample key and IV.
CIPHER_TEST_VECTORS = {
    "ana@example.com": "1gFadt8qTv/jNPlYMuL46Q==",
    "12345678": "QAgmPPriFmw47Q2qrtKzLg==",
    "True": "fuwQyIMeSvYmf31JD6HzHA==",
    "Muñoz": "HCAnVgtcUKb7HVqSrDHc1A==",
    "": "PEks7dlUzDg/PT7pPnKEhA==",
    None: None,
}


def test_ciphertext_matches_openssl(spark):
    assert evaluate_column_function(
        spark, SAMPLE_CIPHER.encrypt, list(CIPHER_TEST_VECTORS)
    ) == list(CIPHER_TEST_VECTORS.values())
    assert list(map(values.encrypt, CIPHER_TEST_VECTORS)) == list(
        CIPHER_TEST_VECTORS.values()
    )


@pytest.mark.parametrize(
    ("key_bytes", "charset"), [(16, "utf-8"), (24, "cp1252"), (32, "latin9")]
)
def test_cipher_round_trips_across_key_sizes_and_charsets(spark, key_bytes, charset):
    cipher = Cipher(bytes(range(key_bytes)), values.IV, charset)
    plaintexts = ["", "x" * 16, "x" * 48, "Muñoz\t€" * 50]
    ciphertexts = evaluate_column_function(spark, cipher.encrypt, plaintexts)
    assert ciphertexts == [
        values.encrypt(text, cipher.key, charset=charset) for text in plaintexts
    ]
    assert (
        evaluate_column_function(
            spark,
            lambda col: cipher.decrypt_exactly(decode_cipher_blocks(col)),
            ciphertexts,
        )
        == plaintexts
    )
    assert evaluate_column_function(spark, cipher.decrypt, ciphertexts) == [
        text.replace("\t", "") for text in plaintexts
    ]


@pytest.mark.parametrize(
    ("secret", "charset", "problem"),
    [
        ('{"key":"secret-15-bytes","iv":"fedcba9876543210"}', "utf-8", "16, 24 or 32"),
        (
            '{"key":"0123456789abcdef","iv":"secret-15-bytes"}',
            "utf-8",
            "IV must have 16",
        ),
        ('{"key":"secret-15-bytes!"}', "utf-8", "no text member 'iv'"),
        ("secret-15-bytes!", "utf-8", "JSON object"),
        (
            '{"key":"secret-15-bytes€","iv":"fedcba9876543210"}',
            "ascii",
            "cannot be written",
        ),
        (
            '{"key":"secret-15-bytes!","iv":"fedcba9876543210"}',
            "utf-9",
            "unknown charset",
        ),
        (
            '{"key":"secret-15-bytes!","iv":"fedcba9876543210"}',
            "utf-16",
            "neither UTF-8",
        ),
    ],
)
def test_rejects_invalid_secret_without_leaking_it(secret, charset, problem):
    with pytest.raises(ValueError, match=problem) as exc_info:
        Cipher.from_secret(secret, charset)
    assert "secret-15" not in str(exc_info.value)


def test_key_does_not_leak_into_query_plans_or_repr(spark, capsys):
    df = EMAIL_PROTECTION.decrypt_columns(
        EMAIL_PROTECTION.encrypt_columns(spark.range(3).toDF("email"))
    )
    df.explain(extended=True)
    event_log_plan = df._jdf.queryExecution().executedPlan().toString()
    output = capsys.readouterr().out + event_log_plan + repr(QUOTE_JOB)
    assert "aes_encrypt" in output
    for secret in (values.KEY, values.IV):
        assert secret.hex().upper() not in output and secret.decode() not in output


@pytest.mark.parametrize("name", ["Email", "email,phone"])
def test_rejects_unmatched_protected_field(spark, name):
    df = make_df(spark, [], "holder struct<email:string>, phone string")
    with pytest.raises(ValueError, match="match no column"):
        EncryptionPolicy(SAMPLE_CIPHER, [name]).encrypt_columns(df)


@pytest.mark.parametrize(
    "column",
    ["email bigint", "people array<struct<email:date>>", "sizes array<array<int>>"],
)
def test_rejects_target_schema_that_cannot_store_ciphertext(spark, column):
    with pytest.raises(ValueError, match="must be text"):
        EMAIL_PROTECTION.check_target(StructType.fromDDL(column))


def test_map_values_are_encrypted_by_key_name_and_arrays_can_be_skipped(spark):
    df = make_df(
        spark,
        [({"email": "a", "city": "b"}, [1])],
        "extra map<string,string>, n array<int>",
    )
    encrypted_df = replace(EMAIL_PROTECTION, arrays=False).encrypt_columns(df)
    assert collect_rows(encrypted_df) == [
        ([("email", values.encrypt("a")), ("city", "b")], [1])
    ]
    assert collect_rows(
        EMAIL_PROTECTION.decrypt_columns(EMAIL_PROTECTION.encrypt_columns(df))
    ) == [([("email", "a"), ("city", "b")], ["1"])]


def test_record_not_scanned_for_protected_fields_does_not_leak_them(spark):
    json_col = lit('{"holder":{"email":"a"},"age":1}')
    df = spark.range(1).select(parse_object(json_col)["fields"].alias("record"))
    encrypted_df = EMAIL_PROTECTION.encrypt_records(df).select(
        fields.record_json(F.col("record"))
    )
    expected = {"holder": values.encrypt({"email": "a"}), "age": 1}
    assert collect_rows(encrypted_df) == [(values.canonical(expected),)]


def test_key_does_not_leak_into_error_messages(spark, tmp_path):
    (tmp_path / "quote_messages.parquet").write_text(
        "a corrupt file, made up for the test"
    )
    with pytest.raises(StreamingQueryException) as stream_exc_info:
        encrypted_event_archive(spark, str(tmp_path))
    error_text = str(stream_exc_info.value)
    for policy in EMAIL_PROTECTION, replace(EMAIL_PROTECTION, cipher=SAMPLE_GCM):
        with pytest.raises(AnalysisException) as exc_info:
            policy.encrypt_columns(spark.range(3).toDF("email")).select("nope")
        assert "aes_encrypt" in str(exc_info.value)
        error_text += str(exc_info.value)
    for secret in (values.KEY, values.IV, SAMPLE_GCM.key, SAMPLE_GCM.nonce_key):
        assert (
            secret.hex() not in error_text.lower() and secret.decode() not in error_text
        )


def test_gcm_cipher_round_trips_and_detects_tampering(spark):
    plaintexts = ["12345678", "", " Muñoz\t€ " * 30, None]
    ciphertexts = evaluate_column_function(spark, SAMPLE_GCM.encrypt, plaintexts)
    assert ciphertexts[0] == "X5l7/A2ToWJyfabrDvrT6DgJhvf7ImeveEmvAWkt8/7Gt6wS"
    tampered = ciphertexts[0].replace("Dvr", "Dwr")
    assert evaluate_column_function(
        spark, SAMPLE_GCM.decrypt, [*ciphertexts, tampered]
    ) == [*plaintexts, None]


def test_array_valued_quote_id_is_archived_under_plaintext_value(spark, tmp_path):
    message = {
        "seq": 1,
        "event_time": time_at(0),
        "payload": b'{"quoteId":[1,{"a":"b"}]}',
    }
    tables = Tables(odd_tables.write(tmp_path, {"quote_messages": [message]}))
    archive_df = encrypted_event_archive(spark, tables.folder)
    assert_rows(archive_df, message_jobs.encrypted_event_archive(tables))


def test_session_job_withholds_fields_not_encodable_in_charset(spark):
    payload = (
        '{"quoteId":"q","email":"Łuk","holder":{"email":"Łuk"},"tags":["ñ"]}'.encode()
    )
    messages_df = make_df(
        spark,
        [(1, time_at(0), payload)],
        "seq long, event_time timestamp, payload binary",
    )
    latin1_policy = replace(
        EMAIL_PROTECTION, cipher=replace(SAMPLE_CIPHER, charset="latin-1")
    )
    schema = StructType.fromDDL(
        "quoteId string, email string, holder string, tags array<string>, withheld_fields string"
    )
    sessions_df = replace(QUOTE_JOB, protection=latin1_policy).session_rows(
        messages_df, schema
    )
    assert collect_rows(sessions_df) == [
        ("q", None, None, [values.encrypt("ñ", charset="latin-1")], "email,holder")
    ]


def test_encrypt_plaintext_leaks_is_idempotent(spark, odd):
    first_pass_df = cipher_upkeep.encrypt_plaintext_leaks(
        Dataset(spark, odd.folder).read("stored_quotes"), COLUMN_ENCRYPTION_POLICY
    )
    second_pass_df = cipher_upkeep.encrypt_plaintext_leaks(
        first_pass_df, COLUMN_ENCRYPTION_POLICY
    )
    assert first_pass_df.filter("sealed_count > 0").count() > 0
    assert second_pass_df.filter("sealed_count > 0").count() == 0


def test_erasure_request_counts_match_model(spark, odd):
    dataset = Dataset(spark, odd.folder)
    requests_df = dataset.read("subject_requests").filter("request_kind = 'erase'")
    columns = "document_number", "email"
    search = SubjectSearch(
        requests_df, dataset.read("stored_quotes"), "quote_id", columns, SAMPLE_CIPHER
    )
    expected = [
        (request_id, len(keys))
        for request_id, keys in match_subject_requests(odd, "erase").items()
    ]
    assert_rows(search.match_counts(), expected)


def test_quote_matching_multiple_identifiers_is_counted_once(spark):
    stored_quotes = [
        ("q1", "d", "e"),
        ("q2", None, values.encrypt("e")),
        ("q3", "d", None),
        ("q4", "e", "d"),
    ]
    search = SubjectSearch(
        make_df(
            spark,
            [(1, "d", "e"), (2, " ", "e")],
            "request_id long, number string, email string",
        ),
        make_df(spark, stored_quotes, "quote string, number string, email string"),
        "quote",
        ["number", "email"],
        SAMPLE_CIPHER,
    )
    assert_rows(search.match_counts(), [(1, 3), (2, 2)])


def test_encrypt_then_merge_equals_merge_then_encrypt(spark, odd):
    archive_df = encrypted_event_archive(spark, odd.folder).withColumnRenamed(
        "quote_id", "key"
    )
    events_df = archive_df.withColumn(
        "record", parse_object(F.col("record_json"))["fields"]
    )
    merge = DynamicSchemaMerge(QUOTE_JOB.rule)
    merged_df = merge.finish(merge.by_session(events_df))
    actual_df = merged_df.select(
        "key", "session_start", fields.record_json(F.col("record"))
    )
    expected = [
        (s.key, s.start, values.protect(s.merged())) for s in sessions(odd.keyed())
    ]
    assert_rows(
        actual_df,
        [(key, start, values.canonical(record)) for key, start, record in expected],
    )
