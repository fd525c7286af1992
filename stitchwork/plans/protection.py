"""Jobs that encrypt, decrypt, audit and erase personal data."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, size
from pyspark.sql.types import StringType, StructField, StructType

from stitchwork.functions.cipher import Cipher
from stitchwork.functions.times import utc_date
from stitchwork.operators import cipher_upkeep, field_rules, records
from stitchwork.operators.merge import compact_sessions
from stitchwork.operators.protect import EncryptionPolicy
from stitchwork.operators.subjects import SubjectSearch
from stitchwork.plans.dataset import (
    COLUMN_ENCRYPTION_POLICY,
    HIGH_COST_BYTES_PER_TASK,
    FIELD_ENCRYPTION_POLICY,
    MEDIUM_COST_BYTES_PER_TASK,
    PERSONAL_COLUMNS,
    PERSONAL_FIELDS,
    SAMPLE_CIPHER,
    Dataset,
)
from stitchwork.sources.folders import create_run_dir
from stitchwork.sources.inputs import create_settings_df, collect_settings
from stitchwork.sources.tables import AppendTable, SnapshotTable

log = logging.getLogger(__name__)

# A second dummy key, used as the key rotation target for the sample tables.
NEXT_SAMPLE_CIPHER = Cipher(b"abcdefghijklmnopqrstuvwxyz012345", b"0011223344556677")

_IDENTIFIERS = ("document_number", "email")


def encrypt_columns(
    spark: SparkSession,
    data_dir: str,
    protection: EncryptionPolicy = COLUMN_ENCRYPTION_POLICY,
) -> DataFrame:
    """Encrypt the PII columns of the quote events."""
    events = Dataset(spark, data_dir).read("quote_events", HIGH_COST_BYTES_PER_TASK)
    return protection.encrypt_columns(events).select(
        "seq", "quote_id", *protection.names
    )


def encrypt_nested_fields(
    spark: SparkSession, data_dir: str, cipher: Cipher = SAMPLE_CIPHER
) -> DataFrame:
    """Encrypt the nested PII fields of each application's holder and insured people in place."""
    protection = EncryptionPolicy(
        cipher, ["given_names", "email", "cell_phone", "age", "address"]
    )
    applications = Dataset(spark, data_dir).read(
        "quote_applications", HIGH_COST_BYTES_PER_TASK
    )
    return protection.encrypt_columns(
        applications.select("application_id", "holder", "people")
    )


def encrypt_array_elements(
    spark: SparkSession, data_dir: str, cipher: Cipher = SAMPLE_CIPHER
) -> DataFrame:
    """Encrypt every scalar element in the applications' array columns."""
    applications = Dataset(spark, data_dir).read(
        "quote_applications", HIGH_COST_BYTES_PER_TASK
    )
    arrays_df = applications.select(
        "application_id", "tags", "consents", "rates", "payment_plans"
    )
    return EncryptionPolicy(cipher, ()).encrypt_columns(arrays_df)


def cipher_mixed_documents(
    spark: SparkSession,
    data_dir: str,
    protection: EncryptionPolicy = FIELD_ENCRYPTION_POLICY,
) -> DataFrame:
    """Encrypt documents: JSON objects field by field at any depth, free-text notes as one value."""
    documents = Dataset(spark, data_dir).read(
        "quote_documents", HIGH_COST_BYTES_PER_TASK
    )
    return protection.encrypt_documents(documents, "body").select(
        "document_id", "kind", "result"
    )


def decrypt_columns(
    spark: SparkSession,
    data_dir: str,
    protection: EncryptionPolicy = COLUMN_ENCRYPTION_POLICY,
) -> DataFrame:
    """Decrypt the stored PII columns for authorised use and count decryption failures."""
    stored_df = Dataset(spark, data_dir).read("stored_quotes", HIGH_COST_BYTES_PER_TASK)
    pii_df = stored_df.select("row_id", "quote_id", *protection.names)
    return cipher_upkeep.decrypt_with_failure_count(pii_df, protection)


def decrypt_mixed_documents(
    spark: SparkSession,
    data_dir: str,
    protection: EncryptionPolicy = FIELD_ENCRYPTION_POLICY,
) -> DataFrame:
    """Decrypt the encrypted documents. A document has no result if any value fails to decrypt."""
    documents = Dataset(spark, data_dir).read(
        "sealed_documents", HIGH_COST_BYTES_PER_TASK
    )
    return protection.decrypt_documents(documents, "body").select(
        "sealed_id", "kind", "result"
    )


def apply_field_rules(
    spark: SparkSession, data_dir: str, cipher: Cipher = SAMPLE_CIPHER
) -> DataFrame:
    """Build one extract of the stored table per valid cipher specification.

    Invalid specifications are logged and written to a table with the rejection reason.
    """
    data = Dataset(spark, data_dir)
    stored_df = data.read("stored_quotes", HIGH_COST_BYTES_PER_TASK)
    columns = field_rules.get_string_columns(stored_df.schema)
    valid_specs, rejected_specs = field_rules.validate_rules(
        collect_settings(data.read("field_rules")), columns
    )
    if rejected_specs:
        table = SnapshotTable(create_run_dir(spark, "refused-specifications"))
        table.replace(
            create_settings_df(
                spark, rejected_specs.items(), "spec_name string, reason string"
            )
        )
        log.warning(
            "refused cipher specifications, listed in %s: %s",
            table.location,
            rejected_specs,
        )
    return field_rules.build_extracts(
        stored_df.select("row_id", *columns), valid_specs, cipher
    )


def keep_ciphertext_as_text(
    spark: SparkSession, data_dir: str, cipher: Cipher = SAMPLE_CIPHER
) -> DataFrame:
    """Write the stored table with age, score, accepted and birth_date as ciphertext strings."""
    protection = EncryptionPolicy(cipher, ["age", "score", "accepted", "birth_date"])
    stored_df = Dataset(spark, data_dir).read("stored_quotes", HIGH_COST_BYTES_PER_TASK)
    target_fields = [
        StructField(f.name, StringType()) if f.name in protection.names else f
        for f in stored_df.schema
    ]
    table = AppendTable(create_run_dir(spark, "protected")).create(
        StructType(target_fields)
    )
    protection.check_target(table.schema())
    table.append(protection.encrypt_columns(stored_df), "protected")
    return table.read().select("row_id", "quote_id", *protection.names)


def cleartext_leak_audit(
    spark: SparkSession,
    data_dir: str,
    protection: EncryptionPolicy = COLUMN_ENCRYPTION_POLICY,
) -> DataFrame:
    """Count valid, corrupt and unencrypted stored values per day and PII column."""
    stored_df = Dataset(spark, data_dir).read("stored_quotes", HIGH_COST_BYTES_PER_TASK)
    session_date = utc_date("session_end").alias("session_date")
    deduplicated_df = stored_df.select(
        "row_id", session_date, *protection.names
    ).distinct()
    return cipher_upkeep.audit_plaintext_leaks(
        deduplicated_df, protection, "session_date"
    )


def seal_leaked_values(
    spark: SparkSession,
    data_dir: str,
    protection: EncryptionPolicy = COLUMN_ENCRYPTION_POLICY,
) -> DataFrame:
    """Encrypt any PII values left as plaintext, in a copy of the stored table."""
    table = SnapshotTable(create_run_dir(spark, "sealed"), keep=1)
    table.replace(
        Dataset(spark, data_dir).read("stored_quotes", MEDIUM_COST_BYTES_PER_TASK)
    )
    table.replace(
        cipher_upkeep.encrypt_plaintext_leaks(table.read(), protection),
        notes=["sealed_count"],
    )
    encrypted_df = table.read(with_notes=True)
    return encrypted_df.select("row_id", "quote_id", *protection.names, "sealed_count")


def rotate_cipher_key(
    spark: SparkSession,
    data_dir: str,
    protection: EncryptionPolicy = COLUMN_ENCRYPTION_POLICY,
    new_cipher: Cipher = NEXT_SAMPLE_CIPHER,
) -> DataFrame:
    """Re-encrypt the stored table with a new key and record which values could not be rotated."""
    stored_df = Dataset(spark, data_dir).read("stored_quotes", HIGH_COST_BYTES_PER_TASK)
    run_dir = create_run_dir(spark, "rotation")
    table = SnapshotTable(run_dir / "quotes")
    table.replace(
        cipher_upkeep.rotate_key(stored_df, protection, new_cipher), notes=["unrotated"]
    )
    rotated_df = table.read(with_notes=True)
    unrotated_df = rotated_df.select(
        "row_id", explode("unrotated").alias("column_name")
    )
    SnapshotTable(run_dir / "unrotated").replace(unrotated_df)
    unrotated_count = size("unrotated").alias("unrotated_count")
    return rotated_df.select("row_id", "quote_id", *protection.names, unrotated_count)


def subject_access_export(
    spark: SparkSession, data_dir: str, cipher: Cipher = SAMPLE_CIPHER
) -> DataFrame:
    """Export the data subject's current quotes per access request, decrypting only those quotes."""
    data = Dataset(spark, data_dir)
    stored_df = data.read("stored_quotes")
    requests = data.read("subject_requests").filter("request_kind = 'access'")
    search = SubjectSearch(requests, stored_df, "quote_id", _IDENTIFIERS, cipher)
    protection = EncryptionPolicy(cipher, ["given_names", "email", "cell_phone"])
    columns = "product", "premium", *protection.names
    matched_df = search.matched(
        compact_sessions(stored_df, "quote_id", columns, "row_id")
    )
    export_df = search.per_request(protection.decrypt_columns(matched_df))
    return export_df.select("request_id", "quote_id", "row_count", *columns)


def erase_subject_data(
    spark: SparkSession, data_dir: str, cipher: Cipher = SAMPLE_CIPHER
) -> DataFrame:
    """In a copy of the stored table, erase PII from every row of the quotes matched by erasure
    requests, and log the number of quotes matched per request."""
    data = Dataset(spark, data_dir)
    run_dir = create_run_dir(spark, "erasure")
    table = SnapshotTable(run_dir / "quotes", keep=1)
    table.replace(data.read("stored_quotes", MEDIUM_COST_BYTES_PER_TASK))
    requests = data.read("subject_requests").filter("request_kind = 'erase'")
    pii_columns = *PERSONAL_COLUMNS, "birth_date"
    with SubjectSearch(
        requests, table.read(), "quote_id", _IDENTIFIERS, cipher
    ) as search:
        # Write the audit log first, because a rerun can no longer match rows that were erased.
        SnapshotTable(run_dir / "log").replace(search.match_counts())
        table.replace(search.erase(pii_columns), notes=["erased"])
    return table.read(with_notes=True).select(
        "row_id", "quote_id", "erased", *pii_columns, "premium"
    )


def unprotected_copies_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payload fields outside the protected field list that contain copies of PII values."""
    keyed_df = records.parse_keyed_records(Dataset(spark, data_dir).messages())
    return cipher_upkeep.find_unprotected_copies(keyed_df, PERSONAL_FIELDS)


def ciphertext_equality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report equality leakage per PII column: what the ciphertext reveals without the key."""
    stored_df = Dataset(spark, data_dir).read(
        "stored_quotes", MEDIUM_COST_BYTES_PER_TASK
    )
    return cipher_upkeep.measure_equality_leakage(
        stored_df, "quote_id", PERSONAL_COLUMNS
    )


def json_path_inventory(
    spark: SparkSession,
    data_dir: str,
    protection: EncryptionPolicy = FIELD_ENCRYPTION_POLICY,
) -> DataFrame:
    """List every JSON path in the documents and count its values covered by the encryption policy."""
    documents = Dataset(spark, data_dir).read(
        "quote_documents", HIGH_COST_BYTES_PER_TASK
    )
    return cipher_upkeep.build_path_inventory(documents, "body", protection)
