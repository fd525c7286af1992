"""Audits and repairs for encrypted tables, and checks for PII that the encryption policy misses.

Audit reports never contain personal data in plaintext.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    bool_or,
    col,
    count,
    count_distinct,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    substring,
    when,
)

from stitchwork.functions import fields
from stitchwork.functions.cipher import BLOCK_BYTES, Cipher, decode_cipher_blocks
from stitchwork.functions.jsonparse import count_leaves
from stitchwork.functions.text import named
from stitchwork.operators import records
from stitchwork.operators.frames import unpivot_columns, fill_missing_keys
from stitchwork.operators.protect import EncryptionPolicy


def _decode_ciphertext(value: Column) -> Column:
    """Decode a base64 value that holds one or more whole cipher blocks; otherwise return null."""
    return decode_cipher_blocks(value, at_least=1)


def _count_true(flags: Sequence[Column]) -> Column:
    return sum((flag.cast("int") for flag in flags), lit(0))


def decrypt_with_failure_count(df: DataFrame, policy: EncryptionPolicy) -> DataFrame:
    """Decrypt the protected columns and add ``failed_count``, the number of failures per row."""
    non_null_count = _count_true([isnotnull(named(name)) for name in policy.names])
    decrypted_df = policy.decrypt_columns(df.withColumn("failed_count", non_null_count))
    return decrypted_df.withColumn("failed_count", col("failed_count") - non_null_count)


def audit_plaintext_leaks(
    df: DataFrame, policy: EncryptionPolicy, group_col: str
) -> DataFrame:
    """Count valid ciphertext, corrupt ciphertext and other values per group and protected column."""
    values_df = unpivot_columns(df, [group_col], policy.names)
    blocks_df = values_df.select(
        group_col, "column_name", _decode_ciphertext(col("value")).alias("blocks")
    )
    plaintext = policy.cipher.decrypt_exactly(col("blocks"))
    validated_df = blocks_df.withColumn("sound", isnotnull(plaintext))
    return validated_df.groupBy(group_col, "column_name").agg(
        expr("count_if(sound) AS sound_count"),
        expr("count_if(blocks IS NOT NULL AND NOT sound) AS damaged_count"),
        expr("count_if(blocks IS NULL) AS not_ciphertext_count"),
    )


def encrypt_plaintext_leaks(df: DataFrame, policy: EncryptionPolicy) -> DataFrame:
    """Encrypt plaintext values in protected columns and count them per row in ``sealed_count``.

    Corrupt ciphertext is left unchanged to avoid double encryption.
    """
    flag_names = {name: f"_leaked_{index}" for index, name in enumerate(policy.names)}
    leak_flags = {
        flag: isnotnull(named(name)) & isnull(_decode_ciphertext(named(name)))
        for name, flag in flag_names.items()
    }
    updates = {
        name: when(col(flag), policy.cipher.encrypt(named(name))).otherwise(named(name))
        for name, flag in flag_names.items()
    }
    updates["sealed_count"] = _count_true([col(flag) for flag in leak_flags])
    return df.withColumns(leak_flags).withColumns(updates).drop(*leak_flags)


def rotate_key(
    df: DataFrame, policy: EncryptionPolicy, new_cipher: Cipher
) -> DataFrame:
    """Re-encrypt valid ciphertext with a new cipher, using a single expression per value.

    Any other value becomes null, and its column name is listed in the ``unrotated`` array.
    """
    names = policy.names
    non_null_cols = array(*[when(isnotnull(named(name)), name) for name in names])
    rotated = {
        name: new_cipher.encrypt(
            policy.cipher.decrypt_exactly(_decode_ciphertext(named(name)))
        )
        for name in names
    }
    failed_cols = array_compact(array_except("unrotated", non_null_cols))
    return df.withColumns({**rotated, "unrotated": non_null_cols}).withColumn(
        "unrotated", failed_cols
    )


def measure_equality_leakage(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Measure per column what the fixed IV reveals without the encryption key: ciphertexts shared
    by several ``key`` values, and distinct ciphertexts with the same first block."""
    unpivoted_df = unpivot_columns(df, [key], columns)
    ciphertexts_df = (
        unpivoted_df.select(
            key, "column_name", _decode_ciphertext(col("value")).alias("blocks")
        )
        .groupBy("column_name", "blocks")
        .agg(count_distinct(when(isnotnull("blocks"), col(key))).alias("holders"))
        .filter("holders > 0")
    )
    prefixes_df = ciphertexts_df.groupBy(
        "column_name", substring("blocks", 1, BLOCK_BYTES)
    ).agg(
        count("*").alias("variants"),
        expr("count_if(holders > 1) AS shared"),
        F.max("holders").alias("holders"),
    )
    report_df = prefixes_df.groupBy("column_name").agg(
        F.sum("variants").alias("distinct_values"),
        F.sum("shared").alias("shared_values"),
        F.max("holders").alias("max_quotes"),
        expr("sum(variants) FILTER (WHERE variants > 1) AS shared_first_block"),
    )
    return fill_missing_keys(report_df, columns)


def find_unprotected_copies(
    keyed_df: DataFrame, protected_fields: Sequence[str]
) -> DataFrame:
    """Find unprotected fields that duplicate a protected field's string value for the same key."""
    value = col("value")
    field_name = col("field_name")
    strings_df = records.explode_fields(keyed_df, "key").filter(
        fields.is_string(value) & ~fields.is_missing(value)
    )
    # Pre-aggregate so each (key, value) has one row per field name, however many records repeat it.
    counts_df = strings_df.groupBy("key", "value", "field_name").count()
    is_protected = field_name.isin(*protected_fields)
    is_pii = bool_or(is_protected).over(Window.partitionBy("key", "value"))
    return (
        counts_df.withColumn("personal", is_pii)
        .filter(col("personal") & ~is_protected)
        .groupBy("field_name")
        .agg(
            F.sum("count").alias("record_count"),
            count_distinct("key").alias("quote_count"),
        )
    )


def build_path_inventory(
    documents_df: DataFrame, json_col: str, policy: EncryptionPolicy
) -> DataFrame:
    """List every leaf path in a JSON column with its leaf, document and protected-value counts."""
    leaves = count_leaves(named(json_col), policy.secrets)
    leaves_df = documents_df.select(leaves.alias("leaves")).select(inline("leaves"))
    return leaves_df.groupBy("path", "json_type").agg(
        F.sum("leaf_count").alias("leaf_count"),
        count("*").alias("document_count"),
        F.sum("protected_count").alias("protected_count"),
    )
