"""Field-level encryption and decryption for typed rows, records and JSON documents."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    expr,
    isnull,
    lit,
    nullif,
    split,
    struct,
    substring_index,
    transform_values,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from stitchwork.functions import fields
from stitchwork.functions.cipher import TextCipher
from stitchwork.functions.jsonparse import (
    SECRET_MARKER,
    SEARCHED_MARKER,
    SecretSelector,
    canonical_json,
)
from stitchwork.functions.render import (
    NESTED_TYPES,
    lowercase_escapes,
    scalar_to_json,
    format_as_text,
)
from stitchwork.functions.secrets import enable_secret_columns
from stitchwork.functions.text import named, evaluate_once

TextTransform = Callable[[Column], Column]


def _transform_marked_values(marked_json: Column, transform: TextTransform) -> Column:
    """Apply ``transform`` to each marked value in the JSON. Return null if any result is null."""

    def transform_segment(segment: Column, index: Column) -> Column:
        return when(index % 2 == 0, segment).otherwise(transform(segment))

    # A failed value is replaced by the marker, which cannot occur anywhere else in the text.
    joined = array_join(
        F.transform(split(marked_json, SECRET_MARKER), transform_segment),
        "",
        SECRET_MARKER,
    )
    return evaluate_once(joined, lambda text: when(~text.contains(SECRET_MARKER), text))


def _iter_field_names(dtype: DataType) -> Iterator[str | None]:
    """Recursively yield field names, and None for each map, whose keys are not in the schema."""
    if isinstance(dtype, StructType):
        for field in dtype:
            yield field.name
            yield from _iter_field_names(field.dataType)
    elif isinstance(dtype, ArrayType):
        yield from _iter_field_names(dtype.elementType)
    elif isinstance(dtype, MapType):
        yield None


@dataclass(frozen=True)
class EncryptionPolicy:
    """Defines which values to encrypt and which cipher to use.

    A field that exactly matches one of ``names``, at any depth, is serialized to a string and
    encrypted as a single value, even if it is an object or an array. Nulls are preserved.

    :param arrays: also encrypt every scalar in other arrays, since array elements cannot be
        selected by name
    """

    cipher: TextCipher
    names: Sequence[str]
    arrays: bool = True

    def __post_init__(self):
        if isinstance(self.names, str) or not all(name.strip() for name in self.names):
            raise ValueError(
                "the protected names must be a list of names that are not blank"
            )
        object.__setattr__(self, "names", tuple(self.names))

    @property
    def secrets(self) -> SecretSelector:
        """The selector for the values that the JSON parser must mark for encryption."""
        return SecretSelector(frozenset(self.names), self.arrays)

    def lossy_columns(self, schema: StructType) -> list[str]:
        """Return the protected columns that would lose ciphertext by casting it to a non-string type."""
        return list(self._not_text(schema, "", False))

    def unmatched(self, schema: StructType) -> list[str]:
        """Return the protected names that match no column or nested field in the schema."""
        schema_names = set(_iter_field_names(schema))
        return [name for name in self.names if name not in schema_names]

    def check_target(self, schema: StructType) -> None:
        """Raise ``ValueError`` if the target has :meth:`lossy_columns`, or if an unmatched protected
        name differs from a column only by case, which would leave that column in plaintext.
        """
        unprotected = {
            name.lower()
            for name in _iter_field_names(schema)
            if name and name not in self.names
        }
        if case_mismatches := [
            name for name in self.unmatched(schema) if name.lower() in unprotected
        ]:
            raise ValueError(
                f"protected names differ from a column by case: {', '.join(case_mismatches)}"
            )
        if non_string_columns := self.lossy_columns(schema):
            raise ValueError(
                f"protected columns must be text in the target: {', '.join(non_string_columns)}"
            )

    def _not_text(
        self, dtype: DataType, path: str, is_protected: bool
    ) -> Iterator[str]:
        if is_protected:
            if not isinstance(dtype, StringType):
                yield path.lstrip(".")
        elif isinstance(dtype, StructType):
            for f in dtype:
                yield from self._not_text(
                    f.dataType, f"{path}.{f.name}", f.name in self.names
                )
        elif isinstance(dtype, ArrayType):
            yield from self._not_text(
                dtype.elementType, path + "[]", self._takes_elements(dtype)
            )
        elif isinstance(dtype, MapType):
            yield from self._not_text(dtype.valueType, path + ".*", False)

    def _takes_elements(self, dtype: ArrayType) -> bool:
        return self.arrays and not isinstance(dtype.elementType, NESTED_TYPES)

    def _walk(
        self,
        value: Column,
        dtype: DataType,
        is_protected: bool,
        transform: TextTransform,
    ) -> Column:
        if is_protected:
            return transform(format_as_text(value, dtype))
        if isinstance(dtype, StructType):
            struct_fields = [
                self._walk(
                    value[f.name], f.dataType, f.name in self.names, transform
                ).alias(f.name)
                for f in dtype
            ]
            return when(value.isNotNull(), struct(*struct_fields))
        if isinstance(dtype, ArrayType):
            protect_elements = self._takes_elements(dtype)
            return F.transform(
                value,
                lambda e: self._walk(e, dtype.elementType, protect_elements, transform),
            )
        if isinstance(dtype, MapType):
            return self._walk_map(value, dtype.valueType, transform)
        return value

    def _walk_map(
        self, value: Column, value_type: DataType, transform: TextTransform
    ) -> Column:
        if not self.names:
            return transform_values(
                value, lambda _, v: self._walk(v, value_type, False, transform)
            )
        if not isinstance(value_type, StringType):
            raise ValueError(
                "a map may hold protected names, so its values must be text"
            )
        return transform_values(
            value,
            lambda k, v: when(
                k.cast("string").isin(*self.names), transform(v)
            ).otherwise(v),
        )

    def _change_columns(self, df: DataFrame, transform: TextTransform) -> DataFrame:
        schema_names = set(_iter_field_names(df.schema))
        if None not in schema_names and (
            unmatched := [n for n in self.names if n not in schema_names]
        ):
            raise ValueError(f"protected names match no column: {', '.join(unmatched)}")
        enable_secret_columns(df.sparkSession)
        return df.withColumns(
            {
                f.name: self._walk(
                    named(f.name), f.dataType, f.name in self.names, transform
                )
                for f in df.schema
                if f.name in self.names or isinstance(f.dataType, NESTED_TYPES)
            }
        )

    def encrypt_columns(self, df: DataFrame) -> DataFrame:
        """Encrypt typed rows in a single projection. A name that matches nothing raises
        ``ValueError``, because a misspelt name would leave its column in plaintext."""
        return self._change_columns(df, self.cipher.encrypt)

    def decrypt_columns(self, df: DataFrame) -> DataFrame:
        """Reverse :meth:`encrypt_columns`. Decrypted values are always strings, or null on failure."""
        return self._change_columns(df, self.cipher.decrypt)

    def unencodable_columns(self, df: DataFrame) -> Column:
        """Return the protected string columns the charset cannot encode, comma-separated, or null."""
        failures = [
            when(~self.cipher.can_encrypt(named(name)), name)
            for name in df.columns
            if name in self.names
        ]
        return nullif(concat_ws(",", *failures), lit(""))

    def _encrypt_json(self, value: Column) -> Column:
        quote = lit('"')
        return concat(quote, self.cipher.encrypt(fields.to_text(value)), quote)

    def _decrypt_json(self, value: Column) -> Column:
        plaintext = self.cipher.decrypt(fields.to_text(value))
        return evaluate_once(
            plaintext,
            lambda text: when(
                text.isNotNull(), lowercase_escapes(scalar_to_json(text))
            ),
        )

    @cached_property
    def _sealed_record(self) -> Column:
        names = list(self.names)

        def encrypt_field(name: Column, value: Column) -> Column:
            marked_json = substring_index(value, SEARCHED_MARKER, 1)
            return (
                when(
                    value.endswith(SEARCHED_MARKER),
                    _transform_marked_values(marked_json, self._encrypt_json),
                )
                .when(
                    name.isin(names) | fields.is_container(value),
                    self._encrypt_json(value),
                )
                .otherwise(value)
            )

        return transform_values("record", encrypt_field)

    def encrypt_records(self, df: DataFrame, failures: str | None = None) -> DataFrame:
        """Encrypt a ``record`` column that was parsed with this policy's :attr:`secrets`.

        An object or array that was not scanned for secrets is encrypted whole to prevent leaks.

        :param failures: name of an optional output column listing the fields that became null
            because the charset cannot encode them
        """
        enable_secret_columns(df.sparkSession)
        output_columns = {"record": expr("_sealed")}
        if failures:
            failed_fields_sql = "map_keys(map_filter(record, (k, v) -> v != 'null' AND _sealed[k] IS NULL))"
            output_columns[failures] = expr(
                f"nullif(array_join(sort_array({failed_fields_sql}), ','), '')"
            )
        return (
            df.withColumn("_sealed", self._sealed_record)
            .withColumns(output_columns)
            .drop("_sealed")
        )

    def _change_documents(
        self,
        df: DataFrame,
        column: str,
        transform_text: TextTransform,
        transform_json: TextTransform,
    ) -> DataFrame:
        if not self.names:
            raise ValueError("JSON objects need at least one protected name")
        enable_secret_columns(df.sparkSession)
        body = named(column)
        marked_json = col("_marked")
        is_text = marked_json.isNull()
        is_object = marked_json.startswith("{")
        result = when(is_text, transform_text(body)).when(
            is_object, _transform_marked_values(marked_json, transform_json)
        )
        kind = (
            when(body.isNull(), "missing")
            .when(~is_object, "rejected")
            .when(isnull("result"), "failed")
            .when(is_text, "text")
            .otherwise("object")
        )
        return (
            df.withColumn("_marked", canonical_json(body, self.secrets))
            .withColumn("result", result)
            .withColumn("kind", kind)
            .drop("_marked")
        )

    def encrypt_documents(self, df: DataFrame, column: str) -> DataFrame:
        """Encrypt a string column: JSON objects field by field, and non-JSON text as a whole.

        Adds ``result`` and ``kind`` columns. ``kind`` is "object" or "text" on success. When
        ``result`` is null, it is "missing", "rejected" (JSON that is not an object) or "failed".
        """
        return self._change_documents(
            df, column, self.cipher.encrypt, self._encrypt_json
        )

    def decrypt_documents(self, df: DataFrame, column: str) -> DataFrame:
        """Reverse :meth:`encrypt_documents`. Decrypted values are always JSON strings."""
        return self._change_documents(
            df, column, self.cipher.decrypt, self._decrypt_json
        )
