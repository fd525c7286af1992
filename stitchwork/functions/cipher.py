"""AES-CBC encryption of string columns, in the format that downstream consumers decrypt.

Ciphertext is padded base64 of AES-CBC with PKCS#7 padding and a fixed IV, which is not stored.
Encryption is therefore deterministic. This allows joins without the key, but it also leaks
equality and common prefix blocks, and the ciphertext is not authenticated.
"""

import codecs
import json
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple, Protocol

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aes_decrypt,
    aes_encrypt,
    concat,
    is_valid_utf8,
    length,
    lit,
    regexp_replace,
    substr,
    substring,
    translate,
    try_aes_decrypt,
    when,
)

from stitchwork.functions.encoding import (
    LATIN_1,
    MULTIBYTE_UTF8_PATTERN,
    from_base64,
    from_utf8,
    to_base64,
)
from stitchwork.functions.secrets import enable_secret_columns, secret_column
from stitchwork.functions.text import evaluate_once

BLOCK_BYTES = 16
KEY_BYTES = (16, 24, 32)

_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


def decode_cipher_blocks(ciphertext: Column, at_least: int = 0) -> Column:
    """Decode base64 ciphertext; null unless it is block-aligned with ``at_least`` or more blocks."""

    def validate_length(data: Column) -> Column:
        size = length(data)
        return when((size % BLOCK_BYTES == 0) & (size >= at_least * BLOCK_BYTES), data)

    return evaluate_once(from_base64(ciphertext), validate_length)


class TextCipher(Protocol):
    """Cipher interface used by jobs. Null inputs and values that fail both return null."""

    def encrypt(self, text: Column) -> Column: ...

    def decrypt(self, ciphertext: Column) -> Column: ...


class _CipherConstants(NamedTuple):
    key_mode_and_padding: tuple[Column, Column, Column]
    iv: Column
    sealed_nothing: Column


class _Utf8Codec:
    """Encodes and decodes string columns as UTF-8."""

    def can_encode(self, text: Column) -> Column:
        return is_valid_utf8(text)

    def encode(self, text: Column) -> Column:
        return text.cast("binary")

    def decode(self, data: Column) -> Column:
        return from_utf8(data)

    def readable(self, latin1_text: Column) -> Column:
        sanitized = regexp_replace(
            latin1_text, rf"({MULTIBYTE_UTF8_PATTERN})|[\x00-\x1f\x80-\xff]", "$1"
        )
        return F.encode(sanitized, LATIN_1).cast("string")


class _SingleByteCodec:
    """Encodes and decodes string columns in a single-byte charset that extends ASCII."""

    def __init__(self, name: str):
        decoder_cls = codecs.getincrementaldecoder(name)
        decoding_table = [
            decoder_cls("replace").decode(bytes([code])) for code in range(256)
        ]
        if (
            decoding_table[:128] != [chr(code) for code in range(128)]
            or "" in decoding_table
        ):
            raise ValueError(
                f"charset {name!r} is neither UTF-8 nor a one-byte extension of ASCII"
            )
        non_ascii = enumerate(decoding_table[128:], 128)
        char_map = {
            chr(code): char for code, char in non_ascii if char != _REPLACEMENT_CHAR
        }
        self._octets = "".join(char_map)
        self._letters = "".join(char_map.values())

    def _letters_of(self, latin1_text: Column) -> Column:
        return translate(latin1_text, self._octets, self._letters)

    def can_encode(self, text: Column) -> Column:
        return ~text.rlike(rf"[^\x00-\x7f{self._letters}]")

    def encode(self, text: Column) -> Column:
        latin1_text = translate(text, self._letters, self._octets)
        return F.encode(when(self.can_encode(text), latin1_text), LATIN_1)

    def decode(self, data: Column) -> Column:
        unmapped_pattern = rf"[^\x00-\x7f{self._octets}]"
        valid_text = evaluate_once(
            F.decode(data, LATIN_1),
            lambda text: when(~text.rlike(unmapped_pattern), text),
        )
        return self._letters_of(valid_text)

    def readable(self, latin1_text: Column) -> Column:
        return self._letters_of(
            regexp_replace(latin1_text, rf"[^\x20-\x7f{self._octets}]", "")
        )


def _get_codec(name: str) -> _Utf8Codec | _SingleByteCodec:
    try:
        "a".encode(name)
    except LookupError:
        raise ValueError(f"unknown charset {name!r}") from None
    return (
        _Utf8Codec() if codecs.lookup(name).name == "utf-8" else _SingleByteCodec(name)
    )


@dataclass(frozen=True)
class Cipher:
    """AES-CBC cipher. The key, IV and plaintext charset are validated on construction."""

    key: bytes = field(repr=False)
    iv: bytes = field(repr=False)
    charset: str = "utf-8"

    def __post_init__(self):
        if not (isinstance(self.key, bytes) and isinstance(self.iv, bytes)):
            raise TypeError("the key and the IV must be bytes")
        if len(self.key) not in KEY_BYTES:
            raise ValueError(
                f"the key must have 16, 24 or 32 bytes, not {len(self.key)}"
            )
        if len(self.iv) != BLOCK_BYTES:
            raise ValueError(f"the IV must have 16 bytes, not {len(self.iv)}")
        _get_codec(self.charset)

    @classmethod
    def from_secret(cls, secret: str, charset: str = "utf-8") -> "Cipher":
        """Create a cipher from ``{"key": ..., "iv": ...}``. Errors never expose the secret."""
        _get_codec(charset)
        try:
            parsed = json.loads(secret)
        except ValueError:
            parsed = None
        if not isinstance(parsed, dict):
            raise ValueError("the secret must be a JSON object")
        for name in ("key", "iv"):
            value = parsed.get(name)
            if not isinstance(value, str):
                raise ValueError(f"the secret has no text member {name!r}")
            if value.encode(charset, "ignore").decode(charset) != value:
                raise ValueError(
                    f"the secret's member {name!r} cannot be written in {charset}"
                )
        return cls(parsed["key"].encode(charset), parsed["iv"].encode(charset), charset)

    @cached_property
    def _constants(self) -> _CipherConstants:
        aes_args = (secret_column(self.key), lit("CBC"), lit("PKCS"))
        iv = secret_column(self.iv)
        return _CipherConstants(aes_args, iv, aes_encrypt(lit(b""), *aes_args, iv))

    def _in_plan(self) -> _CipherConstants:
        enable_secret_columns(SparkSession.active())
        return self._constants

    def can_encrypt(self, text: Column) -> Column:
        """Check whether the text can be encoded in the charset. Null input returns null."""
        return _get_codec(self.charset).can_encode(text)

    def encrypt(self, text: Column) -> Column:
        """Encrypt the text as is. Returns null if it cannot be encoded in the charset."""
        aes_args, iv, _ = self._in_plan()
        iv_and_blocks = aes_encrypt(
            _get_codec(self.charset).encode(text), *aes_args, iv
        )
        return to_base64(substr(iv_and_blocks, lit(BLOCK_BYTES + 1)))

    def decrypt(self, ciphertext: Column) -> Column:
        """Decrypt on a best-effort basis. Returns null unless the input is block-aligned base64.

        Invalid padding is tolerated. Bytes that are invalid in the charset are stripped, as are
        control characters, which include all padding bytes.
        """
        aes_args, iv, encrypted_empty = self._in_plan()
        # Spark requires valid padding. Appending two blocks (an IV and an encrypted empty value)
        # guarantees it; they decrypt to one garbage block, which is then truncated.
        decrypted = aes_decrypt(
            concat(iv, decode_cipher_blocks(ciphertext), encrypted_empty), *aes_args
        )
        plaintext = evaluate_once(
            decrypted, lambda data: substring(data, 1, length(data) - BLOCK_BYTES)
        )
        return _get_codec(self.charset).readable(F.decode(plaintext, LATIN_1))

    def decrypt_exactly(self, blocks: Column) -> Column:
        """Strictly decrypt one or more blocks. Returns null on invalid padding or encoding."""
        aes_args, iv, _ = self._in_plan()
        return _get_codec(self.charset).decode(
            try_aes_decrypt(concat(iv, blocks), *aes_args)
        )
