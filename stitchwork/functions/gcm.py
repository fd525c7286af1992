"""Authenticated encryption for targets whose consumers do not need the AES-CBC format."""

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    aes_encrypt,
    concat,
    lit,
    sha2,
    substring,
    try_aes_decrypt,
    unhex,
)

from stitchwork.functions.cipher import KEY_BYTES
from stitchwork.functions.encoding import from_base64, from_utf8, to_base64
from stitchwork.functions.secrets import enable_secret_columns, secret_column
from stitchwork.functions.text import evaluate_once

_NONCE_BYTES = 12
# SHA-256 block size, and the HMAC inner and outer pads (RFC 2104).
_HASH_BLOCK_BYTES = 64
_HMAC_PADS = (0x36, 0x5C)


@dataclass(frozen=True)
class GcmCipher:
    """AES-GCM cipher for UTF-8 text. Output is base64 of the nonce, encrypted bytes and tag.

    The nonce is the truncated HMAC-SHA-256 of the plaintext, so encryption is deterministic and
    encrypted columns can still be used as join keys.
    """

    key: bytes = field(repr=False)
    nonce_key: bytes = field(repr=False)

    def __post_init__(self):
        if (
            len(self.key) not in KEY_BYTES
            or not 0 < len(self.nonce_key) <= _HASH_BLOCK_BYTES
        ):
            raise ValueError(
                "the key must have 16, 24 or 32 bytes, and the nonce key 1 to 64"
            )

    @cached_property
    def _secrets(self) -> list[Column]:
        key_block = self.nonce_key.ljust(_HASH_BLOCK_BYTES, b"\0")
        hmac_keys = [bytes(byte ^ pad for byte in key_block) for pad in _HMAC_PADS]
        return [secret_column(value) for value in (self.key, *hmac_keys)]

    def encrypt(self, text: Column) -> Column:
        enable_secret_columns(SparkSession.active())
        key, *hmac_keys = self._secrets

        def encrypt_bytes(plaintext: Column) -> Column:
            digest = plaintext
            for hmac_key in hmac_keys:
                digest = unhex(sha2(concat(hmac_key, digest), 256))
            return aes_encrypt(
                plaintext, key, lit("GCM"), iv=substring(digest, 1, _NONCE_BYTES)
            )

        return to_base64(evaluate_once(text.cast("binary"), encrypt_bytes))

    def decrypt(self, ciphertext: Column) -> Column:
        """Return the plaintext, or null if the ciphertext was tampered with or the key is wrong."""
        enable_secret_columns(SparkSession.active())
        return from_utf8(
            try_aes_decrypt(from_base64(ciphertext), self._secrets[0], lit("GCM"))
        )
