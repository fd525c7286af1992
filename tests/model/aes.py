"""Reference AES-CBC based on FIPS 197, used to verify ciphertext independently of Spark."""

from functools import cache, reduce
from operator import xor


@cache
def _gf_multiply(a, b):
    product = 0
    while b:
        product ^= a if b & 1 else 0
        a = (a << 1) ^ (0x11B if a & 0x80 else 0)
        b = b >> 1
    return product


def _sub_byte(byte):
    inverse = next(
        (candidate for candidate in range(256) if _gf_multiply(byte, candidate) == 1), 0
    )
    return reduce(
        xor, ((inverse << n | inverse >> 8 - n) & 0xFF for n in range(5)), 0x63
    )


_SBOX = bytes(map(_sub_byte, range(256)))
_INV_SBOX = bytes(map(_SBOX.index, range(256)))


def _xor_bytes(a, b):
    return bytes(map(xor, a, b))


@cache
def _expand_key(key):
    num_key_words = len(key) // 4
    words = [key[i : i + 4] for i in range(0, len(key), 4)]
    round_constant = 1
    for i in range(num_key_words, 4 * (num_key_words + 7)):
        word = words[-1]
        if i % num_key_words == 0:
            word = _xor_bytes(
                (word[1:] + word[:1]).translate(_SBOX), [round_constant, 0, 0, 0]
            )
            round_constant = _gf_multiply(round_constant, 2)
        elif num_key_words == 8 and i % num_key_words == 4:
            word = word.translate(_SBOX)
        words.append(_xor_bytes(words[i - num_key_words], word))
    return [b"".join(words[i : i + 4]) for i in range(0, len(words), 4)]


def _mix_columns(state, coefficients):
    return bytes(
        reduce(
            xor,
            (
                _gf_multiply(state[i - i % 4 + (i + n) % 4], coefficients[n])
                for n in range(4)
            ),
        )
        for i in range(16)
    )


def _encrypt_block(state, key):
    first_key, *middle_keys, last_key = _expand_key(key)
    state = _xor_bytes(state, first_key)
    for round_key in middle_keys:
        state = _xor_bytes(
            _mix_columns([_SBOX[state[i * 5 % 16]] for i in range(16)], (2, 3, 1, 1)),
            round_key,
        )
    return _xor_bytes([_SBOX[state[i * 5 % 16]] for i in range(16)], last_key)


def _decrypt_block(state, key):
    first_key, *middle_keys, last_key = _expand_key(key)
    state = _xor_bytes(state, last_key)
    for round_key in reversed(middle_keys):
        state = _mix_columns(
            _xor_bytes([_INV_SBOX[state[i * 13 % 16]] for i in range(16)], round_key),
            (14, 11, 13, 9),
        )
    return _xor_bytes([_INV_SBOX[state[i * 13 % 16]] for i in range(16)], first_key)


@cache
def encrypt_blocks(data, key, iv):
    chain = [iv]
    for i in range(0, len(data), 16):
        chain.append(_encrypt_block(_xor_bytes(data[i : i + 16], chain[-1]), key))
    return b"".join(chain[1:])


@cache
def seal_gcm(data, key, nonce):
    """Return the AES-GCM ciphertext and tag (NIST SP 800-38D), without associated data."""

    def encrypt_block(block):
        return encrypt_blocks(block, key, bytes(16))[:16]

    def gf128_multiply(x, y):
        product = 0
        for bit in reversed(range(128)):
            product ^= y * (x >> bit & 1)
            y = y >> 1 ^ (0xE1 << 120) * (y & 1)
        return product

    keystream = b"".join(
        encrypt_block(nonce + counter.to_bytes(4))
        for counter in range(1, len(data) // 16 + 3)
    )
    ciphertext = bytes(a ^ b for a, b in zip(data, keystream[16:]))
    ghash_input = (
        ciphertext + bytes(-len(ciphertext) % 16) + (8 * len(ciphertext)).to_bytes(16)
    )
    tag = 0
    hash_subkey = int.from_bytes(encrypt_block(bytes(16)))
    for start in range(0, len(ghash_input), 16):
        tag = gf128_multiply(
            tag ^ int.from_bytes(ghash_input[start : start + 16]), hash_subkey
        )
    return ciphertext + (tag ^ int.from_bytes(keystream[:16])).to_bytes(16)


def decrypt_blocks(data, key, iv):
    chain = iv + data
    return b"".join(
        _xor_bytes(_decrypt_block(data[i : i + 16], key), chain[i : i + 16])
        for i in range(0, len(data), 16)
    )
