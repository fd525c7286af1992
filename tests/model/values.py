"""Reference implementations for decoding, parsing, encrypting and casting payloads and values."""

import base64
import json
import math
import string
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal

import numpy as np
import regex

from tests.model import aes

KEY, IV = b"0123456789abcdef", b"fedcba9876543210"
PERSONAL = {
    "names",
    "documentNumber",
    "email",
    "parternalLastName",
    "maternalLastName",
    "cellPhone",
}
INVALID = object()

_SPACES = "".join(regex.findall(r"\p{White_Space}", "".join(map(chr, range(0x3100)))))
_SYMBOLS = set(string.ascii_letters + string.digits + "+/=")


def trim(text):
    return text.strip(_SPACES)


def is_blank(value):
    return (
        value is None
        or isinstance(value, str)
        and trim(value).lower() in {"", "none", "null"}
    )


def is_empty(value):
    return value is None or value == "" or value == "null"


def unbase64(text):
    base64_chars = "".join(char for char in text if char in _SYMBOLS)
    unpadded = base64_chars.removesuffix("=").removesuffix("=")
    if text.isascii() and len(base64_chars) % 4 == 0 and "=" not in unpadded:
        return base64.b64decode(base64_chars)
    return None


def decode_utf8(data):
    text = (data or b"").decode("utf-8", "ignore")
    return text if text.encode() == data else None


def decode(payload, tolerant=False):
    text = decode_utf8(payload)
    if tolerant and payload is not None:
        payload = payload.removeprefix("\N{BYTE ORDER MARK}".encode())
        text = (
            payload.decode("latin-1")
            if decode_utf8(payload) is None
            else decode_utf8(payload)
        )
    if text is not None and trim(text)[:1] == "{":
        return "plain", text
    if tolerant and text is not None:
        text = text.translate(str.maketrans("-_", "+/"))
        text += "=" * (-sum(char in _SYMBOLS for char in text) % 4)
    decoded = None if text is None else decode_utf8(unbase64(text))
    return "undecodable" if decoded is None else "base64", decoded


def repair(text, tolerant=False):
    rules = [("NULL", "null"), ("None", "null"), ("NaN", "null"), ("\n", "")]
    rules += [
        (rf",\p{{White_Space}}*\{bracket}", bracket)
        for bracket in ("}]" if tolerant else "}")
    ]
    for pattern, replacement in rules:
        text = regex.sub(pattern, replacement, text)
    return text


def parse(text):
    try:
        return json.JSONDecoder(parse_float=Decimal, parse_constant=int).decode(text)
    except (ValueError, TypeError):
        return INVALID


def json_type(value):
    type_names = {
        bool: "boolean",
        str: "string",
        list: "array",
        dict: "object",
        type(None): "null",
    }
    return type_names.get(type(value), "number")


def canonical(value):
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{canonical(k)}:{canonical(value[k])}" for k in sorted(value))
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(canonical, value)) + "]"
    if isinstance(value, Decimal | float):
        return np.format_float_positional(float(value), trim="0")
    return json.dumps(value, ensure_ascii=False)


def text_form(value):
    if isinstance(value, bool | date):
        return str(value)
    return value if value is None or isinstance(value, str) else canonical(value)


def judge(payload, key_field="quoteId", tolerant=False):
    """Parse and validate a payload, returning (record, key, rejection reason)."""
    text = decode(payload, tolerant)[1]
    value = INVALID if text is None else parse(repair(text, tolerant))
    if value is INVALID:
        return None, None, "undecodable"
    record = parse(value) if isinstance(value, str) else value
    if not isinstance(record, dict):
        return None, None, "not_object"
    key = text_form(record.get(key_field))
    if key is None:
        return record, key, "no_key"
    if key in {"", "null", "Null", "NONE", "None"}:
        return record, key, "placeholder_key"
    return record, key, "unconvertible_key" if is_blank(key) else None


def encrypt(value, key=KEY, iv=IV, charset="utf-8"):
    if value is None:
        return None
    data = text_form(value).encode(charset)
    padding = 16 - len(data) % 16
    return base64.b64encode(
        aes.encrypt_blocks(data + bytes([padding]) * padding, key, iv)
    ).decode()


def blocks(text):
    data = None if text is None else unbase64(text)
    return data if data is not None and len(data) % 16 == 0 else None


def decrypt(value):
    ciphertext = blocks(text_form(value))
    if ciphertext is None:
        return None
    plaintext = aes.decrypt_blocks(ciphertext, KEY, IV).decode("utf-8", "ignore")
    return "".join(char for char in plaintext if char >= " ")


def try_decrypt(text):
    if not (ciphertext := blocks(text)):
        return None
    plaintext = aes.decrypt_blocks(ciphertext, KEY, IV)
    padding = plaintext[-1]
    return (
        decode_utf8(plaintext[:-padding])
        if 0 < padding <= 16 and len(set(plaintext[-padding:])) == 1
        else None
    )


def protect(value, change=encrypt, names=PERSONAL, in_array=False):
    if isinstance(value, dict):
        return {
            name: (
                change(item)
                if name in names and item is not None
                else protect(item, change, names)
            )
            for name, item in value.items()
        }
    if isinstance(value, list):
        return [protect(item, change, names, True) for item in value]
    return change(value) if in_array and value is not None else value


def _parse_number(value):
    """Return the exact Decimal (None if invalid) and whether it was an integer literal."""
    if isinstance(value, int | Decimal):
        return Decimal(value), isinstance(value, int)
    if not isinstance(value, str) or not regex.fullmatch("[!-~]+", text := trim(value)):
        return None, False
    try:
        float(text)
    except ValueError:
        return None, False
    number = Context(prec=len(text), traps=[]).create_decimal(text.replace("_", ""))
    return number, not set(text) - set("+-_0123456789")


def to_integer(value):
    number, is_integer_literal = _parse_number(value)
    if number is None or not math.isfinite(number):
        return None
    result = int(number) if is_integer_literal else math.trunc(float(number))
    return result if -(2**63) <= result < 2**63 else None


def to_double(value):
    number = _parse_number(value)[0]
    return None if number is None else float(number)


def to_decimal(value):
    number = _parse_number(value)[0]
    if number is None:
        return None
    rounded = number.quantize(
        Decimal("1e-9"), ROUND_HALF_UP, Context(prec=38, traps=[])
    )
    return rounded if rounded.is_finite() else None


def to_boolean(value):
    if is_blank(value):
        return None
    return (
        value.lower() in {"true", "1", "yes", "si", "sí"}
        if type(value) is str
        else bool(value)
    )


def to_text(value):
    return None if is_blank(value) else text_form(value)


def _parse_date(text):
    for separator in "-/":
        parts = text.split(separator)
        if len(parts) == 3 and all(part.isascii() and part.isdigit() for part in parts):
            year, month, day = parts if len(parts[0]) == 4 else reversed(parts)
            if len(year) == 4 and len(month) <= 2 and len(day) <= 2:
                return _build_datetime(year, month, day)
    return None


def _build_datetime(*parts, fraction=None):
    try:
        timestamp = datetime(*(int(part or 0) for part in parts))
    except ValueError:
        return None
    return timestamp.replace(microsecond=int((fraction or "").ljust(6, "0")[:6]))


def to_date(value):
    parsed = (
        _parse_date(regex.split("[T ]", value)[0]) if isinstance(value, str) else None
    )
    return parsed and parsed.date()


_ISO = regex.compile(
    r"(?a)(\d{4})(?P<dash>-?)(\d\d)(?P=dash)(\d\d)"
    r"(?:[T ](\d\d)(?:(?P<colon>:?)(\d\d)(?:(?P=colon)(\d\d)(?:[.,](\d+))?)?)?"
    r"(?:Z|([+-])(\d\d)(?::?(\d\d))?)?)?"
)
_LOOSE = regex.compile(
    r"(?a)(\d{4})-(\d\d?)-(\d\d?)([T ])(\d\d?):(\d\d?):(\d\d?)(?:\.(\d{1,6}))?"
)


def _parse_datetime_and_offset(value):
    text = trim(text_form(value) or "")
    if match := _ISO.fullmatch(text):
        fraction, sign, hours, minutes = match.group(9, 10, 11, 12)
        offset = timedelta(hours=int(hours or 0), minutes=int(minutes or 0))
        if int(hours or 0) > 23 or int(minutes or 0) > 59:
            return None, None
        local_time = _build_datetime(*match.group(1, 3, 4, 5, 7, 8), fraction=fraction)
        return local_time, -offset if sign == "-" else offset
    if (match := _LOOSE.fullmatch(text)) and (match[4] == "T" or not match[8]):
        return (
            _build_datetime(*match.group(1, 2, 3, 5, 6, 7), fraction=match[8]),
            timedelta(),
        )
    return _parse_date(text), timedelta()


def to_wall_time(value):
    return _parse_datetime_and_offset(value)[0]


def to_instant(value):
    local_time, offset = _parse_datetime_and_offset(value)
    return local_time and (local_time - offset).replace(tzinfo=UTC)


def to_bytes(value):
    return None if is_blank(value) else text_form(value).encode()


def to_holder(value):
    if isinstance(value, dict):
        return {name: to_text(value.get(name)) for name in ("email", "city")}
    return None


def to_texts(value):
    return list(map(to_text, value)) if isinstance(value, list) else None


def cast_to_column_type(value, column):
    if column["field_mode"] == "REPEATED":
        return to_texts(value)
    converters = {
        "INTEGER": to_integer,
        "FLOAT": to_double,
        "NUMERIC": to_decimal,
        "BIGNUMERIC": to_decimal,
        "BOOLEAN": to_boolean,
        "DATE": to_date,
        "TIMESTAMP": to_instant,
        "DATETIME": to_wall_time,
        "RECORD": to_holder,
    }
    return converters.get(column["field_type"], to_text)(value)
