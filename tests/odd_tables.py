"""Generate small input tables with a high proportion of edge cases.

All data is synthetic, including the PII, the encryption key, and the deliberately malformed
payloads and ciphertext. One hot key holds a third of the rows, and timestamps fall on and
around every time boundary.
"""

import base64
import json
import random
from datetime import date, timedelta
from decimal import Decimal

import pyarrow.parquet as pq

from stitchwork.plans.dataset import SCHEMAS
from tests.helpers import make_arrow_table, time_at
from tests.model import aes
from tests.model import values as v
from tests.model.tables import PII_COLUMNS

SECONDS_PER_DAY = 86_400
MICROSECOND = 1e-6

BLANK_STRINGS = [
    "",
    "null",
    " ",
    "none",
    " Null ",
    "\t",
    "\xa0",
    "NONE",
    " null\n",
    "\x0b",
]
TEXT_SAMPLES = [
    *(
        "ana@example.com",
        "Muñoz",
        "a\tb",
        "Nonesuch",
        "None",
        "NaN",
        "NaNone",
        "x,}",
        "x, ]",
    ),
    *(
        'say "hi"',
        "back\\slash",
        "\\u001F",
        "\x1f\x01\x02",
        "\x00",
        "🔑 k",
        "é",
        "Łuk",
    ),
    *("�", "[1]", '{"a":1}', "long " * 30, "long " * 30 + "tail", "True", "/", "\x7f"),
]
NUMERIC_STRINGS = [
    *(
        "0",
        "-0",
        "7",
        " 7 ",
        "+31",
        "007",
        "12.9",
        "-12.9",
        "1e3",
        "1E-2",
        ".5",
        "5.",
        "1_000",
    ),
    *(
        "1__0",
        "_4",
        "1_000.5_0",
        "1,5",
        "1d",
        "0x1F",
        "0x1p3",
        "inf",
        "-Infinity",
        "+nan",
        "٣",
    ),
    *(
        "9007199254740993",
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775809",
    ),
    *(
        "9223372036854775807.0",
        "-9223372036854775808.0",
        "1e40",
        "1e400",
        "1e-400",
        "0e99",
        ".",
    ),
    *(
        "0.0000000005",
        "-12.3456789015",
        "99999999999999999999999999999.9999999995",
        "1 200",
    ),
]
BOOLEAN_STRINGS = [
    "TRUE",
    "1",
    "yes",
    "Sí",
    "SI",
    "sí",
    "no",
    "t",
    " true",
    "2",
    "false",
]
DATETIME_STRINGS = [
    *(
        "2024-3-5",
        "05-03-2024",
        "5/3/2024",
        "2024/03/05",
        "31/02/2024",
        "20240305",
        "2024/3-5",
    ),
    *(
        "2024-03-05T23:00:00-03:00",
        "2024-09-08 00:30:00",
        "20240409T235919Z",
        "2024-04-09T23",
    ),
    *(
        "2024-04-05T23:59:59.9999999+05:30",
        "2024-04-09 2357+02",
        "2024-4-9T3:5:7.25",
        "2024-W10",
    ),
    *(
        "2024-4-9 3:5:7.25",
        "2024-4-9 3:5:7",
        " 2024-04-09T23:59:54Z\t",
        "2024-01-01T24:00",
        "2024",
    ),
    *(
        "2024-01-01T10:00:60",
        "2024-01-01T10:00+23:59",
        "2024-01-01T10:00+24:00",
        "0000-01-01",
    ),
    *(
        "1582-10-10",
        "0001-01-02",
        "9999-12-30",
        "10:00:00",
        "05/03/2024 10:00:00",
        "2024-03-05Z",
    ),
    *("2024-03-05\n", "2024-03-05t10:00", "2024-02-29T00:00-0030", "2023-02-29"),
]
JSON_LITERALS = [
    *(
        "null",
        "NULL",
        "None",
        "NaN",
        "true",
        "false",
        "0",
        "-0",
        "0.0",
        "-0.0",
        "1.50",
        "1e3",
    ),
    *(
        "2e23",
        "1E-7",
        "12345678.5",
        "20240305",
        "1712311200",
        "9007199254740993",
        "1" * 45,
    ),
    *(
        "12345678901.123456789",
        "0.1000000000000000055",
        "[]",
        "{}",
        "[1]",
        '["",null,"none"]',
    ),
    *(
        '[["a"],[true,2.50]]',
        '[{"email":"x","age":3}]',
        '{"email":{"b":[1],"a":null},"city":1.0}',
    ),
    *(
        '{"city":" ","Email":"x","email":""}',
        '{"\\ud83d\\udd11":1,"\\uff5e":[2],"a\\u001f":3}',
    ),
    *('{"a":1,"a":{"names":false}}', '"\\u004eone"', '{"k":' * 40 + "[1e0]" + "}" * 40),
]
FIELD_SAMPLES = {
    **dict.fromkeys(
        ["requestNumber", "age", "score", "premium", "discountRate"], NUMERIC_STRINGS
    ),
    **dict.fromkeys(["installments", "accepted", "paperless"], BOOLEAN_STRINGS),
    **dict.fromkeys(
        ["birthDate", "coverStart", "createdAt", "localAt", "timestamp"],
        DATETIME_STRINGS,
    ),
    **dict.fromkeys(sorted(v.PERSONAL), TEXT_SAMPLES),
    **dict.fromkeys(
        ["product", "callTime", "token", "campaign", "event", "holder", "tags"],
        TEXT_SAMPLES,
    ),
    **dict.fromkeys(
        ["Email", "contact.email", "", "isNone", 'quo"te`', "🔑", "～"], TEXT_SAMPLES
    ),
}
UNIFORM_FIELDS = {
    "flag": "true",
    "count": "3",
    "rate": "0.5",
    "day": '"5/3/2024"',
    "box": "[]",
}
QUOTE_IDS = ["q1", "Q1", " q1", "q2", "q3", "7", "ñ", "🔑", "～"]
TARGET_SCHEMAS = {
    "quotes": "quoteId:STRING:REQUIRED age:INTEGER email:STRING holder:RECORD token:BYTES "
    "tags:STRING:REPEATED birthDate:DATE localAt:DATETIME processDatetime:DATETIME",
    "contacts/eu": "email:STRING:REQUIRED accepted:BOOLEAN:REQUIRED cellphone:STRING "
    "contact.email:GEOGRAPHY event:STRING timestamp:TIMESTAMP createdAt:TIMESTAMP",
    "pricing": "premium:BIGNUMERIC:REQUIRED age:FLOAT score:NUMERIC holder:RECORD:REPEATED",
}
FIELD_RULES = [
    ("mixed", "decrypt", "\xa0email\t", None),
    ("mixed", "decrypt", "quote_id", "encrypt"),
    ("twice", "encrypt", "cell_phone", "decrypt"),
    ("twice", "encrypt", "cell_phone ", None),
    ("own action", None, "product", "decrypt"),
    ("no name", "encrypt", None, None),
    ("not text", "encrypt", "age", None),
    ("wrong action", "encrypt", "email", ""),
    ("wrong action", "encrypt", "email", None),
]


def generate_delivery_times(rng, count):
    """Generate delivery bursts around the midnight cutoffs where jobs stop, drain or change."""
    gaps = [
        0,
        MICROSECOND,
        1,
        45,
        60,
        119,
        180,
        300 - MICROSECOND,
        300,
        300 + MICROSECOND,
        420,
        600,
        720,
        720 + MICROSECOND,
    ]
    delays = [
        0,
        0,
        0,
        1,
        30,
        180,
        180 + MICROSECOND,
        300 - MICROSECOND,
        300,
        350,
        420,
        420 + MICROSECOND,
        720,
        SECONDS_PER_DAY,
    ]
    time_offsets, rows = {}, []
    for seq in rng.sample(range(count), count):
        key = rng.choices(
            ["hot", rng.choice(QUOTE_IDS), rng.choice([*BLANK_STRINGS, None])],
            [4, 7, 1],
        )[0]
        day = rng.choice([2, 3, 4, 7])
        time_offsets[key, day] = time_offsets.get(
            (key, day), day * SECONDS_PER_DAY - 1500
        ) + rng.choice(gaps)
        event_time = time_at(time_offsets[key, day])
        arrival_time = event_time + timedelta(seconds=rng.choice(delays))
        rows.append(
            {
                "seq": seq,
                "quote_id": key,
                "event_time": event_time,
                "arrival_time": arrival_time,
            }
        )
    return rows


def _random_payload(rng, key):
    key_literals = [key] * (key == "7") + [json.dumps(key)]
    members = [] if key is None else [("quoteId", rng.choice(key_literals))]
    if rng.random() < 0.5:
        members.append(
            ("requestNumber", rng.choice(["7", '"7"', '"7.0"', "true", '"True"']))
        )
    for name in rng.choices(list(FIELD_SAMPLES), k=rng.randrange(9)):
        text = json.dumps(
            rng.choice(FIELD_SAMPLES[name] + BLANK_STRINGS),
            ensure_ascii=rng.random() < 0.5,
        )
        is_literal = rng.random() < (0.9 if name in ("holder", "tags") else 0.3)
        members.append((name, rng.choice(JSON_LITERALS) if is_literal else text))
    members += rng.sample(sorted(UNIFORM_FIELDS.items()), rng.randrange(2))
    text = (
        "{" + ",".join(f"{json.dumps(name)}:{value}" for name, value in members) + "}"
    )
    data = text.encode()
    encoded = base64.b64encode(text.encode())
    parseable = [
        data,
        data,
        encoded,
        base64.encodebytes(data),
        b" \r\n" + data[:-1] + b",\n\xc2\xa0}",
    ]
    parseable.append(base64.b64encode(json.dumps(text).encode()))
    malformed = [
        *(
            None,
            b"",
            data[:-1],
            data + b" x",
            data + b"]",
            data.replace(b'"', b"'"),
            b"\xffA",
        ),
        *(
            b"\xef\xbb\xbf" + data,
            b"\xc2\xa0" + data,
            data[:-1] + b',"a":"\xf1"}',
            encoded + b"=A",
        ),
        *(
            data[:-1] + b',"a":[1, ]}',
            data[:-1] + b',"a":Infinity}',
            data[:-1] + b',"a":"\t"}',
        ),
        *(
            base64.urlsafe_b64encode(data).rstrip(b"="),
            base64.b64encode(encoded),
            "é".encode(),
        ),
        *map(base64.b64encode, [b"[1,2]", b"null", b'"text"', b'"[1]"', b"{\xff}"]),
    ]
    return rng.choice(parseable if rng.random() < 0.85 else malformed)


def messages(rng, count):
    attribute_values = ["web", "app", "", "null", None, " ", 'a"\x1f']
    rows = []
    for row in generate_delivery_times(rng, count):
        names = rng.sample(["channel", "Channel", "version"], rng.randrange(4))
        attributes = (
            [(name, rng.choice(attribute_values)) for name in names]
            if rng.random() < 0.9
            else None
        )
        payload = _random_payload(rng, row.pop("quote_id"))
        rows.append(
            {
                **row,
                "message_id": row["seq"] // 2,
                "attributes": attributes,
                "payload": payload,
            }
        )
    for seq, row in enumerate(rng.choices(rows, k=count // 8), count):
        redelivery_time = row["arrival_time"] + timedelta(
            seconds=rng.choice([0, 60, 420])
        )
        rows.append(
            row | {"seq": rng.choice([seq, -seq]), "arrival_time": redelivery_time}
        )
    return rows


def events(rng, count):
    samples = {
        "product": ["auto", "home", "Auto"],
        **dict.fromkeys([*PII_COLUMNS, "campaign"], TEXT_SAMPLES),
        **dict.fromkeys(["age", "score", "premium"], NUMERIC_STRINGS),
        **dict.fromkeys(["birth_date", "created_at"], DATETIME_STRINGS),
        "accepted": BOOLEAN_STRINGS,
    }
    event_names = [
        "start",
        "identify",
        "contact",
        "details",
        "price",
        "decide",
        "ping",
        "Start",
        None,
    ]
    rows = generate_delivery_times(rng, count)
    for row in rows:
        row["event_name"] = rng.choice(event_names)
        row |= {
            name: rng.choice(samples[name] * 2 + BLANK_STRINGS)
            for name in rng.sample(list(samples), 5)
        }
    return rows + rng.choices(rows, k=count // 8) + rows[:1] * 20


def _random_ciphertext(rng, text):
    ciphertext = v.encrypt(text)
    edge_cases = [
        *(
            None,
            text,
            ciphertext[:-3],
            ciphertext[4:],
            ciphertext + "\r\n",
            "é" + ciphertext,
            "====",
            "...",
            *BLANK_STRINGS,
        ),
        base64.b64encode(
            aes.encrypt_blocks(b"zero padded".ljust(16, b"\0"), v.KEY, v.IV)
        ).decode(),
        *(
            v.encrypt("Muñoz", charset="latin-1"),
            v.encrypt(text, key=b"a lost 16B key!!"),
        ),
    ]
    return ciphertext if rng.random() < 0.7 else rng.choice(edge_cases)


def _random_identifier(rng):
    return "agent@example.com" if rng.random() < 0.03 else f"id-{rng.randrange(600)}"


def stored_quotes(rng):
    rows = []
    for row_id in range(300):
        session_end = time_at(-SECONDS_PER_DAY * rng.randrange(1, 20))
        pii_values = {
            name: _random_ciphertext(rng, rng.choice(TEXT_SAMPLES + BLANK_STRINGS))
            for name in PII_COLUMNS[:3]
        }
        pii_values |= {
            name: _random_ciphertext(rng, _random_identifier(rng))
            for name in rng.sample(PII_COLUMNS[3:], 2)
        }
        row = {
            "row_id": row_id,
            "quote_id": rng.choice(
                [
                    "hot",
                    rng.choice(QUOTE_IDS + BLANK_STRINGS),
                    f"s{row_id}",
                    f"s{row_id}",
                ]
            ),
            "session_start": session_end - timedelta(seconds=rng.randrange(300, 900)),
            "session_end": session_end,
            "product": rng.choice(["auto", "home", None, *BLANK_STRINGS[:4]]),
            "age": rng.choice([None, 0, -1, 40, 2**63 - 1]),
            "score": rng.choice(
                [None, 0.0, -0.0, 0.25, 1e-7, 2e23, float("nan"), float("-inf")]
            ),
            "premium": rng.choice([None, Decimal(0), Decimal("99.5")]),
            "accepted": rng.choice([None, True, False]),
            "birth_date": rng.choice([None, date(1990, 1, 2), date(987, 6, 5)]),
            "created_at": rng.choice([None, session_end]),
            "process_datetime": session_end.replace(tzinfo=None),
        }
        rows.append(row | pii_values)
    return rows + rng.choices(rows, k=30)


def generate_applications(rng):
    def choose_or_null(*choices):
        return rng.choice([None, *choices, *choices])

    def make_array(make_element):
        return choose_or_null([make_element() for _ in range(rng.randrange(4))])

    def make_person():
        return {
            "given_names": choose_or_null(*TEXT_SAMPLES, ""),
            "email": choose_or_null(*TEXT_SAMPLES),
            "age": choose_or_null(0, -5, 41),
        }

    for application_id in range(80):
        address = choose_or_null(
            {"street": choose_or_null(*TEXT_SAMPLES), "city": choose_or_null("A")}
        )
        contact = choose_or_null(
            {
                "email": choose_or_null(*BLANK_STRINGS),
                "best_time": choose_or_null("noon"),
            }
        )
        yield {
            "application_id": application_id,
            "holder": choose_or_null(
                {**make_person(), "address": address, "contact": contact}
            ),
            "people": make_array(
                lambda: choose_or_null(
                    {**make_person(), "relation": choose_or_null("child")}, {}
                )
            ),
            "tags": make_array(lambda: choose_or_null(*TEXT_SAMPLES, *BLANK_STRINGS)),
            "consents": make_array(lambda: choose_or_null(True, False)),
            "rates": make_array(
                lambda: choose_or_null(
                    1.0, 12345678.5, 2.0**-44, 1e22, float("inf"), -0.0
                )
            ),
            "payment_plans": make_array(
                lambda: make_array(lambda: choose_or_null(3, -(2**63)))
            ),
        }


def documents(rng, make_leaf):
    def make_value(depth):
        children = (
            [make_value(depth - 1) for _ in range(rng.randrange(3))] if depth else []
        )
        return rng.choice(
            [make_leaf(), f"[{','.join(children)}]", make_object(children)]
        )

    def make_object(children):
        names = rng.choices(
            ["email", "names", "a", "a.a", "", "NULL", "null", "é_NULL"],
            k=len(children),
        )
        return (
            "{"
            + " , ".join(f'"{name}": {child}' for name, child in zip(names, children))
            + "}"
        )

    edge_cases = [None, "", "12345", '"NULL"', "Null", "[1]", '{"a":', *TEXT_SAMPLES]
    edge_cases += [_random_ciphertext(rng, text) for text in TEXT_SAMPLES]
    bodies = [
        make_object([make_value(3) for _ in range(rng.randrange(4))])
        for _ in range(200)
    ]
    return [
        (document_id, "q1", body)
        for document_id, body in enumerate(bodies + edge_cases)
    ]


def handover_records(rng):
    texts = [
        '{"quoteId":7,"b":1e3}',
        '{"quoteId":null}',
        "{}",
        '{"a":NULL}',
        '"{}"',
        "[]",
        "",
        None,
    ]
    for record_id in range(120):
        text = rng.choice(texts)
        as_bytes = rng.choice([None, None, b"{\xff}", text and text.encode()])
        pair = rng.choice(
            [None, {"pair_key": "wrong", "record_text": rng.choice(texts)}]
        )
        yield record_id, time_at(0), as_bytes or None, rng.choice(
            [None, rng.choice(texts)]
        ), pair


def generate_site_events(rng):
    """Generate events with local timestamps around a DST gap in the test session time zone."""
    start = time_at(0).replace(month=9, day=7, hour=12, minute=30, tzinfo=None)
    for _ in range(300):
        event_time = start + timedelta(
            seconds=21_600 * rng.randrange(5) - rng.choice([0] * 9 + [MICROSECOND])
        )
        yield (
            rng.randrange(3),
            rng.choice([event_time] * 9 + [None]),
            rng.choice([None, *range(12)]),
            rng.choice(["purchase", "purchase", "view", "Purchase", "", "null", None]),
            rng.choice([None, 1.5, -2.0, float("nan"), float("inf")]),
        )


def build(seed=1):
    """Generate the edge-case rows, keyed by table name."""
    rng = random.Random(seed)
    columns = [
        (target, ordinal, *f"{column}:NULLABLE".split(":")[:3])
        for target, schema_spec in TARGET_SCHEMAS.items()
        for ordinal, column in enumerate(schema_spec.split())
    ]

    def make_identifier():
        return rng.choice(
            [_random_identifier(rng)] * 5
            + ["agent@example.com", rng.choice(BLANK_STRINGS), None]
        )

    def make_plaintext_leaf():
        return rng.choice(
            [
                json.dumps(rng.choice(TEXT_SAMPLES + BLANK_STRINGS)),
                rng.choice(JSON_LITERALS),
            ]
        )

    request_kinds = ["access", "erase"] * 3 + ["Erase", None]
    return {
        "quote_messages": messages(rng, 1200),
        "quote_events": events(rng, 800),
        "stored_quotes": stored_quotes(rng),
        "quote_applications": list(generate_applications(rng)),
        "quote_documents": documents(rng, make_plaintext_leaf),
        "sealed_documents": documents(
            rng, lambda: json.dumps(_random_ciphertext(rng, rng.choice(TEXT_SAMPLES)))
        ),
        "handover_records": list(handover_records(rng)),
        "subject_requests": [
            (
                n,
                rng.choice(request_kinds),
                time_at(0),
                make_identifier(),
                make_identifier(),
            )
            for n in range(120)
        ],
        "target_columns": [
            (column_id, *column) for column_id, column in enumerate(reversed(columns))
        ],
        "field_rules": [(rule_id, *rule) for rule_id, rule in enumerate(FIELD_RULES)],
        "events": list(generate_site_events(rng)),
    }


def build_dense_tables(seed=1, num_keys=2400):
    """Generate valid events and messages for many concurrent keys.

    Event times and delays are multiples of 10 seconds. At any stream cutoff, hundreds of windows
    are open and many align exactly with a boundary.
    """
    rng, rows = random.Random(seed), []
    for seq in range(10 * num_keys):
        key = seq % num_keys
        event_seconds = (2 + key % 3) * SECONDS_PER_DAY + 10 * rng.randrange(-100, 60)
        delay = 10 * rng.choice([0, rng.randrange(46)])
        values = {
            name: rng.choice([None, "", str(seq)])
            for name in ("product", "premium", "age")
        }
        payload = json.dumps(
            {"quoteId": key, "campaign": values["age"], **values}
        ).encode()
        timestamps = {
            "event_time": time_at(event_seconds),
            "arrival_time": time_at(event_seconds + delay),
        }
        row = {"seq": seq, "message_id": key, "quote_id": str(key), "payload": payload}
        rows.append(row | timestamps | values)
    return {
        "quote_messages": rows,
        "quote_events": rows + rng.choices(rows, k=num_keys),
    }


def write(output_dir, tables):
    """Write each table in SCHEMAS to Parquet, using an empty table for any not provided."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)
