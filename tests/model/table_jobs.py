"""Reference models for the stored quote, application and document jobs, named after each job."""

from collections import Counter, defaultdict

import regex

from tests.model import values as v
from tests.model.tables import PII_COLUMNS, distinct, group, select_values


def _stored(tables):
    for row in tables["stored_quotes"]:
        yield select_values(row, "row_id", "quote_id"), select_values(
            row, *PII_COLUMNS
        ), row


def _count_nullified(before, after):
    return sum(old is not None and new is None for old, new in zip(before, after))


def merge_partial_records(tables):
    return [tuple(row.values()) for row in tables.current_quotes().values()]


def decrypt_columns(tables):
    for ids, pii_values, _ in _stored(tables):
        decrypted = [v.decrypt(value) for value in pii_values]
        yield *ids, *decrypted, _count_nullified(pii_values, decrypted)


def rotate_cipher_key(tables):
    new_key_and_iv = b"abcdefghijklmnopqrstuvwxyz012345", b"0011223344556677"
    for ids, pii_values, _ in _stored(tables):
        rotated = [
            v.encrypt(v.try_decrypt(value), *new_key_and_iv) for value in pii_values
        ]
        yield *ids, *rotated, _count_nullified(pii_values, rotated)


def seal_leaked_values(tables):
    for ids, pii_values, _ in _stored(tables):
        encrypted = [
            value if v.blocks(value) else v.encrypt(value) for value in pii_values
        ]
        yield *ids, *encrypted, sum(
            old != new for old, new in zip(pii_values, encrypted)
        )


def keep_ciphertext_as_text(tables):
    for ids, _, row in _stored(tables):
        yield *ids, *map(
            v.encrypt, select_values(row, "age", "score", "accepted", "birth_date")
        )


def apply_field_rules(tables):
    columns = ["quote_id", "product", *PII_COLUMNS]
    transforms = {"encrypt": v.encrypt, "decrypt": v.decrypt}
    sorted_rules = sorted(tables["field_rules"], key=lambda rule: rule["rule_id"])
    for spec, rules in group(sorted_rules, "spec_name").items():
        names = [v.trim(rule["field_name"] or "") for rule in rules]
        actions = [
            r["spec_mode"] if r["field_action"] is None else r["field_action"]
            for r in rules
        ]
        if set(names) <= set(columns) and set(actions) <= set(transforms):
            for row in tables["stored_quotes"]:
                updates = {
                    name: transforms[action](row[name])
                    for name, action in zip(names, actions)
                }
                yield spec, *select_values(row | updates, "row_id", *columns)


def cleartext_leak_audit(tables):
    counts = defaultdict(lambda: [0, 0, 0])
    for row in distinct(tables["stored_quotes"], "row_id"):
        for name in PII_COLUMNS:
            if (value := row[name]) is not None:
                category = (
                    0
                    if v.try_decrypt(value) is not None
                    else 1 if v.blocks(value) else 2
                )
                counts[row["session_end"].date(), name][category] += 1
    return [
        (*group_key, *category_counts) for group_key, category_counts in counts.items()
    ]


def ciphertext_equality_report(tables):
    for name in PII_COLUMNS:
        groups = group(tables["stored_quotes"], lambda row: v.blocks(row[name]))
        quote_counts = {
            data: len(group(rows, "quote_id")) for data, rows in groups.items() if data
        }
        prefix_counts = Counter(data[:16] for data in quote_counts)
        yield (
            name,
            len(quote_counts),
            sum(count > 1 for count in quote_counts.values()),
            max(quote_counts.values(), default=0),
            sum(count for count in prefix_counts.values() if count > 1),
        )


def match_subject_requests(tables, kind):
    quote_ids_by_request = {}
    index = {
        name: group(tables["stored_quotes"], name)
        for name in ("document_number", "email")
    }
    for request in tables["subject_requests"]:
        if request["request_kind"] == kind:
            quote_ids_by_request[request["request_id"]] = {
                row["quote_id"]
                for name in index
                if not v.is_blank(request[name])
                for value in (request[name], v.encrypt(request[name]))
                for row in index[name][value]
            }
    return quote_ids_by_request


def subject_access_export(tables):
    current_quotes = tables.current_quotes()
    for request_id, quote_ids in match_subject_requests(tables, "access").items():
        for row in map(current_quotes.get, quote_ids):
            decrypted = map(
                v.decrypt, select_values(row, "given_names", "email", "cell_phone")
            )
            yield request_id, *select_values(
                row, "quote_id", "row_count", "product", "premium"
            ), *decrypted


def erase_subject_data(tables):
    matched_quote_ids = set().union(*match_subject_requests(tables, "erase").values())
    for ids, pii_values, row in _stored(tables):
        is_erased = row["quote_id"] in matched_quote_ids
        output_values = [
            None if is_erased else value for value in (*pii_values, row["birth_date"])
        ]
        yield *ids, is_erased, *output_values, row["premium"]


def link_quotes_by_identity(tables):
    components = {row["quote_id"]: {row["quote_id"]} for row in tables["stored_quotes"]}
    for name in ("document_number", "email", "cell_phone"):
        for value, rows in group(tables["stored_quotes"], name).items():
            if not v.is_blank(value):
                merged = set().union(*(components[row["quote_id"]] for row in rows))
                components |= dict.fromkeys(merged, merged)
    return [
        (quote_id, min(members), len(members))
        for quote_id, members in components.items()
    ]


def encrypt_nested_fields(tables):
    pii_fields = {"given_names", "email", "cell_phone", "age", "address"}
    for row in tables["quote_applications"]:
        yield select_values(
            v.protect(row, names=pii_fields), "application_id", "holder", "people"
        )


def encrypt_array_elements(tables):
    array_columns = "tags", "consents", "rates", "payment_plans"
    for row in tables["quote_applications"]:
        yield row["application_id"], *map(v.protect, select_values(row, *array_columns))


def _transform_document(body, transform):
    results = []

    def transform_and_record(value):
        results.append(transform(value))
        return results[-1]

    document = v.parse(body)
    if body is None:
        return "missing", None
    if document is v.INVALID:
        outcome = "text", transform_and_record(body)
    elif isinstance(document, dict):
        outcome = "object", v.canonical(v.protect(document, transform_and_record))
    else:
        outcome = "rejected", None
    return ("failed", None) if None in results else outcome


def cipher_mixed_documents(tables):
    rows = tables["quote_documents"]
    return [
        (row["document_id"], *_transform_document(row["body"], v.encrypt))
        for row in rows
    ]


def decrypt_mixed_documents(tables):
    rows = tables["sealed_documents"]
    return [
        (row["sealed_id"], *_transform_document(row["body"], v.decrypt)) for row in rows
    ]


def _replace_nulls_with_empty(value):
    match value:
        case dict():
            return dict(zip(value, _replace_nulls_with_empty(list(value.values()))))
        case list():
            return list(map(_replace_nulls_with_empty, value))
        case str():
            return "" if v.trim(value).lower() == "null" else value
    return "" if value is None else value


def blank_json_nulls(tables):
    for row in tables["quote_documents"]:
        tokens = regex.split(r"([\p{L}\p{N}_]+)", row["body"] or "")
        document = v.parse(
            "".join("null" if token.lower() == "null" else token for token in tokens)
        )
        cleaned = (
            None
            if document is v.INVALID
            else v.canonical(_replace_nulls_with_empty(document))
        )
        yield row["document_id"], cleaned is not None, cleaned


def _iter_json_leaves(value, path, is_protected):
    if isinstance(value, dict) and value:
        for name, item in value.items():
            is_child_protected = is_protected or name in v.PERSONAL and item is not None
            yield from _iter_json_leaves(
                item, name if path is None else f"{path}.{name}", is_child_protected
            )
    elif isinstance(value, list) and value:
        for item in value:
            is_scalar = v.json_type(item) in ("boolean", "number", "string")
            yield from _iter_json_leaves(item, path + "[]", is_protected or is_scalar)
    elif path is not None:
        yield path, v.json_type(value), is_protected


def json_path_inventory(tables):
    occurrences_by_leaf = defaultdict(list)
    for row in tables["quote_documents"]:
        if isinstance(document := v.parse(row["body"]), dict):
            for path, json_type, is_protected in _iter_json_leaves(
                document, None, False
            ):
                occurrences_by_leaf[path, json_type].append(
                    (row["document_id"], is_protected)
                )
    for leaf, occurrences in occurrences_by_leaf.items():
        yield *leaf, len(occurrences), len(dict(occurrences)), sum(
            is_protected for _, is_protected in occurrences
        )


def unwrap_records(tables):
    for row in tables["handover_records"]:
        text_by_format = {
            "bytes": v.decode_utf8(row["as_bytes"]),
            "text": row["as_text"],
            "pair": (row["as_pair"] or {}).get("record_text"),
        }
        record_format = next(
            (name for name in text_by_format if row[f"as_{name}"] is not None), "none"
        )
        record = v.parse(text_by_format.get(record_format))
        if isinstance(record, dict):
            outcome = "record", v.text_form(record.get("quoteId")), v.canonical(record)
        else:
            outcome = "undecodable" if record is v.INVALID else "not_object", None, None
        yield row["record_id"], record_format, *outcome
