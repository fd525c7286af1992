"""Small synthetic corpora for the tests."""

import hashlib
import random
import re
import string
from collections import defaultdict

from tests.helpers import make_df

# Names that collide with columns the operators create.
CONFLICTING_COLUMNS = (
    "key",
    "found",
    "spans",
    "score",
    "component",
    "cell",
    "rate",
    "copy",
    "a.b",
    "Key_",
)

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text):
    return (text or "").translate(_ASCII_LOWER_TABLE)


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def random_words(rng, count, alphabet="abcdefghié"):
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(count)]


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"x{rng.randrange(10**9)}"
    return words


def tangled_rows(seed=1, count=90):
    """Generate documents sharing passages of varied lengths and offsets, plus edge-case rows."""
    rng, word_lists = random.Random(seed), []
    for _ in range(count):
        words = random_words(rng, rng.randint(0, 60))
        for source in rng.sample(word_lists, min(len(word_lists), rng.randint(0, 3))):
            start = rng.randint(0, len(source))
            insert_at = rng.randint(0, len(words))
            words[insert_at:insert_at] = source[start : start + rng.randint(5, 45)]
        word_lists.append(words)
    texts = [
        "".join(word + rng.choice("      \n\t") for word in words)
        for words in word_lists
    ]
    long_doc_words = random_words(rng, 120_000)
    passage = " ".join(random_words(rng, 25))
    texts += [
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "one",
        "One",
        "ÉCOLE école\u00a0x",
        "\0" * 70,
        "\0" * 49 + "a" + "\0" * 60,
        "la " * 70,
        "la " * 21,
        "😀" * 30,
        "😀" * 13 + "😁",
        "w" * 5000 + " " + passage,
        "w" * 4999 + "v " + passage,
        f"{passage} and {passage}",
        " ".join(long_doc_words),
        " ".join(long_doc_words[88_000:88_400] + long_doc_words[-20:]),
        *texts[:5],
    ]
    ids = rng.sample(range(-50, 1000), len(texts))
    rows = list(zip(ids, texts)) + [(2**63 - 1, passage), (-(2**63), texts[7])]
    rng.shuffle(rows)
    return rows


def rows_with_odd_ids():
    """Generate overlapping documents with null IDs, duplicate IDs and exact duplicate rows."""
    rows = [row for row in tangled_rows(seed=2, count=30) if len(row[1] or "") < 10_000]
    null_id_rows = [(None, text) for _, text in rows[:6]] + [(None, None)]
    duplicate_id_rows = [
        (doc_id, text) for (doc_id, _), (_, text) in zip(rows[:8], rows[8:])
    ]
    return rows + null_id_rows + duplicate_id_rows + rows[:10] + null_id_rows[:2]


def sort_distinct_documents(rows):
    """Deduplicate documents and sort them by ID (nulls last), then by text hash."""

    def sort_key(row):
        return row[0] is None, row[0] or 0, "" if row[1] is None else sha256(row[1])

    return sorted(set(rows), key=sort_key)


def documents(spark, rows, num_partitions=3):
    """Build a documents DataFrame with each of ``CONFLICTING_COLUMNS`` set to its own name."""
    schema = "doc_id long, text string, " + ", ".join(
        f"`{name}` string" for name in CONFLICTING_COLUMNS
    )
    return make_df(spark, add_conflicting_columns(rows), schema).repartition(
        num_partitions
    )


def add_conflicting_columns(rows):
    return [(*row, *CONFLICTING_COLUMNS) for row in rows]


def group_by_first_column(rows):
    grouped = defaultdict(list)
    for key, *values in rows:
        grouped[key].append(tuple(values))
    return grouped


CORPORA = {"tangled": tangled_rows, "odd_ids": rows_with_odd_ids, "empty": list}
