"""User-defined encryption specs: a default mode per extract, with per-field overrides."""

import re
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StringType, StructType

from stitchwork.functions.cipher import Cipher
from stitchwork.functions.text import named

ACTIONS = ("encrypt", "decrypt")

_SURROUNDING_WHITESPACE = re.compile(r"\A[^\S\x1c-\x1f]+|[^\S\x1c-\x1f]+\Z")


class ValidatedSpecs(NamedTuple):
    """The column actions of each accepted spec, and the error message of each rejected spec."""

    accepted: dict[str, dict[str, str]]
    refused: dict[str, str]


def get_string_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, StringType)]


def validate_rules(rules: Iterable[Row], columns: Sequence[str]) -> ValidatedSpecs:
    """Validate rules against a table's string columns. One invalid rule rejects its entire spec,
    because a partially protected extract is worse than no extract.

    Each rule has ``rule_id``, ``spec_name``, ``spec_mode``, ``field_name`` and ``field_action``.
    If several rules target the same column, the highest ``rule_id`` takes precedence.
    """
    actions: dict[str, dict[str, str]] = {}
    errors: dict[str, str] = {}
    for rule in sorted(rules, key=lambda rule: rule.rule_id):
        name = _SURROUNDING_WHITESPACE.sub("", rule.field_name or "")
        action = rule.spec_mode if rule.field_action is None else rule.field_action
        if action not in ACTIONS:
            errors.setdefault(
                rule.spec_name, f"rule {rule.rule_id}: unknown action {action!r}"
            )
        elif name not in columns:
            errors.setdefault(
                rule.spec_name, f"rule {rule.rule_id}: no text column {name!r}"
            )
        else:
            actions.setdefault(rule.spec_name, {})[name] = action
    return ValidatedSpecs({s: a for s, a in actions.items() if s not in errors}, errors)


def build_extracts(
    df: DataFrame, specs: Mapping[str, Mapping[str, str]], cipher: Cipher
) -> DataFrame:
    """Apply all specs in a single scan, returning each row once per spec with its ``spec_name``."""
    if not specs:
        return df.select(lit("").alias("spec_name"), "*").filter(lit(False))
    transforms = {"encrypt": cipher.encrypt, "decrypt": cipher.decrypt}
    distinct_rules = sorted(
        {rule for actions in specs.values() for rule in actions.items()}
    )
    result_columns = {
        rule: f"_result_{index}" for index, rule in enumerate(distinct_rules)
    }
    transformed_df = df.withColumns(
        {
            result: transforms[action](named(name))
            for (name, action), result in result_columns.items()
        }
    )
    spec_structs = [
        struct(
            lit(spec_name).alias("spec_name"),
            *[
                named(result_columns.get((c, actions.get(c)), c)).alias(c)
                for c in df.columns
            ],
        )
        for spec_name, actions in specs.items()
    ]
    return transformed_df.select(inline(array(*spec_structs)))
