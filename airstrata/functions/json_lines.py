"""Strict JSON Lines parsing, with one object per line.

By default, Spark accepts single quotes, `NaN` and trailing content after the first value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
SCALAR_TYPES = ("string", "bigint", "double", "boolean")


def is_single_json_object(line: Column) -> Column:
    """Check whether the line is exactly one valid JSON object. Never returns null."""

    def has_object_count(count: int, suffix: str) -> Column:
        objects = F.from_json(
            F.concat(F.lit("["), line, F.lit(suffix)),
            "array<struct<>>",
            STRICT_JSON_OPTIONS,
        )
        return F.array_size(objects) == count

    # Wrapping the line in an array makes trailing content a syntax error. A line containing `]` could close the
    # array early, so also append a sentinel object and check that it is counted.
    is_single = has_object_count(1, "]") & (
        ~line.contains("]") | has_object_count(2, ",{}]")
    )
    return F.coalesce(line.rlike(r"\A\s*\{") & is_single, F.lit(False))


def json_integer(value: Column) -> Column:
    """Extract a 64-bit integer literal from a variant. Other values, such as `"19"`, `21.0` or `true`, give null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.cast("bigint"))


def is_not_integer(value: Column) -> Column:
    """Check whether a variant is neither a 64-bit integer nor null."""
    return ~F.schema_of_variant(value).isin("BIGINT", "VOID")


def parse_tagged_entries(line: Column) -> Column:
    """Parse an object's top-level entries into an array of `key` and `value` strings, keeping duplicate keys.

    Every JSON string, including keys, is tagged with a leading apostrophe to distinguish `"19"` from `19`.
    """
    return F.map_entries(
        F.from_json(_tag_strings(line), "map<string,string>", STRICT_JSON_OPTIONS)
    )


def get_last_tagged_value(line: Column, key: str) -> Column:
    """Return the tagged value of a top-level key's last occurrence, regardless of any earlier values."""
    return F.from_json(_tag_strings(line), f"`'{key}` string", STRICT_JSON_OPTIONS)[
        f"'{key}"
    ]


def cast_tagged_value(tagged: Column, data_type: str) -> Column:
    """Cast a tagged value to one of `SCALAR_TYPES`, returning null on a type mismatch or a non-finite number."""
    inferred_type = infer_tagged_type(tagged)
    if data_type == "double":
        number = F.when(
            inferred_type.isin("bigint", "double"), tagged.try_cast("double")
        )
        return F.when(F.abs(number) < float("inf"), number)
    return F.when(
        inferred_type == data_type,
        untag_string(tagged) if data_type == "string" else tagged.try_cast(data_type),
    )


def _tag_strings(line: Column) -> Column:
    return F.regexp_replace(line, r'"((?:[^"\\]++|\\.)*+)"', '"\'$1"')


def untag_string(tagged: Column) -> Column:
    """Strip the leading apostrophe from a tagged key or string."""
    return F.substr(tagged, F.lit(2))


def infer_tagged_type(tagged: Column) -> Column:
    """Infer a tagged value's type: bigint, double, boolean, string, struct or array. A JSON null gives null."""
    return (
        F.when(tagged.startswith("'"), "string")
        .when(tagged.startswith("{"), "struct")
        .when(tagged.startswith("["), "array")
        .when(tagged.isin("true", "false"), "boolean")
        .when(~tagged.contains(".") & tagged.try_cast("bigint").isNotNull(), "bigint")
        .when(tagged.isNotNull(), "double")
    )


def deduplicate_entries(entries: Column) -> Column:
    """Deduplicate an object's entries by `key`, keeping the last occurrence."""
    keys = entries["key"]
    deduplicated = F.filter(
        entries,
        lambda entry, index: ~F.array_contains(
            F.slice(keys, index + 2, F.size(keys)), entry["key"]
        ),
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(
        deduplicated
    )
