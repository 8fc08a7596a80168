"""Parsing of landing files as raw text lines, for batches that may contain malformed JSON.

Keys are case-sensitive, unknown keys are ignored, and the last value of a duplicate key is used. A `device` value
that is neither a string nor null is re-serialized as compact JSON, so `1.50` becomes `1.5`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.functions.columns import evaluate_once
from airstrata.functions.json_lines import (
    STRICT_JSON_OPTIONS,
    is_not_integer,
    is_single_json_object,
    json_integer,
    deduplicate_entries,
    get_last_tagged_value,
    cast_tagged_value,
    parse_tagged_entries,
    infer_tagged_type,
    untag_string,
)
from airstrata.functions.timestamps import parse_instant
from airstrata.sensors.schemas import JSON_KEYS, MEASURES

TEXT_SCHEMA = "value string"
TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

# Read measures as variants so that a type mismatch affects only that field and is distinguishable from a missing value.
_PARSE_SCHEMA = ", ".join(
    [
        "device string",
        "timestamp string",
        *[f"{key} variant" for key in JSON_KEYS.values()],
    ]
)


def from_text_files(text_df: DataFrame) -> DataFrame:
    """Select `received`, `file_name` and `line` from a scan of text files in `received=yyyy-MM-dd` folders.

    The date is parsed from the file path because Spark rejects a partition column on a text source until a partition
    folder exists.
    """
    received = F.substring(
        F.substring_index("_metadata.file_path", "/received=", -1), 1, 10
    ).cast("date")
    return text_df.select(received, "_metadata.file_name", "value").toDF(
        "received", "file_name", "line"
    )


def parse_lines(
    lines_df: DataFrame, added_fields: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse each non-blank line into the declared fields, and set `reason` to its first validation failure, if any.

    All fields of a `malformed` line are null. For `wrong_type`, the non-integer measures are null. The other reasons
    are `no_device`, `no_timestamp` and `bad_timestamp`. `added_fields` maps optional field names to their types:
    a value of another type becomes null and does not fail validation.
    """
    line = F.col("line")
    options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "unreadable"}
    parsed_json = F.when(
        is_single_json_object(line),
        F.from_json(line, f"{_PARSE_SCHEMA}, unreadable string", options),
    )
    parsed_df = lines_df.filter(line.rlike(r"(?U)\S")).withColumn(
        "fields", evaluate_once(parsed_json)
    )
    fields = F.col("fields")

    def has_wrong_type(key: str) -> Column:
        # The parser skips a value that a variant cannot represent, without reporting whether it was the key's last value.
        fallback_check = F.when(
            fields["unreadable"].isNotNull(),
            infer_tagged_type(get_last_tagged_value(line, key)) != "bigint",
        )
        return F.coalesce(fallback_check | is_not_integer(fields[key]), F.lit(False))

    parsed_df = parsed_df.withColumn(
        "mistyped",
        evaluate_once(F.array(*[has_wrong_type(JSON_KEYS[name]) for name in MEASURES])),
    )
    any_wrong_type, added_fields = (
        F.array_contains("mistyped", True),
        added_fields or {},
    )
    if added_fields:
        tagged_values = F.when(
            fields.isNotNull(),
            F.array(*[get_last_tagged_value(line, name) for name in added_fields]),
        )
        parsed_df = parsed_df.withColumn("added", evaluate_once(tagged_values))
    reason = (
        F.when(fields.isNull(), "malformed")
        .when(any_wrong_type, "wrong_type")
        .when(fields["device"].isNull(), "no_device")
        .when(fields["timestamp"].isNull(), "no_timestamp")
        .when(parse_instant(fields["timestamp"]).isNull(), "bad_timestamp")
    )
    return parsed_df.select(
        *lines_df.columns,
        reason.alias("reason"),
        fields["device"].alias("device"),
        fields["timestamp"].alias("timestamp"),
        *[
            F.when(~F.col("mistyped")[i], json_integer(fields[JSON_KEYS[name]])).alias(
                name
            )
            for i, name in enumerate(MEASURES)
        ],
        *[
            cast_tagged_value(F.col("added")[i], data_type).alias(name)
            for i, (name, data_type) in enumerate(added_fields.items())
        ],
    )


def get_parsed_readings(parsed_df: DataFrame) -> DataFrame:
    """Return one reading per line that parsed as a JSON object, even if it is incomplete."""
    return parsed_df.filter(~F.col("reason").eqNullSafe("malformed")).drop(
        "file_name", "line", "reason"
    )


def get_quarantined_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, with the failure reason."""
    return parsed_df.filter(F.col("reason").isNotNull()).select(
        "received", "file_name", "line", "reason"
    )


def infer_fields(lines_df: DataFrame) -> DataFrame:
    """Return one row per top-level JSON key, with its inferred type, non-null count and first arrival day.

    A mix of integers and other numbers is inferred as `double`. Any other mix, or an all-null field, is `string`.
    """
    line = F.col("line")
    objects_df = lines_df.select(
        "received",
        evaluate_once(
            F.when(is_single_json_object(line), parse_tagged_entries(line))
        ).alias("entries"),
    )
    entries_df = objects_df.select(
        "received", F.inline(deduplicate_entries(F.col("entries")))
    )
    type_counts_df = entries_df.groupBy(
        "key", infer_tagged_type(F.col("value")).alias("type")
    ).agg(F.count("*").alias("lines"), F.min("received").alias("first_received"))
    types = F.array_sort(F.collect_set("type"))
    inferred_type = (
        F.when(F.size(types) == 1, F.get(types, 0))
        .when(types == F.array(F.lit("bigint"), F.lit("double")), "double")
        .otherwise("string")
    )
    return type_counts_df.groupBy(untag_string(F.col("key")).alias("field")).agg(
        inferred_type.alias("inferred_type"),
        F.sum(F.when(F.col("type").isNotNull(), F.col("lines")).otherwise(0)).alias(
            "filled_lines"
        ),
        F.min("first_received").alias("first_received"),
    )
