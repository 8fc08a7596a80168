"""Tests for line-by-line parsing of landing files. All malformed lines are synthetic test data."""

import json
import random

from pyspark.sql import functions as F

from airstrata.functions.json_lines import is_single_json_object
from airstrata.plans import bronze
from airstrata.sensors import lines, schemas
from tests.helpers import (
    collect_multiset,
    day,
    make_df,
    write_landing_text,
    collect_tuples,
)

VALID_FIELDS = '"device": "a", "timestamp": "2024-03-01T08:00:00.000Z"'


def make_lines_df(spark, texts):
    return make_df(
        spark, [(day(1), "f.json", text) for text in texts], schemas.LANDED_LINES_SCHEMA
    )


def is_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(text, parse_constant=reject_constant), dict)
    except ValueError:
        return False


def test_is_single_json_object_matches_strict_parser(spark):
    texts = [
        "{}",
        " {} ",
        "{}\r",
        "{}{}",
        "{},{}",
        "{}]",
        "{},{}]",
        "{}] {}",
        "[{}]",
        "{'a': 1}",
        '{"a": NaN}',
        "{,}",
    ]
    rng = random.Random(2)
    for _ in range(3000):
        chars = list('{"a": [1, {"b": "c]\\""}], "d": -1.5e3, "e": null}')
        for _ in range(rng.randint(0, 2)):
            position = rng.randrange(len(chars) + 1)
            chars[position : position + rng.randint(0, 1)] = rng.choice(
                [*"{}[]\",:\\ 0'\t", ""]
            )
        texts.append("".join(chars))
    actual = collect_tuples(
        make_lines_df(spark, texts).select("line", is_single_json_object(F.col("line")))
    )
    assert actual == [(text, is_json_object(text)) for text in texts]


def test_parse_lines_returns_rejection_reasons_and_values(spark):
    cases = {
        f'{{{VALID_FIELDS}, "CO2_level": 9223372036854775807, "firmware": [1]}}': (
            None,
            "a",
            9223372036854775807,
        ),
        f'{{{VALID_FIELDS}, "co2_level": 5}}': (None, "a", None),
        f'{{{VALID_FIELDS}, "CO2_level": "x", "CO2_level": 7}}': (None, "a", 7),
        f'{{{VALID_FIELDS}, "CO2_level": 7, "CO2_level": null}}': (None, "a", None),
        f'{{{VALID_FIELDS}, "CO2_level": 7, "CO2_level": "7"}}': (
            "wrong_type",
            "a",
            None,
        ),
        f'{{{VALID_FIELDS}, "CO2_level": 9223372036854775808}}': (
            "wrong_type",
            "a",
            None,
        ),
        f'{{{VALID_FIELDS}, "CO2_level": 21.0}}': ("wrong_type", "a", None),
        f'{{{VALID_FIELDS}, "CO2_level": 1e2}}': ("wrong_type", "a", None),
        f'{{"humidity": {{"k": 1, "k": 2}}, {VALID_FIELDS}, "CO2_level": 3}}': (
            "wrong_type",
            "a",
            3,
        ),
        f'{{{VALID_FIELDS}, "CO2_level": {{"k": 1, "k": 2}}, "CO2_level": 5}}': (
            None,
            "a",
            5,
        ),
        f'{{{VALID_FIELDS}, "CO2_level": {{"k": 1, "k": 2}}, "CO2_level": null}}': (
            None,
            "a",
            None,
        ),
        f'{{{VALID_FIELDS}, "CO2_level": 5, "CO2_level": {{"k": 1, "k": 2}}}}': (
            "wrong_type",
            "a",
            None,
        ),
        '{"device": 1.50}': ("no_timestamp", "1.5", None),
        '{"device": {"id": 1}, "timestamp": "2024-03-01"}': (
            "bad_timestamp",
            '{"id":1}',
            None,
        ),
        '{"device": "", "timestamp": 17}': ("bad_timestamp", "", None),
        '{"device": 12, "Timestamp": "x"}': ("no_timestamp", "12", None),
        '{"device": null, "humidity": true}': ("wrong_type", None, None),
        "{}": ("no_device", None, None),
        f'{{{VALID_FIELDS}, "CO2_level": 4': ("malformed", None, None),
        f"{{{VALID_FIELDS}}} and more": ("malformed", None, None),
    }
    parsed_df = lines.parse_lines(make_lines_df(spark, [*cases, "", " \t "]))
    assert collect_tuples(parsed_df, "reason", "device", "co2_level") == list(
        cases.values()
    )


def test_infer_fields_returns_types_and_non_null_counts(spark):
    texts = [
        '{"n": 1, "x": 1, "mix": 1, "never": null, "o": {}, "twice": "a", "twice": true}',
        '{"n": null, "x": 1.0, "mix": "1", "N": [], "big": 9223372036854775808}',
        '{"o": {"k": 1, "k": 2}, "n": 4}',
        '{"skipped": 1',
        json.dumps({"": "true", "long": '"\\' * 50_000, "huge": 10**400}).replace(
            "}", ', "far": 1e999}'
        ),
    ]
    assert collect_multiset(
        lines.infer_fields(make_lines_df(spark, texts)),
        "field",
        "inferred_type",
        "filled_lines",
    ).keys() == {
        ("n", "bigint", 2),
        ("x", "double", 2),
        ("mix", "string", 2),
        ("never", "string", 0),
        ("o", "struct", 2),
        ("twice", "boolean", 1),
        ("N", "array", 1),
        ("big", "double", 1),
        ("", "string", 1),
        ("long", "string", 1),
        ("huge", "double", 1),
        ("far", "double", 1),
    }


def test_reloading_corrected_day_clears_its_quarantined_lines(lake):
    write_landing_text(lake, day(1), [f"{{{VALID_FIELDS}}}", "link down"])
    write_landing_text(lake, day(2), ["link down", ""])
    bronze.load_lines(lake)
    bronze.load_lines(lake)
    assert collect_multiset(lake.bronze.read(), "device", "received") == {
        ("a", day(1)): 1
    }
    assert collect_multiset(lake.quarantined_lines.read()) == {
        (day(day_number), "readings.json", "link down", "malformed"): 1
        for day_number in (1, 2)
    }

    write_landing_text(lake, day(1), [f"{{{VALID_FIELDS}}}"] * 2)
    bronze.load_lines(lake, [day(1)])
    assert collect_multiset(lake.bronze.read(), "device", "received") == {
        ("a", day(1)): 2
    }
    assert collect_tuples(lake.quarantined_lines.read(), "received") == [(day(2),)]
