"""Tests for data masking. All keys, device codes and customers are synthetic test data."""

import hmac
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from airstrata.functions.pseudonyms import pseudonymize
from airstrata.plans import layers
from airstrata.plans.masking import IDENTIFIER_COLUMNS, copy_masked
from airstrata.plans.repair import repair_gold
from airstrata.queries.sandbox import seed_lake
from airstrata.sensors import readings
from tests.helpers import (
    collect_multiset,
    make_devices_df,
    make_df,
    landed,
    make_landed_df,
    collect_tuples,
)

HMAC_KEY = "made-up-key"


def reference_mask(text, key=HMAC_KEY):
    return text and hmac.new(key.encode(), text.encode(), "sha256").hexdigest()


@pytest.fixture
def source(spark, lake):
    rows = [
        landed(code, day_number)
        for code in ("plain-a", "plain-a", "plain-stray", "", None)
        for day_number in (0, 1)
    ]
    devices_df = make_devices_df(
        spark,
        [("plain-a", "infrared", "office", "plain-owner"), ("plain-b", None, "", "")],
    )
    source_lake = seed_lake(
        replace(lake, env="prod"),
        devices=devices_df,
        bronze=readings.to_bronze(make_landed_df(spark, rows)),
    )
    layers.build_gold(source_lake, layers.build_silver(source_lake))
    return source_lake


@pytest.mark.parametrize("key", ["k", "é" * 32, "x" * 65])
def test_pseudonymize_matches_standard_hmac_sha256(spark, key):
    texts = [None, "", " ", "a", "A", "a ", "é", "e\u0301", "雨\n", "x" * 2000]
    df = make_df(spark, [(text,) for text in texts], "text string")
    assert dict(collect_tuples(df, "text", pseudonymize(F.col("text"), key))) == {
        text: reference_mask(text, key) for text in texts
    }


def test_copy_masked_is_consistent_across_layers_and_idempotent(source, lake):
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in Path(source.path("")).rglob("*")
    }
    assert copy_masked(source, lake, HMAC_KEY) == []
    assert len(copy_masked(source, lake, HMAC_KEY)) == 4
    for name, source_table in source.layers.items():
        layout, masked_table = source_table.layout(), lake.layers[name]
        identifier_flags = [
            column in IDENTIFIER_COLUMNS for column in layout.schema.names
        ]
        expected = {
            tuple(
                reference_mask(value) if is_identifier else value
                for value, is_identifier in zip(row, identifier_flags)
            ): count
            for row, count in collect_multiset(source_table.read()).items()
        }
        assert (
            masked_table.layout() == layout
            and collect_multiset(masked_table.read()) == expected
        )
    assert collect_multiset(repair_gold(lake)) == {}
    assert {
        path: path.stat().st_mtime_ns for path in Path(source.path("")).rglob("*")
    } == mtimes_before


def test_masked_files_do_not_leak_identifiers_or_hmac_key(source, lake):
    copy_masked(source, lake, HMAC_KEY)
    files = [path for path in Path(lake.path("")).rglob("*") if path.is_file()]
    parquet_rows = [
        pq.ParquetFile(path).read().to_pylist()
        for path in files
        if path.suffix == ".parquet"
    ]
    output_dump = repr([files, parquet_rows, [path.read_bytes() for path in files]])
    assert (
        reference_mask("plain-owner") in output_dump
        and "plain-" not in output_dump
        and HMAC_KEY not in output_dump
    )


def test_copy_masked_rejects_unsafe_arguments_before_writing(source, lake):
    for args in (
        (source, source, HMAC_KEY),
        (source, replace(lake, env="prod/gold"), HMAC_KEY),
        (source, lake, ""),
    ):
        with pytest.raises(ValueError):
            copy_masked(*args)
    with pytest.raises(ValueError, match="lacks"):
        copy_masked(lake, source, HMAC_KEY)
    assert not Path(lake.path("")).exists() and ("plain-a",) in collect_multiset(
        source.devices.read(), "code"
    )
