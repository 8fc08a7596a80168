"""Schema evolution tests for adding fields to an existing lake. All landed lines are synthetic."""

import pytest

from airstrata.plans import bronze, layers, maintenance
from airstrata.queries.sandbox import seed_lake
from airstrata.sensors import lines, readings, schemas
from airstrata.streaming import layers as streams
from airstrata.streaming.batches import read_file_stream
from tests.helpers import (
    instant_at,
    collect_multiset,
    make_silver_row,
    make_silver_df,
    list_data_files,
    day,
    make_devices_df,
    make_df,
    write_landing_text,
    collect_tuples,
)

ADDED_FIELDS = {"firmware": "string", "battery": "double"}


def make_json_line(device, fields_json, day_number=2):
    return f'{{"device": "{device}", "timestamp": "{day(day_number)}T08:00:00.000Z", {fields_json}}}'


def test_added_fields_accept_only_values_of_declared_type(spark):
    cases = {
        '"firmware": "2.\\"1", "battery": 3': ('2."1', 3.0),
        '"firmware": 2.1, "battery": "3"': (None, None),
        '"Firmware": "x", "battery": 1e999': (None, None),
        '"firmware": "a", "firmware": "", "battery": true, "battery": -0.5': ("", -0.5),
        '"firmware": "a", "firmware": null, "battery": [1]': (None, None),
    }
    landed_df = make_df(
        spark,
        [(day(2), "f.json", make_json_line("a", fields_json)) for fields_json in cases],
        schemas.LANDED_LINES_SCHEMA,
    )
    assert collect_tuples(
        lines.parse_lines(landed_df, ADDED_FIELDS), "reason", *ADDED_FIELDS
    ) == [(None, *expected) for expected in cases.values()]


def test_batch_jobs_populate_added_fields_without_rewriting_existing_files(spark, lake):
    silver_df = make_silver_df(spark, [make_silver_row("old", instant_at(days=-1))])
    devices_df = make_devices_df(spark, [])
    seed_lake(
        lake,
        silver=silver_df,
        gold=readings.to_gold(silver_df, devices_df),
        devices=devices_df,
    )
    original_files = {
        table.path: list_data_files(table.path) for table in (lake.silver, lake.gold)
    }
    tiebreak_fields = [
        '"firmware": "b", "battery": 1',
        '"firmware": "a", "battery": 3',
        '"firmware": "a", "battery": 2',
    ]
    write_landing_text(
        lake,
        day(2),
        [make_json_line("new", fields_json) for fields_json in tiebreak_fields],
    )
    for _ in range(2):
        maintenance.add_fields(lake, ADDED_FIELDS)
        bronze.load_lines(lake)
        layers.build_gold(lake, layers.build_silver(lake))
        for table in (lake.silver, lake.gold):
            assert collect_multiset(table.read(), "device", *ADDED_FIELDS) == {
                ("old", None, None): 1,
                ("new", "a", 2.0): 1,
            }
            assert original_files[table.path] < list_data_files(table.path)

    write_landing_text(lake, day(3), [make_json_line("newer", '"battery": 4.5', 3)])
    layers.refresh(lake, [day(3)])
    write_landing_text(lake, day(2), [make_json_line("new", '"firmware": "c"')])
    maintenance.correct_days(lake, [day(2)])
    assert set(collect_tuples(lake.gold.read(), *ADDED_FIELDS)) == {
        (None, None),
        ("c", None),
        (None, 4.5),
    }


def test_streams_populate_added_fields_after_restart(spark, lake, tmp_path):
    seed_lake(lake, devices=make_devices_df(spark, []))

    def run_streams():
        streams.ingest_lines(lake).awaitTermination()
        streams.maintain_silver(
            lake, streams.stream_landed_readings(lake)
        ).awaitTermination()

    write_landing_text(
        lake,
        day(2),
        [
            make_json_line("old", '"humidity": 9, "firmware": "unread"'),
            make_json_line("late", '"humidity": 9', -5),
        ],
    )
    run_streams()
    maintenance.add_fields(lake, ADDED_FIELDS)
    write_landing_text(
        lake,
        day(3),
        [
            make_json_line("old", f'"humidity": 8, "firmware": "{firmware}"')
            for firmware in "ba"
        ],
    )
    run_streams()
    assert collect_multiset(lake.bronze.read(), "firmware") == {
        (None,): 2,
        ("a",): 1,
        ("b",): 1,
    }

    silver_df = lake.silver.read()
    source_path = str(tmp_path / "feed")
    silver_df.write.parquet(source_path)
    streams.maintain_gold(
        lake, read_file_stream(spark, "parquet", source_path, silver_df.schema)
    ).awaitTermination()
    assert collect_tuples(lake.gold.read(), "device", "humidity", *ADDED_FIELDS) == [
        ("old", 8, "a", None)
    ]


@pytest.mark.parametrize(
    "fields",
    [{"Area": "string"}, {"a b": "string"}, {"x": "date"}, {"battery": "string"}],
)
def test_rejects_invalid_fields(lake, fields):
    maintenance.add_fields(lake, ADDED_FIELDS)
    with pytest.raises(ValueError):
        maintenance.add_fields(lake, fields)
    assert lake.added_fields() == ADDED_FIELDS
