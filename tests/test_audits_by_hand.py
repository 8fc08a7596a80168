"""Check audits and reports against hand-computed results on small synthetic inputs with ties, nulls and boundaries."""

from datetime import date

from airstrata.analytics import behaviour, cleaning_audits, landing_audits, reports
from airstrata.sensors import devices, readings, schemas
from tests.helpers import (
    assert_same_rows,
    instant_at,
    make_silver_row,
    make_silver_df,
    day,
    make_devices_df,
    make_df,
    landed,
    make_landed_df,
    collect_tuples,
)

EIGHT_AM = instant_at(hours=8)


def bronze(spark, rows):
    return readings.to_bronze(make_landed_df(spark, rows))


def assert_result_equals(result_df, expected_columns, expected_rows):
    assert result_df.columns == expected_columns.split()
    assert_same_rows(collect_tuples(result_df), expected_rows)


def test_reports_drift_between_daily_and_full_runs(spark):
    rows = [
        *[
            landed("worse next day", humidity=40),
            landed("worse next day", received=2, humidity=60),
        ],
        *[
            landed("better next day", humidity=60),
            landed("better next day", received=2, humidity=40),
        ],
        *[landed("only the day differs"), landed("only the day differs", received=2)],
        *[
            landed("null wins", humidity=None),
            landed("null wins", received=2, humidity=1),
        ],
        *[
            landed("late winner", humidity=60),
            landed("late winner", received=3, humidity=40),
        ],
        *[
            landed("late loser", humidity=40),
            landed("late loser", received=3, humidity=60),
        ],
        *[
            landed("only late", received=3),
            landed("same day", co2=1),
            landed("same day", co2=None),
        ],
        *[landed(None), landed(None, received=2)],
    ]
    assert_result_equals(
        cleaning_audits.compare_daily_and_full_runs(bronze(spark, rows)),
        "device detailed_timestamp full_received full_humidity daily_received daily_humidity",
        [
            ("worse next day", EIGHT_AM, day(1), 40, day(2), 60),
            ("only the day differs", EIGHT_AM, day(1), 50, day(2), 50),
            ("null wins", EIGHT_AM, day(1), None, day(2), 1),
            ("late winner", EIGHT_AM, None, None, day(1), 60),
        ],
    )


def test_finds_on_time_readings_dropped_for_late_duplicate(spark):
    rows = [
        *[
            landed("lost"),
            landed("lost"),
            landed("lost", received=2),
            landed("lost", received=4, humidity=60),
        ],
        *[
            landed("lost", received=5, humidity=40),
            landed("lost", received=3, humidity=40),
        ],
        *[
            landed("to null", received=0, humidity=0),
            landed("to null", received=3, humidity=None),
        ],
        *[landed("tie"), landed("tie", received=3)],
        *[landed("a day late"), landed("a day late", received=2, humidity=40)],
        *[
            landed("never on time", received=3),
            landed(None),
            landed(None, received=3, humidity=1),
        ],
    ]
    assert_result_equals(
        cleaning_audits.find_dropped_on_time_readings(bronze(spark, rows)),
        "device detailed_timestamp winner_received winner_humidity on_time_copies",
        [("lost", EIGHT_AM, day(3), 40, 3), ("to null", EIGHT_AM, day(3), None, 1)],
    )


def test_row_counts_reconcile_per_received_date(spark):
    rows = [
        *[
            landed("a"),
            landed("a"),
            landed("a", received=2),
            landed("A", received=2),
            landed(""),
        ],
        *[
            landed("late"),
            landed("late", received=3, humidity=None),
            landed("late", received=3),
        ],
        *[landed(None, received=4), landed("a", received=4, time="junk")],
    ]
    assert_result_equals(
        cleaning_audits.reconcile_row_counts(bronze(spark, rows)),
        "received landed no_key extra_copies late kept",
        [
            (day(1), 4, 0, 2, 0, 2),
            (day(2), 2, 0, 1, 0, 1),
            (day(3), 2, 0, 1, 1, 0),
            (day(4), 2, 2, 0, 0, 0),
        ],
    )


def test_upsert_preview_counts_inserted_updated_and_unchanged_rows(spark):
    existing_rows = [
        make_silver_row(device, EIGHT_AM)
        for device in ("same", "resent", "to null", "cased", "late", "left alone")
    ]
    existing_rows += [
        make_silver_row("nulls", EIGHT_AM, co2=None),
        make_silver_row("same", instant_at(days=5)),
    ]
    batch = [
        *[landed("same"), landed("same", humidity=99), landed("nulls", co2=None)],
        *[landed("resent", received=2), landed("to null", temperature=None)],
        *[
            landed("CASED"),
            landed("same", time="08:00:00.001"),
            landed("same", taken=2),
        ],
        *[
            landed("late", received=3),
            landed("late", taken=4, received=6),
            landed(None),
        ],
    ]
    assert_result_equals(
        cleaning_audits.preview_upsert(
            bronze(spark, batch), make_silver_df(spark, existing_rows)
        ),
        "timestamp inserted updated unchanged",
        [(day(1), 2, 2, 2), (day(2), 1, 0, 0)],
    )


def test_change_feed_classifies_each_device(spark):
    old = ("t", None, "Oak")
    new = ("t", "", "Oak")
    nulls = (None, None, None)
    existing_rows = [
        (code, *old) for code in ("absent", "same", "emptied", "disputed")
    ] + [("blank", *nulls)]
    incoming_rows = [
        *[
            ("same", *old),
            ("same", *old),
            ("emptied", *new),
            ("disputed", *old),
            ("disputed", *new),
            (None, *new),
        ],
        *[
            ("Same", *nulls),
            ("blank", *nulls),
            ("new and disputed", *old),
            ("new and disputed", *nulls),
        ],
    ]
    assert_result_equals(
        devices.build_change_feed(
            make_devices_df(spark, existing_rows), make_devices_df(spark, incoming_rows)
        ),
        "code outcome old_type old_area old_customer new_type new_area new_customer",
        [
            ("absent", "not_delivered", *old, *old),
            ("same", "unchanged", *old, *old),
            ("blank", "unchanged", *nulls, *nulls),
            ("emptied", "updated", *old, *new),
            ("disputed", "rejected", *old, *old),
            ("Same", "inserted", *nulls, *nulls),
            ("new and disputed", "rejected", *nulls, *nulls),
        ],
    )


def test_scd2_history_adds_version_only_when_attributes_change(spark):
    office = ("t", "office", None)
    no_area = ("t", None, None)
    updates = [
        *[
            ("a", *office, day(2)),
            ("a", *no_area, day(3)),
            ("a", *no_area, day(3)),
            ("a", *no_area, day(4)),
        ],
        *[
            ("a", *office, day(5)),
            ("a", "other", None, None, day(5)),
            ("a", *office, day(6)),
        ],
        *[("new", None, None, None, day(4)), (None, *office, day(4))],
    ]
    devices_df = make_devices_df(spark, [("a", *office), ("quiet", *office)])
    assert_result_equals(
        devices.build_scd2_history(
            devices_df, make_df(spark, updates, schemas.DEVICE_UPDATES_SCHEMA)
        ),
        "code type area customer valid_from valid_until",
        [
            ("a", *office, None, day(3)),
            ("a", *no_area, day(3), day(6)),
            ("a", *office, day(6), None),
            ("new", None, None, None, day(4), None),
            ("quiet", *office, None, None),
        ],
    )


def test_rollup_subtotals_average_readings_and_are_distinct_from_null_groups(spark):
    device_rows = [
        ("a", "x", "office", None),
        ("b", None, "office", None),
        ("c", "", "", None),
    ]
    rows = [
        make_silver_row("a", instant_at(hours=hour), 100, None) for hour in range(3)
    ]
    rows += [
        make_silver_row("b", instant_at(), 500, 10),
        make_silver_row("c", instant_at(), None, None),
        make_silver_row("?", instant_at(), 700, 30),
    ]
    rows += [make_silver_row("a", instant_at(days=365), 9, 9)]
    assert_result_equals(
        reports.rollup_by_area_and_type(
            make_silver_df(spark, rows), make_devices_df(spark, device_rows)
        ),
        "grain year month area type readings avg_co2_level avg_humidity avg_temperature",
        [
            ("type", 2024, 3, "office", "x", 3, 100.0, None, 20.0),
            ("type", 2024, 3, "office", None, 1, 500.0, 10.0, 20.0),
            ("type", 2024, 3, None, "", 1, None, None, 20.0),
            ("type", 2024, 3, None, None, 1, 700.0, 30.0, 20.0),
            ("area", 2024, 3, "office", None, 4, 200.0, 10.0, 20.0),
            ("area", 2024, 3, None, None, 2, 700.0, 30.0, 20.0),
            ("month", 2024, 3, None, None, 6, 300.0, 20.0, 20.0),
            ("type", 2025, 3, "office", "x", 1, 9.0, 9.0, 20.0),
            ("area", 2025, 3, "office", None, 1, 9.0, 9.0, 20.0),
            ("month", 2025, 3, None, None, 1, 9.0, 9.0, 20.0),
        ],
    )


def test_daily_aggregates_group_by_exact_customer_name(spark):
    customer_by_device = {
        "a": "Oak",
        "b": "Oak",
        "c": "oak",
        "d": "",
        "e": "NULL",
        "f": None,
    }
    rows = [
        make_silver_row("a", instant_at(), 65535),
        make_silver_row("a", instant_at(hours=1), 0),
        make_silver_row("b", instant_at(), 3, None),
    ]
    rows += [make_silver_row("a", instant_at(days=1), None)] + [
        make_silver_row(device, instant_at(), 1) for device in "cdef?"
    ]
    devices_df = make_devices_df(
        spark,
        [(code, None, None, customer) for code, customer in customer_by_device.items()],
    )
    assert_result_equals(
        reports.aggregate_daily_by_customer(make_silver_df(spark, rows), devices_df),
        "customer timestamp readings devices avg_co2_level avg_humidity avg_temperature max_co2_level",
        [
            ("Oak", day(1), 3, 2, 21846.0, 50.0, 20.0, 65535),
            ("Oak", day(2), 1, 1, None, 50.0, 20.0, None),
            *[
                (customer, day(1), 1, 1, 1.0, 50.0, 20.0, 1)
                for customer in ("oak", "", "NULL")
            ],
            (None, day(1), 2, 2, 1.0, 50.0, 20.0, 1),
        ],
    )


def test_top_co2_devices_require_twenty_valid_readings_and_break_ties_by_code_point(
    spark,
):
    # The last two codes would sort in reverse order under UTF-16.
    tied_codes = [*"ABCDEFGHa", "￮", "\U0001f600"]
    levels_by_device = {code: [600] * 20 for code in tied_codes} | {
        "faulty": [9000] * 19 + [0, 65535, None],
        "empty": [700] * 20,
    }
    rows = [
        make_silver_row(code, instant_at(minutes=n), level)
        for code, levels in levels_by_device.items()
        for n, level in enumerate(levels)
    ]
    rows += [
        make_silver_row("?", instant_at(days=365 * (n % 2), minutes=n), 800 + n % 2)
        for n in range(20)
    ]
    device_rows = [(code, None, "office", None) for code in [*tied_codes, "faulty"]] + [
        ("empty", None, "", None)
    ]
    assert_result_equals(
        reports.get_top_co2_devices(
            make_silver_df(spark, rows), make_devices_df(spark, device_rows)
        ),
        "month area place device readings avg_co2_level",
        [
            *[
                (3, "office", rank, code, 20, 600.0)
                for rank, code in enumerate(tied_codes[:10], start=1)
            ],
            (3, None, 1, "?", 20, 800.5),
            (3, None, 2, "empty", 20, 700.0),
        ],
    )


def test_hourly_resampling_interpolates_gaps_up_to_six_hours(spark):
    future_dated_row = (*make_silver_row("a", instant_at(hours=2), 9000)[:-1], day(0))
    rows = [
        make_silver_row("a", instant_at(minutes=-30), 100, 10, None),
        make_silver_row("a", instant_at(minutes=30), 65535, 30, None),
        future_dated_row,
    ]
    rows += [
        make_silver_row("a", instant_at(hours=5, minutes=30), 700, None, 20),
        make_silver_row("a", instant_at(hours=11, minutes=30, milliseconds=1)),
    ]
    rows += [make_silver_row("alone", instant_at())]
    assert_result_equals(
        behaviour.resample_hourly(make_silver_df(spark, rows)),
        "device hour_start avg_co2_level avg_humidity avg_temperature co2_coverage humidity_coverage "
        "temperature_coverage",
        [
            ("a", instant_at(hours=-1), 125.0, 15.0, None, 0.5, 0.5, 0.0),
            ("a", instant_at(), 200.0, 25.0, None, 1.0, 0.5, 0.0),
            *[
                (
                    "a",
                    instant_at(hours=hour),
                    200.0 + 100 * hour,
                    None,
                    None,
                    1.0,
                    0.0,
                    0.0,
                )
                for hour in range(1, 5)
            ],
            ("a", instant_at(hours=5), 675.0, None, None, 0.5, 0.0, 0.0),
        ],
    )


def test_devices_without_readings_uses_inclusive_date_range_and_ignores_later_rows(
    spark,
):
    just_before_range = instant_at(days=15, milliseconds=-1)
    rows = [
        make_silver_row("first day", instant_at(days=15), None, None, None),
        make_silver_row("last day", instant_at(days=18, milliseconds=-1)),
    ]
    rows += [
        make_silver_row("stopped", instant_at()),
        make_silver_row("stopped", just_before_range),
        make_silver_row("stopped", instant_at(days=18)),
    ]
    rows += [
        make_silver_row("starts later", instant_at(days=18)),
        make_silver_row("NEVER", instant_at(days=16)),
    ]
    device_rows = [
        (code, "t", "", None)
        for code in ("first day", "last day", "stopped", "starts later", "never")
    ]
    date_range = date(2024, 3, 16), date(2024, 3, 18)
    assert_result_equals(
        reports.find_devices_without_readings(
            make_silver_df(spark, rows),
            make_devices_df(spark, device_rows),
            *date_range
        ),
        "code type area customer last_seen",
        [
            ("stopped", "t", "", None, just_before_range),
            *[(code, "t", "", None, None) for code in ("starts later", "never")],
        ],
    )


def test_finds_unregistered_devices_and_suggests_likely_code(spark):
    device_rows = [(code, None, None, None) for code in ("ab", "Ab", "é", " padded ")]
    rows = [
        landed(" AB ", received=5),
        landed(" AB ", received=5),
        landed(" AB ", received=2, time="junk"),
    ]
    rows += [landed(device) for device in ("ab", None, "", "É", "\tab", "PADDED")]
    assert_result_equals(
        landing_audits.find_unregistered_devices(
            make_landed_df(spark, rows), make_devices_df(spark, device_rows)
        ),
        "device landed first_received last_received likely_code",
        [
            (" AB ", 3, day(2), day(5), "Ab"),
            ("PADDED", 1, day(1), day(1), " padded "),
            *[(device, 1, day(1), day(1), None) for device in ("", "É", "\tab")],
        ],
    )


def test_delay_histogram_counts_every_row_with_event_date(spark):
    device_rows = [
        ("a", "x", None, None),
        ("b", None, None, None),
        ("c", "", None, None),
    ]
    rows = [
        landed("a", 3, 1),
        landed("a"),
        landed("a"),
        landed("a", 0, 1, time="junk"),
        landed("c", 1, 3),
    ]
    rows += [
        landed("b"),
        landed("?"),
        landed(None, 1, 2),
        landed("A", 1, 2),
        ("a", "junk", 1, 1, 1, day(1)),
    ]
    assert_result_equals(
        landing_audits.compute_delay_histogram(
            make_landed_df(spark, rows), make_devices_df(spark, device_rows)
        ),
        "type delay landed share_within",
        [
            *[("x", -2, 1, 0.25), ("x", 0, 2, 0.75), ("x", 1, 1, 1.0)],
            *[("", 2, 1, 1.0), (None, 0, 2, 0.5), (None, 1, 2, 1.0)],
        ],
    )
