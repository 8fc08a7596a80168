"""Compare sketch estimates with exact results and evaluate models on held-out data."""

import bisect
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from airstrata.analytics import sketches
from airstrata.models import (
    anomalies,
    areas,
    co2_forecast,
    humidity,
    temperature_levels,
    usage_clusters,
)
from airstrata.queries import estimates
from airstrata.queries.layers_sql import BRONZE, GOLD
from airstrata.queries.sandbox import Exports
from tests.awkward import write_exports
from tests.helpers import (
    assert_same_rows,
    instant_at,
    make_silver_row,
    make_silver_df,
    day,
    make_devices_df,
    connect_duckdb,
    collect_tuples,
)


@pytest.fixture(scope="module")
def exported(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_exports(data_dir)
    return str(data_dir)


@pytest.fixture(params=["exported", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def run_duckdb_query(data_dir, sql, result_df=None):
    connection = connect_duckdb(data_dir)
    if result_df is not None:
        connection.register("result", result_df.toArrow())
    return connection.sql(sql).fetchall()


def test_approx_active_devices_within_tolerance(spark, folder):
    active_devices = defaultdict(set)
    reading_counts = Counter()
    for event_date, area, device in run_duckdb_query(
        folder, f"SELECT timestamp, area, device FROM {GOLD}"
    ):
        active_devices[event_date, area].add(device)
        reading_counts[event_date, area] += 1
    actual = collect_tuples(estimates.approx_active_devices(spark, folder))
    assert {
        (event_date, area): readings for event_date, area, readings, *_ in actual
    } == reading_counts
    for event_date, area, _, day_devices, week_devices in actual:
        exact_week_devices = set().union(
            *[
                codes
                for (d, a), codes in active_devices.items()
                if a == area and 0 <= (event_date - d).days < 7
            ]
        )
        assert day_devices == pytest.approx(
            len(active_devices[event_date, area]), rel=0.05, abs=2
        )
        assert week_devices == pytest.approx(len(exact_week_devices), rel=0.05, abs=2)


def test_approx_distinct_readings_within_tolerance(spark, folder):
    exact_sql = f"""SELECT received, count(*), count(DISTINCT (device, detailed_timestamp)) FROM {BRONZE}
        WHERE device IS NOT NULL AND detailed_timestamp IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    actual = sorted(collect_tuples(estimates.approx_distinct_readings(spark, folder)))
    for (*date_and_count, estimate), (*expected, exact_distinct) in zip(
        actual, run_duckdb_query(folder, exact_sql), strict=True
    ):
        assert date_and_count == expected and estimate <= date_and_count[1]
        assert estimate == pytest.approx(exact_distinct, rel=0.03, abs=3)


def test_approx_percentiles_within_rank_tolerance(spark, folder):
    values_by_group = defaultdict(list)
    for month, area, *measures in run_duckdb_query(
        folder, f"SELECT month, area, co2_level, humidity, temperature FROM {GOLD}"
    ):
        for name, value in zip(("co2_level", "humidity", "temperature"), measures):
            if value is not None:
                values_by_group[month, area, name].append(value)
    actual = collect_tuples(estimates.approx_measure_percentiles(spark, folder))
    assert {row[:3]: row[3] for row in actual} == {
        key: len(values) for key, values in values_by_group.items()
    }
    for row in actual:
        sorted_values = sorted(values_by_group[row[:3]])
        rank_tolerance = 0.005 * row[3] + 1
        for quantile, value in zip((0.5, 0.95, 0.99), row[4:]):
            min_rank = bisect.bisect_left(sorted_values, value) + 1
            max_rank = bisect.bisect_right(sorted_values, value)
            assert (
                min_rank <= max_rank
                and min_rank - rank_tolerance
                <= quantile * row[3]
                <= max_rank + rank_tolerance
            )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = F.col("id")
    device_col = (
        F.when(id_col % 3 == 0, "")
        .when(id_col % 7 == 0, F.lit(None))
        .when(
            id_col % 11 == 0,
            F.concat(F.lit("busy "), F.sqrt(id_col % 3000).cast("int").cast("string")),
        )
        .otherwise(id_col.cast("string"))
    )
    landed_df = spark.range(0, 400_000, numPartitions=6).select(
        device_col.alias("device")
    )
    exact_counts = dict(collect_tuples(landed_df.dropna().groupBy("device").count()))
    total = sum(exact_counts.values())
    actual = collect_tuples(sketches.find_heavy_hitter_devices(landed_df))
    heavy_hitters = {device for device, _, _ in actual}
    assert {
        device for device, count in exact_counts.items() if count >= 0.002 * total
    } <= heavy_hitters
    assert len(heavy_hitters) > 10 and all(
        exact_counts[device] >= 0.001 * total for device in heavy_hitters
    )
    assert all(
        abs(estimate - exact_counts[device]) <= 0.0005 * total + 1
        and reported_total == total
        for device, estimate, reported_total in actual
    )
    assert (
        collect_tuples(
            sketches.find_heavy_hitter_devices(landed_df.filter("device IS NULL"))
        )
        == []
    )


def test_adjusted_temperatures_do_not_depend_on_broadcasting(
    spark, awkward, monkeypatch
):
    exports = Exports(spark, awkward)
    broadcast_rows = collect_tuples(
        temperature_levels.compute_adjusted_temperatures(
            exports.stored_samples, exports.stored_devices, passes=3
        )
    )
    monkeypatch.setattr(temperature_levels, "BROADCAST_BYTES", 0)
    shuffle_rows = collect_tuples(
        temperature_levels.compute_adjusted_temperatures(
            exports.stored_samples, exports.stored_devices, passes=3
        )
    )
    assert_same_rows(shuffle_rows, broadcast_rows)


def test_predicts_areas_without_label_leakage(spark, exported):
    exports = Exports(spark, exported)
    actual = collect_tuples(estimates.infer_device_area(spark, exported))
    is_correct = [label == predicted for _, _, label, predicted in actual if label]
    assert len(is_correct) >= 50 and sum(is_correct) >= 0.85 * len(is_correct)

    # Keep one labelled depot. Its prediction uses only other devices' labels, none of which is "depot".
    depot_device = next(device for device, _, label, _ in actual if label == "depot")
    single_depot_df = exports.stored_devices.filter(
        ~F.col("area").eqNullSafe("depot") | (F.col("code") == depot_device)
    )
    predictions = dict(
        collect_tuples(
            areas.predict_areas(exports.stored_samples, single_depot_df),
            "device",
            "predicted_area",
        )
    )
    assert predictions[depot_device] != "depot" and "depot" in predictions.values()


def test_predicts_default_area_without_labels_or_features(spark):
    temperatures = {"a": 20, "b": None}
    rows = [
        make_silver_row(device, instant_at(hours=n), None, None, temperatures[device])
        for n in range(50)
        for device in temperatures
    ]
    result_df = areas.predict_areas(
        make_silver_df(spark, [*rows, make_silver_row("rare", instant_at())]),
        make_devices_df(spark, []),
    )
    assert sorted(collect_tuples(result_df)) == [
        ("a", 50, None, "office"),
        ("b", 50, None, "office"),
    ]


def test_imputed_humidity_beats_device_mean_baseline(spark, exported):
    sql = """
        WITH training AS (SELECT * FROM stored_samples WHERE timestamp < '2024-03-12' AND humidity <> 255)
        SELECT count(*), avg(abs(predicted_humidity - humidity)),
            avg(abs(coalesce(mean, (SELECT avg(humidity) FROM training)) - humidity))
        FROM result LEFT JOIN (SELECT device, avg(humidity) AS mean FROM training GROUP BY ALL) USING (device)
        WHERE humidity <> 255"""
    ((row_count, model_mae, baseline_mae),) = run_duckdb_query(
        exported, sql, estimates.impute_humidity(spark, exported)
    )
    assert row_count >= 5000 and model_mae <= 0.7 * baseline_mae


@pytest.mark.parametrize("history", [0, 1, 200])
def test_predicts_humidity_for_all_readings_after_cutoff_without_target_leakage(
    spark, history
):
    training_rows = [
        make_silver_row(
            "a", instant_at(minutes=n), 400 + 5 * n, 40 + n // 10, 20 + n % 3
        )
        for n in range(history)
    ]
    inputs = [
        ("a", 900, 21),
        ("a", None, None),
        ("a", 65535, -127),
        ("a", 2100, 10**9),
        ("new", 500, 20),
    ]

    def run_imputation(observed_humidity):
        holdout_rows = [
            make_silver_row(
                device, instant_at(days=1, hours=n), co2, observed_humidity, temperature
            )
            for n, (device, co2, temperature) in enumerate(inputs)
        ]
        result_df = humidity.fill_humidity(
            make_silver_df(spark, training_rows + holdout_rows), day(2)
        ).orderBy("detailed_timestamp")
        return collect_tuples(result_df, "predicted_humidity", "filled_humidity")

    imputed = run_imputation(255)
    assert len(imputed) == len(inputs) and all(
        0 <= predicted == filled <= 100 for predicted, filled in imputed
    )
    assert run_imputation(7) == [(predicted, 7.0) for predicted, _ in imputed]
    if history == 200:
        assert imputed[0][0] == pytest.approx(50, abs=1)


def test_forecast_beats_device_mean_baseline(spark, exported):
    sql = """
        WITH valid AS (SELECT * FROM stored_samples WHERE co2_level NOT IN (0, 65535)),
        means AS (SELECT device, avg(co2_level) AS mean FROM valid WHERE timestamp < '2024-03-18' GROUP BY ALL)
        SELECT count(*), avg(abs(forecast_co2_level - co2_level)), avg(abs(mean - co2_level))
        FROM valid JOIN result USING (device) JOIN means USING (device)
        WHERE hour_start = date_trunc('hour', detailed_timestamp)"""
    ((row_count, model_mae, baseline_mae),) = run_duckdb_query(
        exported, sql, estimates.forecast_device_co2(spark, exported)
    )
    assert row_count >= 1000 and model_mae <= 0.6 * baseline_mae


def test_forecasts_from_single_reading_and_ignores_readings_after_cutoff(spark):
    rows = [
        make_silver_row("a", instant_at(), 700),
        make_silver_row("a", instant_at(days=3), 9000),
        make_silver_row("faulty", instant_at(), 65535),
        make_silver_row("new", instant_at(days=3)),
    ]
    actual = collect_tuples(
        co2_forecast.forecast_co2(make_silver_df(spark, rows), day(4))
    )
    assert_same_rows(
        actual, [("a", instant_at(days=3, hours=hour), 1, 700.0) for hour in range(24)]
    )


def test_clusters_explain_most_of_the_variance(spark, exported):
    sql = """
        WITH distances AS (
            SELECT cluster_id, value - avg(value) OVER (PARTITION BY name, cluster_id) AS within,
                value - avg(value) OVER (PARTITION BY name) AS overall
            FROM (UNPIVOT result ON COLUMNS('co2_.*'))
        )
        SELECT list_sort(list(DISTINCT cluster_id)), sum(within * within) / sum(overall * overall) FROM distances"""
    ((cluster_ids, unexplained_variance_ratio),) = run_duckdb_query(
        exported, sql, estimates.device_profile_clusters(spark, exported)
    )
    assert cluster_ids == [0, 1, 2, 3, 4] and unexplained_variance_ratio <= 0.3


def test_clustering_drops_incomplete_profiles_and_groups_identical_ones(spark):
    rows = [
        make_silver_row(device, instant_at(hours=hour), 400 + hour)
        for device in "ab"
        for hour in range(24)
    ]
    rows += [
        make_silver_row("a", instant_at(minutes=1), 65535),
        *[make_silver_row("gappy", instant_at(hours=hour)) for hour in range(20)],
    ]
    actual = sorted(
        collect_tuples(usage_clusters.cluster_profiles(make_silver_df(spark, rows)))
    )
    assert actual == [
        (device, 401.5, 405.5, 409.5, 413.5, 417.5, 421.5, actual[0][-1])
        for device in "ab"
    ]
    assert (
        collect_tuples(usage_clusters.cluster_profiles(make_silver_df(spark, []))) == []
    )


def test_injected_anomalies_get_highest_scores(spark):
    rng, rows = random.Random(8), {}
    for device, base_co2 in (("quiet", 450), ("busy", 900)):
        for hours in range(24 * 28):
            instant = instant_at(hours=hours)
            occupied = instant.weekday() < 5 and 8 <= instant.hour < 18
            shared_noise = rng.gauss(0, 1)
            values = (
                base_co2 + 700 * occupied + 50 * shared_noise,
                45 + 4 * shared_noise + rng.gauss(0, 0.7),
                rng.gauss(21, 1),
            )
            rows[device, instant] = make_silver_row(
                device, instant, *map(round, values)
            )
    injected_anomalies = {
        # A normal weekday CO2 level, but on a Sunday.
        ("quiet", instant_at(days=2, hours=12)): (1150, 45, 21),
        # Each value is plausible on its own, but together they break the CO2/humidity correlation.
        ("busy", instant_at(days=4, hours=3)): (1040, 34, 21),
        ("busy", instant_at(days=5, hours=3)): (900, 45, -127),
    }
    rows |= {
        key: make_silver_row(*key, *values)
        for key, values in injected_anomalies.items()
    }
    edge_case_rows = [
        make_silver_row("busy", instant_at(minutes=1), None, None, None),
        make_silver_row("lonely", instant_at(), 500, None, 20),
    ]

    scored_df = anomalies.score_readings(
        make_silver_df(spark, [*rows.values(), *edge_case_rows]),
        make_devices_df(spark, []),
    )
    ranked_df = scored_df.orderBy(F.desc("anomaly_score"))
    actual = collect_tuples(
        ranked_df, "device", "detailed_timestamp", "anomaly_score", "main_measure"
    )
    assert len(actual) == len(rows) + len(edge_case_rows) and all(
        math.isfinite(row[2]) for row in actual
    )
    assert {row[:2] for row in actual[:3]} == set(injected_anomalies)
    assert actual[0][3] == "temperature" and actual[-1] == (
        "busy",
        instant_at(minutes=1),
        0.0,
        None,
    )
    assert 0.5 < actual[len(actual) // 2][2] < 1.5


def test_every_edge_case_reading_gets_finite_anomaly_score(spark, awkward):
    sql = "SELECT count(*) FILTER (isfinite(anomaly_score)) - (SELECT count(*) FROM stored_samples) FROM result"
    assert run_duckdb_query(
        awkward, sql, estimates.reading_anomaly_scores(spark, awkward)
    ) == [(0,)]
