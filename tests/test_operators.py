"""Test skew-resistant operators against pure-Python reference implementations on small random inputs."""

import random
import re
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import pairwise

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from airstrata.operators.clipping import compute_sigma_clipped_stats
from airstrata.operators.dedupe import (
    collapse_duplicates,
    find_repeated_keys,
    deduplicate_within_batches,
)
from airstrata.operators.enrich import enrich_as_of
from airstrata.operators.ranking import find_skewed_key_hashes, number_rows
from airstrata.operators.timelines import (
    find_gaps,
    find_runs,
    merge_spans,
    spans,
    compute_trailing_averages,
)
from tests.helpers import (
    assert_same_rows,
    instant_at,
    collect_multiset,
    day,
    get_final_plan,
    make_df,
    collect_tuples,
)

GAP = timedelta(hours=6)
TIMELINE_SCHEMA = "key string, taken timestamp, state int, value int"


@pytest.fixture(scope="module")
def timelines():
    """Return time-ordered rows per key, with timestamps on, just before and just after the tested boundaries."""
    rng, rows_by_key = random.Random(3), {}
    steps = [
        timedelta(microseconds=1),
        timedelta(minutes=20),
        timedelta(hours=1),
        GAP,
        GAP * 4,
        GAP * 9,
    ]
    for key in [None, "", *map(str, range(30))]:
        event_time = instant_at(days=rng.choice([0, -19_785]))
        state = None
        rows = []
        for _ in range(rng.choice([1, 2, 150])):
            event_time += rng.choices(steps, [2, 8, 8, 3, 1, 1])[0]
            state = rng.choice([None, 0, 1]) if rng.random() < 0.3 else state
            rows.append(
                (key, event_time, state, rng.choice([None, rng.randrange(-50, 50)]))
            )
        rows_by_key[key] = rows
    return rows_by_key


@pytest.fixture(scope="module")
def shuffled(spark, timelines):
    rows = [row for timeline in timelines.values() for row in timeline]
    return make_df(spark, random.Random(4).sample(rows, len(rows)), TIMELINE_SCHEMA)


def split(rows, is_same_group):
    groups = [[rows[0]]]
    for previous_row, row in pairwise(rows):
        if is_same_group(previous_row, row):
            groups[-1].append(row)
        else:
            groups.append([row])
    return groups


def test_find_gaps_matches_reference(shuffled, timelines):
    expected = [
        (a[0], a[1], b[1])
        for rows in timelines.values()
        for a, b in pairwise(rows)
        if b[1] - a[1] > GAP
    ]
    assert_same_rows(collect_tuples(find_gaps(shuffled, "key", "taken", GAP)), expected)


def test_session_merge_is_order_independent(shuffled, timelines):
    def merge_sessions(spans_df):
        return merge_spans(spans_df, "key", GAP)

    first_df, second_df = (
        spans(shuffled.filter(f"value IS {null_check}"), "key", "taken", GAP)
        for null_check in ("NULL", "NOT NULL")
    )
    expected = [
        (key, session[0][1], session[-1][1], len(session))
        for key, rows in timelines.items()
        for session in split(rows, lambda a, b: b[1] - a[1] <= GAP)
    ]
    assert_same_rows(
        collect_tuples(merge_sessions(merge_sessions(first_df).unionByName(second_df))),
        expected,
    )


@pytest.mark.parametrize("max_gap", [None, GAP])
@pytest.mark.parametrize(
    ("min_length", "slice_length"),
    [(1, GAP), (3, timedelta(minutes=50)), (4, timedelta(days=2))],
)
def test_find_runs_matches_reference(
    shuffled, timelines, max_gap, min_length, slice_length
):
    expected = [
        (
            key,
            run[0][2],
            run[0][1],
            run[-1][1],
            len(run),
            max([r[3] for r in run if r[3] is not None], default=None),
        )
        for key, rows in timelines.items()
        for run in split(
            rows,
            lambda a, b: a[2] == b[2] and (max_gap is None or b[1] - a[1] <= max_gap),
        )
        if len(run) >= min_length
    ]
    options = {
        "min_length": min_length,
        "max_gap": max_gap,
        "slice_length": slice_length,
    }
    assert_same_rows(
        collect_tuples(
            find_runs(shuffled, "key", "taken", ["state"], peaks=["value"], **options)
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("span", "slices"), [(timedelta(days=1), 4), (timedelta(days=1), 1), (GAP, 18)]
)
def test_trailing_averages_match_reference(shuffled, timelines, span, slices):
    expected = []
    for key, rows in timelines.items():
        for _, event_time, *_ in rows:
            window = [
                row[3] for row in rows if event_time - span < row[1] <= event_time
            ]
            values = [value for value in window if value is not None]
            expected.append(
                (
                    key,
                    event_time,
                    len(window),
                    statistics.fmean(values) if values else None,
                )
            )
    assert_same_rows(
        collect_tuples(
            compute_trailing_averages(
                shuffled, "key", "taken", ["value"], span, slices=slices
            )
        ),
        expected,
    )


def test_trailing_average_is_unaffected_by_large_values_outside_window(spark):
    values_by_hour = {0: 2**62, 1: 2**63 - 1, 12: 400, 24: 500, 30: 600, 36: 700}
    timeline = [
        ("a", instant_at(hours=hour), value) for hour, value in values_by_hour.items()
    ]
    df = make_df(spark, timeline, "key string, taken timestamp, value long")
    averages_df = compute_trailing_averages(
        df, "key", "taken", ["value"], timedelta(days=1)
    )
    assert collect_tuples(averages_df.orderBy("taken"), "readings", "avg_value")[
        -2:
    ] == [(3, 500.0), (3, 600.0)]
    assert re.search(
        r"Exchange hashpartitioning\(key#\d+, _slice#", get_final_plan(averages_df)
    )


@pytest.mark.parametrize("heavy_rows", [40, 1_000_000])
def test_number_rows_matches_reference_with_and_without_skew_handling(
    spark, heavy_rows
):
    rng = random.Random(5)
    keys = rng.choices([None, "hot", *map(str, range(80))], [40, 40, *[1] * 80], k=1500)
    rows = [(key, rng.choice([None, 1, 1, 1, rng.randrange(99)])) for key in keys]
    values_by_key = defaultdict(list)
    for key, value in rows:
        values_by_key[key].append(value)
    expected = [
        (key, value, row_number, len(values))
        for key, values in values_by_key.items()
        for row_number, value in enumerate(
            sorted(values, key=lambda value: (value is not None, value)), 1
        )
    ]

    df = make_df(spark, rows, "key string, value int").repartition(6)
    assert len(find_skewed_key_hashes(df, ["key"], heavy_rows)) == (
        2 if heavy_rows == 40 else 0
    )
    assert collect_multiset(
        number_rows(df, ["key"], ["value"], heavy_rows=heavy_rows)
    ) == Counter(expected)


def reference_sigma_clip(values):
    total_count, iterations = len(values), 0
    while True:
        mean = Fraction(sum(values), len(values))
        variance = sum((value - mean) ** 2 for value in values) / len(values)
        inliers = [value for value in values if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(values):
            return (
                len(inliers),
                total_count - len(inliers),
                iterations,
                float(mean),
                float(variance) ** 0.5,
            )
        values, iterations = inliers, iterations + 1


@pytest.mark.parametrize("task_values", [100_000, 25, 1])
def test_sigma_clipped_stats_match_reference(spark, task_values):
    rng = random.Random(6)
    samples = {
        "single": [7],
        "exactly on the bound": [400] * 9 + [65535],
        "one round after another": [0] * 40 + [20**power for power in range(1, 6)],
        "on a bound that doubles miss": [400] * 9 + [407],
        "huge": [2**62] + [-5] * 30,
        "huge and close together": [2**62 + 400] * 9 + [2**62 + 407],
        "huge with an outlier": [-(2**62)] * 20 + [-(2**62) + 1] * 20 + [-(2**62) + 9],
        "the ends of a long": [-(2**63), 2**63 - 1],
        "wide and clean": list(range(60)),
        "wide with outliers": [*range(40), 900, -70_000],
        "wide until clipped": [*range(24)] * 3 + [500, 501, 90_000],
        "random": [round(rng.gauss(500, 4)) for _ in range(300)] + [0, 3000],
    }
    rows = [
        (key, value) for key, values in samples.items() for value in [*values, None]
    ] + [("only null", None)]
    stats_df = compute_sigma_clipped_stats(
        make_df(spark, rows, "key string, co2 long"),
        "key",
        "co2",
        task_values=task_values,
    )
    assert_same_rows(
        collect_tuples(stats_df),
        [(key, *reference_sigma_clip(values)) for key, values in samples.items()],
    )


def test_as_of_join_uses_latest_value_even_if_null(spark):
    history = [
        ("a", None, "first"),
        ("a", day(3), "second"),
        ("a", day(5), None),
        ("b", day(3), "only"),
    ]
    facts_df = make_df(
        spark,
        [(key, day(day_number)) for key in "abc" for day_number in (2, 3, 4, 5)],
        "key string, day date",
    )
    enriched_df = enrich_as_of(
        facts_df,
        make_df(spark, history, "key string, day date, area string"),
        "key",
        "day",
        ["area"],
    )
    assert [
        area for _, _, area in collect_tuples(enriched_df.orderBy("key", "day"))
    ] == [
        *["first", "second", "second", None],
        *[None, "only", "only", "only"],
        *[None] * 4,
    ]


@settings(
    max_examples=10,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.tuples(*[st.sampled_from([None, "", "a"])] * 3), max_size=12))
def test_deduplication_uses_null_safe_equality(spark, rows):
    df = make_df(spark, rows, "key string, x string, y string")
    row_counts = Counter(row[0] for row in rows)
    distinct_counts = Counter(row[0] for row in set(rows))
    assert dict(
        collect_tuples(collapse_duplicates(df, ["key"]), "key", "ambiguous")
    ) == {k: n > 1 for k, n in distinct_counts.items()}
    assert dict(collect_tuples(find_repeated_keys(df, ["key"]))) == {
        key: n for key, n in row_counts.items() if n > 1
    }
    assert collect_multiset(deduplicate_within_batches(df.coalesce(1))) == Counter(
        set(rows)
    )
