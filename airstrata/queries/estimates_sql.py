"""DuckDB reference queries for the two models whose results are exactly defined."""

from airstrata.queries.layers_sql import GOLD

# 3-sigma clipping in integer arithmetic: keep a value while (n * value - sum)^2 <= 9 * (n * sum of squares - sum^2).
CLIPPED_DEVICE_BASELINES = """
    WITH RECURSIVE rounds AS (
        SELECT device, 0 AS rounds, count(*) AS everything, list(co2_level::HUGEINT) AS remaining
        FROM stored_samples WHERE co2_level IS NOT NULL GROUP BY device
        UNION ALL
        SELECT device, rounds + 1, everything, kept FROM (
            SELECT *, list_filter(
                remaining, lambda v: (n * v - total) * (n * v - total) <= 9 * (n * squares - total * total)
            ) AS kept
            FROM (
                SELECT *, len(remaining) AS n, list_sum(remaining) AS total,
                    list_sum(list_transform(remaining, lambda v: v * v)) AS squares
                FROM rounds
            )
        ) WHERE len(kept) < n
    )
    SELECT device, len(remaining) AS kept, everything - len(remaining) AS removed, rounds,
        list_sum(remaining) / kept AS baseline,
        sqrt(kept * list_sum(list_transform(remaining, lambda v: v * v)) - list_sum(remaining) * list_sum(remaining))
            / kept AS spread
    FROM rounds QUALIFY row_number() OVER (PARTITION BY device ORDER BY rounds DESC) = 1
"""

_ITERATION_CTES = "".join(f""",
    levels_{iteration} AS (SELECT *, avg(temperature - effect) OVER (PARTITION BY device) AS level FROM effects_{iteration - 1}),
    effects_{iteration} AS (
        SELECT device, area, hour, temperature, avg(temperature - level) OVER (PARTITION BY area, hour) AS effect
        FROM levels_{iteration}
    )""" for iteration in range(1, 11))

ADJUSTED_DEVICE_TEMPERATURES = f"""
    WITH effects_0 AS (
        SELECT device, area, date_trunc('hour', detailed_timestamp) AS hour, temperature, 0::DOUBLE AS effect
        FROM {GOLD} WHERE temperature <> -127
    ){_ITERATION_CTES}
    SELECT device, area, count(*) AS readings, avg(temperature) AS avg_temperature, min(level) AS adjusted_temperature
    FROM levels_10 GROUP BY ALL
"""
