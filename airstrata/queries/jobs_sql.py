"""DuckDB reference queries for the output of the bundled job specs."""

from airstrata.queries.layers_sql import (
    GOLD,
    AVG_MEASURES,
    STORED_SILVER,
    clean_readings_sql,
    typed_readings_sql,
)

CONFIGURED_JOB = """
    SELECT device, received, count(*) AS landed, count(DISTINCT timestamp) AS distinct_times,
        max(co2_level) AS max_co2_level
    FROM landing_samples WHERE device IS NOT NULL AND received BETWEEN '2024-03-20' AND '2024-03-30' GROUP BY ALL
"""

CONFIGURED_SQL_SIDE_TABLE = """
    SELECT year(l_shipdate)::INTEGER AS ship_year, o_orderpriority, count(*) AS line_count,
        count(DISTINCT l_orderkey) AS order_count, avg(l_quantity) AS avg_quantity
    FROM lineitem LEFT JOIN orders ON o_orderkey = l_orderkey GROUP BY ALL
"""

CUSTOM_STEP_JOB = " UNION ALL ".join(
    f"SELECT device, detailed_timestamp, timestamp, '{measure}' AS measure, {measure} AS amount "
    f"FROM {STORED_SILVER} WHERE {measure} IS NOT NULL"
    for measure in ("co2_level", "humidity", "temperature")
)

ENVIRONMENT_RUNS = " UNION ALL ".join(
    f"SELECT '{env}' AS env, timestamp, count(*) AS readings, count(DISTINCT device) AS devices "
    f"FROM {clean_readings_sql(typed_readings_sql(source_table))} GROUP BY ALL"
    for env, source_table in (
        ("nonprod", "landing_samples"),
        ("preprod", "resent_samples"),
    )
)

OVERWRITE_TABLE = """
    SELECT code, nullif(lower(trim(type, ' ')), '') AS type, nullif(lower(trim(area, ' ')), '') AS area, customer
    FROM stored_devices
"""

DATED_REPORT_HISTORY = f"""
    SELECT DATE '2024-03-05' AS run_date, month, area, {AVG_MEASURES} FROM {GOLD} WHERE received < '2024-03-05' GROUP BY ALL
    UNION ALL
    SELECT DATE '2024-03-19', month, area, {AVG_MEASURES} FROM {GOLD} GROUP BY ALL
"""
