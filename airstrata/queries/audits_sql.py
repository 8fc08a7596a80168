"""DuckDB reference queries for the audits, written for clarity rather than brevity."""

from airstrata.queries.layers_sql import (
    BRONZE,
    DEDUP_ORDER,
    STORED_SILVER,
    clean_readings_sql,
    deduplicate_sql,
    typed_readings_sql,
)

_RANKED_DUPLICATES = f"""(
    SELECT *, row_number() OVER (key ORDER BY {DEDUP_ORDER})::INTEGER AS copy_number, count(*) OVER key AS copies,
        device IS NULL OR detailed_timestamp IS NULL AS no_key, received - timestamp >= 2 AS late
    FROM {BRONZE} WINDOW key AS (PARTITION BY device, detailed_timestamp)
)"""

# The rows that remain when each arrival day is cleaned independently.
_DAILY_DEDUPLICATED = f"""(
    SELECT * FROM {BRONZE} WHERE device IS NOT NULL AND detailed_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device, detailed_timestamp, received ORDER BY {DEDUP_ORDER}) = 1
        AND received - timestamp < 2
)"""

RANK_COPIES = f"""
    SELECT device, detailed_timestamp, copy_number, copies, co2_level, humidity, temperature, received FROM {_RANKED_DUPLICATES}
"""

DEDUPLICATE = f"SELECT * FROM {deduplicate_sql(BRONZE)}"

FIND_DUPLICATE_KEYS = f"""
    SELECT device, detailed_timestamp, count(*) AS copies,
        count(DISTINCT [co2_level, humidity, temperature]) AS variants,
        min(received) AS first_received, max(received) AS last_received
    FROM {BRONZE} GROUP BY ALL HAVING count(*) > 1
"""

FIND_LATE_ARRIVALS = (
    f"SELECT *, (received - timestamp)::INTEGER AS delay FROM {BRONZE} WHERE delay > 1"
)

DROP_LATE_ARRIVALS = f"SELECT * FROM {BRONZE} WHERE received - timestamp <= 1"

_RULES = {
    "missing_key": "WHERE device IS NULL OR detailed_timestamp IS NULL",
    "repeated_key": "GROUP BY device, detailed_timestamp HAVING count(*) > 1",
    "late_row": "WHERE received - timestamp >= 2",
    "missing_measure": "WHERE co2_level IS NULL OR humidity IS NULL OR temperature IS NULL",
}
QUALITY_GATE = (
    f"WITH bronze AS {BRONZE}, silver AS {clean_readings_sql(BRONZE)} "
    + " UNION ALL ".join(
        f"SELECT '{layer}' AS layer, '{rule}' AS rule, EXISTS (SELECT 1 FROM {layer} {violation_clause}) AS violated"
        for layer in ("bronze", "silver")
        for rule, violation_clause in _RULES.items()
    )
)

LAYER_RECONCILIATION = f"""
    SELECT received, count(*) AS landed, count(*) FILTER (r.no_key) AS no_key,
        count(*) FILTER (NOT r.no_key AND copy_number > 1) AS extra_copies,
        count(*) FILTER (NOT r.no_key AND copy_number = 1 AND r.late) AS late,
        count(*) FILTER (NOT r.no_key AND copy_number = 1 AND NOT r.late) AS kept
    FROM {_RANKED_DUPLICATES} AS r GROUP BY received
"""

LOST_ON_TIME_READINGS = f"""
    SELECT device, detailed_timestamp, received AS winner_received, humidity AS winner_humidity,
        count(*) FILTER (NOT late) OVER (PARTITION BY device, detailed_timestamp) AS on_time_copies
    FROM {_RANKED_DUPLICATES} WHERE NOT no_key QUALIFY copy_number = 1 AND late AND on_time_copies > 0
"""

BATCH_ORDER_DRIFT = f"""
    WITH daily AS (
        SELECT * FROM {_DAILY_DEDUPLICATED}
        QUALIFY row_number() OVER (PARTITION BY device, detailed_timestamp ORDER BY received DESC) = 1
    )
    SELECT device, detailed_timestamp, f.received AS full_received, f.humidity AS full_humidity,
        d.received AS daily_received, d.humidity AS daily_humidity
    FROM daily AS d LEFT JOIN {clean_readings_sql(BRONZE)} AS f USING (device, detailed_timestamp)
    WHERE f.received IS DISTINCT FROM d.received OR f.humidity IS DISTINCT FROM d.humidity
        OR f.co2_level IS DISTINCT FROM d.co2_level OR f.temperature IS DISTINCT FROM d.temperature
"""

EVENT_DAYS_TO_REFRESH = f"SELECT received, timestamp, count(*) AS readings FROM {_DAILY_DEDUPLICATED} GROUP BY ALL"

SILVER_CHANGE_COUNTS = f"""
    WITH compared AS (
        SELECT b.timestamp, s.received IS NULL AS is_new,
            b.received IS NOT DISTINCT FROM s.received AND b.co2_level IS NOT DISTINCT FROM s.co2_level
            AND b.humidity IS NOT DISTINCT FROM s.humidity AND b.temperature IS NOT DISTINCT FROM s.temperature AS same
        FROM {clean_readings_sql(typed_readings_sql("resent_samples"))} AS b LEFT JOIN {STORED_SILVER} AS s USING (device, detailed_timestamp)
    )
    SELECT timestamp, count(*) FILTER (is_new) AS inserted, count(*) FILTER (NOT is_new AND NOT same) AS updated,
        count(*) FILTER (same) AS unchanged
    FROM compared GROUP BY ALL
"""

DEVICE_CHANGE_FEED = """
    WITH delivered AS (
        SELECT *, count(*) OVER (PARTITION BY code) AS versions
        FROM (SELECT DISTINCT * FROM landing_devices WHERE code IS NOT NULL)
        QUALIFY row_number() OVER (PARTITION BY code) = 1
    )
    SELECT code, CASE
            WHEN versions IS NULL THEN 'not_delivered' WHEN versions > 1 THEN 'rejected'
            WHEN s.code IS NULL THEN 'inserted'
            WHEN s.type IS NOT DISTINCT FROM d.type AND s.area IS NOT DISTINCT FROM d.area
                AND s.customer IS NOT DISTINCT FROM d.customer THEN 'unchanged'
            ELSE 'updated' END AS outcome,
        s.type AS old_type, s.area AS old_area, s.customer AS old_customer,
        if(versions = 1, d.type, s.type) AS new_type, if(versions = 1, d.area, s.area) AS new_area,
        if(versions = 1, d.customer, s.customer) AS new_customer
    FROM stored_devices AS s FULL JOIN delivered AS d USING (code)
"""

_IS_BLANK_TIMESTAMP = "coalesce(trim(timestamp, ' '), '') = ''"
TIMESTAMP_PARSE_AUDIT = f"""
    SELECT received, outcome, count(*) AS landed, count(DISTINCT device) AS devices FROM (
        SELECT received, device, 'missing' AS outcome FROM landing_samples WHERE {_IS_BLANK_TIMESTAMP}
        UNION ALL
        SELECT received, device, CASE WHEN detailed_timestamp IS NOT NULL THEN 'instant'
            WHEN timestamp IS NOT NULL THEN 'day_only' ELSE 'unreadable' END
        FROM {typed_readings_sql("landing_samples", f"NOT ({_IS_BLANK_TIMESTAMP})")}
    ) GROUP BY ALL
"""

LANDING_MEASURE_PROFILE = " UNION ALL ".join(
    f"""
    SELECT received, '{name}' AS measure, count(*) AS landed, count(*) - count({name}) AS missing,
        count(*) FILTER ({name} IN {fault_codes}) AS faults, min({name}) FILTER ({name} NOT IN {fault_codes}) AS lowest,
        max({name}) FILTER ({name} NOT IN {fault_codes}) AS highest, avg({name}) FILTER ({name} NOT IN {fault_codes}) AS mean
    FROM landing_samples GROUP BY ALL
    """
    for name, fault_codes in (
        ("co2_level", "(0, 65535)"),
        ("humidity", "(255)"),
        ("temperature", "(-127)"),
    )
)

ARRIVAL_DELAY_HISTOGRAM = f"""
    SELECT *, sum(landed) OVER (PARTITION BY type ORDER BY delay) / sum(landed) OVER (PARTITION BY type) AS share_within
    FROM (
        SELECT type, (received - timestamp)::INTEGER AS delay, count(*) AS landed
        FROM {BRONZE} AS b LEFT JOIN stored_devices ON code = device WHERE timestamp IS NOT NULL GROUP BY ALL
    )
"""

_NORMALIZE_CODE_TEMPLATE = "translate(trim({}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
UNKNOWN_DEVICES = f"""
    SELECT *, (
        SELECT min(code) FROM stored_devices WHERE {_NORMALIZE_CODE_TEMPLATE.format("code")} = {_NORMALIZE_CODE_TEMPLATE.format("device")}
    ) AS likely_code
    FROM (
        SELECT device, count(*) AS landed, min(received) AS first_received, max(received) AS last_received
        FROM landing_samples WHERE device IS NOT NULL AND device NOT IN (SELECT code FROM stored_devices) GROUP BY ALL
    )
"""
