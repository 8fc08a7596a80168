"""DuckDB reference queries for the landing zone and bronze."""

from airstrata.queries.layers_sql import (
    BRONZE,
    CORRECTED_BRONZE,
    TIMESTAMP_PATTERN,
    JSON_OBJECTS,
    PARSED_LINES,
    UPDATED_DEVICES,
    valid_devices_sql,
    json_integer_sql,
    typed_readings_sql,
)

BRONZE_DEVICES = f"SELECT * FROM {UPDATED_DEVICES}"

DEVICE_UPDATES_REPLAY = f"""
    SELECT * FROM (
        SELECT code, type, area, customer, received AS last_received FROM {valid_devices_sql("device_updates", "code, received")}
        UNION ALL
        SELECT *, NULL FROM stored_devices
    )
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY last_received DESC NULLS LAST) = 1
"""

BRONZE_SAMPLES = f"SELECT * FROM {BRONZE}"

BRONZE_FIX_DAYS = f"SELECT * FROM {CORRECTED_BRONZE}"


def _has_wrong_type(key: str) -> str:
    return f"""((doc ->> '{key}') IS NOT NULL AND {json_integer_sql(f"doc -> '{key}'")} IS NULL)"""


BRONZE_RAW_LINES = f"SELECT * FROM {typed_readings_sql(PARSED_LINES)}"

LANDING_QUARANTINE = rf"""
    SELECT received, file_name, line, CASE
        WHEN doc IS NULL THEN 'malformed'
        WHEN {_has_wrong_type("CO2_level")} OR {_has_wrong_type("humidity")} OR {_has_wrong_type("temperature")} THEN 'wrong_type'
        WHEN (doc ->> 'device') IS NULL THEN 'no_device'
        WHEN (doc ->> 'timestamp') IS NULL THEN 'no_timestamp'
        WHEN NOT regexp_full_match(doc ->> 'timestamp', '{TIMESTAMP_PATTERN}')
            OR try_cast(rtrim(doc ->> 'timestamp', 'Z') AS TIMESTAMP) IS NULL THEN 'bad_timestamp'
    END AS reason
    FROM {JSON_OBJECTS} WHERE regexp_matches(line, '\S') AND reason IS NOT NULL
"""

INFER_LANDING_SCHEMA = f"""
    WITH fields AS (
        SELECT received, doc, unnest(json_keys(doc)) AS field FROM {JSON_OBJECTS} WHERE doc IS NOT NULL
    ), kinds AS (
        SELECT received, field, CASE
            WHEN {json_integer_sql("doc -> field")} IS NOT NULL THEN 'bigint'
            ELSE CASE json_type(doc -> field)
                WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                WHEN 'OBJECT' THEN 'struct' WHEN 'ARRAY' THEN 'array' ELSE 'double' END
        END AS kind
        FROM fields
    )
    SELECT field,
        CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
            WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double' ELSE 'string' END AS inferred_type,
        count(kind) AS filled_lines, min(received) AS first_received
    FROM kinds GROUP BY field
"""

LANDED_DAY_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS source, received, count(*) AS landed FROM {name} GROUP BY ALL"
    for name in ("landing_samples", "resent_samples", "landing_lines")
)

SCAN_WITH_OPTIONS = """
    SELECT CASE WHEN received < '2024-04-01' THEN 'csv' ELSE 'orc' END AS source_format, * FROM landing_samples
"""

SCAN_JSON = "SELECT * FROM landing_samples"

SCAN_PARTITION_PATHS = """
    SELECT * FROM landing_samples QUALIFY dense_rank() OVER (ORDER BY received DESC) <= 7
"""
