"""DuckDB SQL that computes the expected results of plain upserts and overwrites."""

from airstrata.queries.layers_sql import BRONZE, STORED_SILVER

UPSERT_PLAIN = """
    WITH applied AS (
        SELECT * FROM landing_devices
        QUALIFY code IS NULL OR count(*) OVER (PARTITION BY code) = 1 OR code NOT IN (SELECT code FROM stored_devices)
    )
    SELECT * FROM applied UNION ALL SELECT * FROM stored_devices ANTI JOIN applied USING (code)
"""

UPSERT_CONFLICTS = f"""
    SELECT device, detailed_timestamp, count(*) AS source_rows
    FROM {BRONZE} AS b JOIN {STORED_SILVER} AS s USING (device, detailed_timestamp) GROUP BY ALL HAVING count(*) > 1
"""

UPSERT_MAPPED_KEYS = (
    f"SELECT * REPLACE (trim(device, ' ') AS device) FROM {STORED_SILVER}"
)

_DAY_SUMMARY = "received, count(*) AS landed, count(DISTINCT device) AS devices, avg(co2_level) AS avg_co2_level"

OVERWRITE_PARTITIONED_TABLE = f"SELECT {_DAY_SUMMARY} FROM resent_samples GROUP BY ALL"

OVERWRITE_LISTED_PARTITIONS = f"""
    {OVERWRITE_PARTITIONED_TABLE}
    UNION ALL
    SELECT {_DAY_SUMMARY} FROM landing_samples WHERE received NOT IN (SELECT received FROM resent_samples) GROUP BY ALL
"""
