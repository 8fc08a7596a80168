"""Batch queries in DuckDB SQL that compute the expected final output of the streaming jobs."""

from airstrata.queries.ingest_sql import BRONZE_RAW_LINES, DEVICE_UPDATES_REPLAY
from airstrata.queries.layers_sql import (
    BRONZE,
    GOLD,
    GOLD_SAMPLES,
    AVG_MEASURES,
    clean_readings_sql,
)

_ON_TIME_READINGS = f"""(
    SELECT * FROM {BRONZE}
    WHERE device IS NOT NULL AND detailed_timestamp IS NOT NULL AND received - timestamp IN (0, 1)
)"""

STREAM_BRONZE_INGEST = BRONZE_RAW_LINES
STREAM_DEVICE_UPSERT = DEVICE_UPDATES_REPLAY
STREAM_GOLD_ENRICH = GOLD_SAMPLES
STREAM_SILVER_UPSERT = f"SELECT * FROM {clean_readings_sql(BRONZE)}"
STREAM_AVERAGE_REPORT = (
    f"SELECT month, area, count(*) AS readings, {AVG_MEASURES} FROM {GOLD} GROUP BY ALL"
)

STREAM_HOURLY_AREA_AVERAGES = f"""
    SELECT date_trunc('hour', detailed_timestamp) AS hour_start, nullif(area, '') AS area, count(*) AS readings, {AVG_MEASURES}
    FROM (SELECT DISTINCT device, detailed_timestamp, co2_level, humidity, temperature FROM {_ON_TIME_READINGS})
    LEFT JOIN stored_devices ON code = device GROUP BY ALL
"""

STREAM_DEVICE_SESSIONS = f"""
    WITH marked AS (
        SELECT device, detailed_timestamp AS taken, count(*) AS landed,
            taken <= lag(taken) OVER (PARTITION BY device ORDER BY taken) + INTERVAL 6 HOUR AS continues
        FROM {_ON_TIME_READINGS} GROUP BY device, taken
    )
    SELECT device, min(taken) AS started, max(taken) AS ended, sum(landed)::BIGINT AS landed
    FROM (SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY device ORDER BY taken) AS session FROM marked)
    GROUP BY device, session
"""
