"""DuckDB reference queries for the lookups and reports, using plain window functions over each device's history."""

from airstrata.queries.layers_sql import (
    BRONZE,
    GOLD,
    AVG_MEASURES,
    STORED_SILVER,
    valid_devices_sql,
    clean_readings_sql,
)

_DEVICE_WINDOW = "(PARTITION BY device ORDER BY detailed_timestamp)"
_VALID_UPDATES = valid_devices_sql("device_updates", "code, received")

DEVICE_RANGE_LOOKUP = f"""
    SELECT * FROM {STORED_SILVER} WHERE device = 'Hq7Vz2Rig0Kx' AND timestamp > '2024-02-28' AND timestamp < '2024-03-04'
"""

ENRICH_LEFT_JOIN = f"SELECT s.*, type, area, customer FROM {STORED_SILVER} AS s LEFT JOIN landing_devices ON code = device"

LATEST_READING_PER_DEVICE = f"""
    SELECT s.*, type, area, customer FROM {STORED_SILVER} AS s LEFT JOIN stored_devices ON code = device
    WHERE timestamp <= received QUALIFY row_number() OVER (PARTITION BY device ORDER BY detailed_timestamp DESC) = 1
"""

SILENT_DEVICES = f"""
    SELECT *,
        (SELECT max(detailed_timestamp) FROM {STORED_SILVER} WHERE device = code AND timestamp < '2024-03-16') AS last_seen
    FROM stored_devices
    WHERE code NOT IN (SELECT device FROM stored_samples WHERE timestamp BETWEEN '2024-03-16' AND '2024-03-18')
"""

CUSTOMER_DAILY_REPORT = f"""
    SELECT customer, timestamp, count(*) AS readings, count(DISTINCT device) AS devices, {AVG_MEASURES},
        max(co2_level) AS max_co2_level
    FROM {GOLD} GROUP BY ALL
"""

AREA_TYPE_ROLLUP = " UNION ALL ".join(
    f"SELECT '{grain}' AS grain, year(timestamp)::INTEGER AS year, month, {columns}, count(*) AS readings, {AVG_MEASURES} "
    f"FROM {GOLD} GROUP BY ALL"
    for grain, columns in (
        ("type", "area, type"),
        ("area", "area, NULL"),
        ("month", "NULL, NULL"),
    )
)

REPORT_BY_AREA_AS_OF = f"""
    SELECT month(timestamp)::INTEGER AS month, nullif(if(u.code IS NULL, d.area, u.area), '') AS area,
        count(*) AS readings, {AVG_MEASURES}
    FROM {clean_readings_sql(BRONZE)} AS s
    ASOF LEFT JOIN {_VALID_UPDATES} AS u ON u.code = s.device AND u.received <= s.timestamp
    LEFT JOIN stored_devices AS d ON d.code = s.device
    GROUP BY ALL
"""

DEVICE_HISTORY = f"""
    SELECT code, type, area, customer, received AS valid_from, lead(received) OVER timeline AS valid_until
    FROM (
        SELECT * FROM (SELECT *, NULL::DATE AS received FROM stored_devices UNION ALL SELECT * FROM {_VALID_UPDATES})
        QUALIFY lag([type, area, customer]) OVER (PARTITION BY code ORDER BY received NULLS FIRST)
            IS DISTINCT FROM [type, area, customer]
    )
    WINDOW timeline AS (PARTITION BY code ORDER BY received NULLS FIRST)
"""

TOP_CO2_DEVICES = f"""
    SELECT month, area,
        row_number() OVER (PARTITION BY month, area ORDER BY avg_co2_level DESC, device)::INTEGER AS place,
        device, readings, avg_co2_level
    FROM (
        SELECT month, area, device, count(*) AS readings, avg(co2_level) AS avg_co2_level
        FROM {GOLD} WHERE co2_level NOT IN (0, 65535) GROUP BY ALL HAVING count(*) >= 20
    )
    QUALIFY place <= 10
"""

REPORTING_GAPS = f"""
    SELECT device, lag(detailed_timestamp) OVER {_DEVICE_WINDOW} AS gap_start, detailed_timestamp AS gap_end,
        (epoch_us(gap_end) - epoch_us(gap_start)) // 1000 AS gap_ms
    FROM {STORED_SILVER} WHERE timestamp <= received QUALIFY gap_end > gap_start + INTERVAL 6 HOUR
"""

HIGH_CO2_EPISODES = f"""
    WITH marked AS (
        SELECT *, lag(co2_level) OVER {_DEVICE_WINDOW} > 1200
            AND detailed_timestamp <= lag(detailed_timestamp) OVER {_DEVICE_WINDOW} + INTERVAL 6 HOUR AS continues
        FROM {STORED_SILVER} WHERE co2_level NOT IN (0, 65535)
    ), numbered AS (
        SELECT *, sum(if(continues, 0, 1)) OVER {_DEVICE_WINDOW} AS episode FROM marked WHERE co2_level > 1200
    )
    SELECT device, min(detailed_timestamp) AS started, max(detailed_timestamp) AS ended, count(*) AS readings,
        max(co2_level) AS peak_co2_level
    FROM numbered GROUP BY device, episode HAVING count(*) >= 3
"""

STUCK_SENSOR_RUNS = f"""
    SELECT device, min(detailed_timestamp) AS started, max(detailed_timestamp) AS ended, count(*) AS readings,
        co2_level, humidity, temperature
    FROM (
        SELECT *, row_number() OVER {_DEVICE_WINDOW} - row_number() OVER (
            PARTITION BY device, co2_level, humidity, temperature ORDER BY detailed_timestamp
        ) AS run
        FROM {STORED_SILVER} WHERE co2_level IS NOT NULL AND humidity IS NOT NULL AND temperature IS NOT NULL
    )
    GROUP BY device, run, co2_level, humidity, temperature HAVING count(*) >= 6
"""

TRAILING_DAY_AVERAGES = f"""
    SELECT device, detailed_timestamp, count(*) OVER last_day AS readings,
        avg(co2_level) OVER last_day AS avg_co2_level, avg(humidity) OVER last_day AS avg_humidity,
        avg(temperature) OVER last_day AS avg_temperature
    FROM {STORED_SILVER}
    WINDOW last_day AS (PARTITION BY device ORDER BY epoch_us(detailed_timestamp) RANGE 86399999999 PRECEDING)
"""

RESAMPLE_DEVICE_HOURS = f"""
    WITH points AS (
        UNPIVOT (
            SELECT device, epoch_us(detailed_timestamp) AS t, nullif(nullif(co2_level, 0), 65535) AS co2,
                nullif(humidity, 255) AS humidity, nullif(temperature, -127) AS temperature
            FROM {STORED_SILVER} WHERE timestamp <= received
        ) ON co2, humidity, temperature INTO NAME measure VALUE v
    ), lines AS (
        SELECT *, lead(t) OVER w AS t1, lead(v) OVER w AS v1 FROM points
        WINDOW w AS (PARTITION BY device, measure ORDER BY t) QUALIFY t1 - t BETWEEN 1 AND 21600000000
    ), pieces AS (
        SELECT *, greatest(t, hour) - t AS a, least(t1, hour + 3600000000) - t AS b
        FROM (SELECT *, unnest(range(t // 3600000000 * 3600000000, t1, 3600000000)) AS hour FROM lines)
    ), hours AS (
        SELECT device, measure, hour, sum(b - a) / 3600000000 AS coverage,
            sum((b - a) * (v + (v1::DOUBLE - v) * (a + b) / 2 / (t1 - t))) / sum(b - a) AS mean
        FROM pieces GROUP BY ALL
    )
    SELECT device, make_timestamp(hour) AS hour_start,
        max(mean) FILTER (measure = 'co2') AS avg_co2_level,
        max(mean) FILTER (measure = 'humidity') AS avg_humidity,
        max(mean) FILTER (measure = 'temperature') AS avg_temperature,
        coalesce(max(coverage) FILTER (measure = 'co2'), 0) AS co2_coverage,
        coalesce(max(coverage) FILTER (measure = 'humidity'), 0) AS humidity_coverage,
        coalesce(max(coverage) FILTER (measure = 'temperature'), 0) AS temperature_coverage
    FROM hours GROUP BY device, hour
"""
