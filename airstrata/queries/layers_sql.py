"""DuckDB reference queries for the layers and their reports, over views named after the exported tables.

The other SQL modules reuse the query builders defined here. All timestamps are timezone-naive UTC.
"""

SILVER_COLUMNS = (
    "device, co2_level, humidity, temperature, timestamp, detailed_timestamp, received"
)
AVG_MEASURES = "avg(co2_level) AS avg_co2_level, avg(humidity) AS avg_humidity, avg(temperature) AS avg_temperature"
DEDUP_ORDER = (
    "humidity NULLS FIRST, received, co2_level NULLS FIRST, temperature NULLS FIRST"
)

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
TIMESTAMP_PATTERN = _DATE_PATTERN + r"[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,3}Z?"

STORED_SILVER = """(
    SELECT * REPLACE (make_timestamp(epoch_us(detailed_timestamp)) AS detailed_timestamp) FROM stored_samples
)"""


def typed_readings_sql(source: str, condition: str = "true", further: str = "") -> str:
    """Build a subquery that parses the event day and event timestamp of raw readings."""
    return f"""(
        SELECT co2_level, device, humidity, temperature,
            CASE WHEN regexp_matches(timestamp, '^ *{_DATE_PATTERN}([T ]|$)') AND NOT ltrim(timestamp, ' ') ^@ '0000'
                THEN try_cast(ltrim(timestamp, ' ')[:10] AS DATE) END AS timestamp,
            CASE WHEN regexp_full_match(timestamp, '{TIMESTAMP_PATTERN}') AND NOT timestamp ^@ '0000'
                THEN try_cast(rtrim(timestamp, 'Z') AS TIMESTAMP) END AS detailed_timestamp,
            received{further}
        FROM {source} WHERE {condition}
    )"""


def deduplicate_sql(bronze: str) -> str:
    """Build a subquery that drops null keys and keeps the first row per reading key by `DEDUP_ORDER`."""
    return f"""(
        SELECT {SILVER_COLUMNS} FROM {bronze} WHERE device IS NOT NULL AND detailed_timestamp IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY device, detailed_timestamp ORDER BY {DEDUP_ORDER}) = 1
    )"""


def clean_readings_sql(bronze: str) -> str:
    """Build a subquery that deduplicates readings and then drops late arrivals."""
    return f"(SELECT * FROM {deduplicate_sql(bronze)} WHERE received - timestamp < 2)"


def clean_batches_sql(*conditions: str) -> list[str]:
    """Build one subquery per condition, each cleaning the matching landing readings as an independent batch."""
    return [
        clean_readings_sql(typed_readings_sql("landing_samples", condition))
        for condition in conditions
    ]


def upsert_batches_sql(*batches: str) -> str:
    """Build a subquery that upserts the batches in order, keeping the latest batch's row for each reading key."""
    union_sql = " UNION ALL ".join(
        f"SELECT {SILVER_COLUMNS}, {index} AS batch FROM {batch_sql}"
        for index, batch_sql in enumerate(batches)
    )
    return f"""(
        SELECT * EXCLUDE (batch) FROM ({union_sql})
        QUALIFY row_number() OVER (PARTITION BY device, detailed_timestamp ORDER BY batch DESC) = 1
    )"""


def device_days_sql(readings: str, cutoff: str) -> str:
    """Build a query for counts and averages per device and event day, flagging days before the cutoff as archived."""
    return f"""
        SELECT device, timestamp, timestamp < '{cutoff}' AS archived, count(*) AS readings,
            count(co2_level) AS co2_values, count(humidity) AS humidity_values,
            count(temperature) AS temperature_values, {AVG_MEASURES}
        FROM {readings} GROUP BY device, timestamp
    """


def valid_devices_sql(source: str, key: str = "code") -> str:
    """Build a subquery for distinct device rows, excluding null codes and keys with conflicting rows."""
    return f"""(
        SELECT * FROM (SELECT DISTINCT * FROM {source} WHERE code IS NOT NULL)
        QUALIFY count(*) OVER (PARTITION BY {key}) = 1
    )"""


def enrich_readings_sql(silver: str, devices: str = "stored_devices") -> str:
    """Build a subquery that enriches clean readings with their month and device attributes, as in gold."""
    return f"""(
        SELECT device, humidity, co2_level, temperature, timestamp, month(timestamp)::INTEGER AS month,
            detailed_timestamp, type, nullif(area, '') AS area, customer, received
        FROM {silver} AS s LEFT JOIN {devices} AS d ON device = code
    )"""


BRONZE = typed_readings_sql("landing_samples")
CORRECTED_BRONZE = f"""(
    SELECT * FROM {typed_readings_sql("resent_samples")}
    UNION ALL
    SELECT * FROM {typed_readings_sql("landing_samples", "received NOT IN (SELECT received FROM resent_samples)")}
)"""
GOLD = enrich_readings_sql(STORED_SILVER)
UPDATED_DEVICES = f"""(
    SELECT * FROM {valid_devices_sql("landing_devices")}
    UNION ALL
    SELECT * FROM stored_devices WHERE code NOT IN (SELECT code FROM {valid_devices_sql("landing_devices")})
)"""

_NEW_GOLD = enrich_readings_sql(
    clean_readings_sql(BRONZE), valid_devices_sql("landing_devices")
)
REPORT_FROM_LANDING = f"SELECT month, area, count(*) AS readings, {AVG_MEASURES} FROM {_NEW_GOLD} GROUP BY ALL"
LANDING_TO_REPORT = f"SELECT month, area, {AVG_MEASURES} FROM {_NEW_GOLD} GROUP BY ALL"

SILVER_SAMPLES = (
    f"SELECT * FROM {upsert_batches_sql(STORED_SILVER, clean_readings_sql(BRONZE))}"
)

_LISTED_ARRIVALS = typed_readings_sql(
    "landing_samples",
    "received IN ('2024-03-18', '2024-03-19', '2024-03-31', '2024-05-01')",
)
SILVER_BY_DATES = f"SELECT * FROM {upsert_batches_sql(STORED_SILVER, clean_readings_sql(_LISTED_ARRIVALS))}"

SILVER_FIRST_LOAD_COUNTS = f"SELECT received, count(*) AS readings FROM {clean_readings_sql(BRONZE)} GROUP BY ALL"

SILVER_RELAYOUT_YEAR_MONTH = f"""
    SELECT *, year(timestamp)::INTEGER AS year, month(timestamp)::INTEGER AS month FROM {STORED_SILVER}
"""

GOLD_SAMPLES = f"SELECT * FROM {GOLD}"

GOLD_BY_DATES = f"""
    SELECT * FROM {GOLD} WHERE timestamp NOT BETWEEN '2024-02-28' AND '2024-03-02'
    UNION ALL
    SELECT * FROM {enrich_readings_sql(STORED_SILVER, UPDATED_DEVICES)} WHERE timestamp BETWEEN '2024-02-28' AND '2024-03-02'
"""

GOLD_AREA_MOVES = f"""
    WITH pairs AS (
        SELECT old.month, old.area AS before, new.area AS after
        FROM {GOLD} AS old JOIN {enrich_readings_sql(STORED_SILVER, UPDATED_DEVICES)} AS new USING (device, detailed_timestamp)
    ), ends AS (
        SELECT month, before AS area, true AS is_before, before IS DISTINCT FROM after AS moved FROM pairs
        UNION ALL
        SELECT month, after, false, before IS DISTINCT FROM after FROM pairs
    )
    SELECT month, area,
        count(*) FILTER (is_before) AS rows_before, count(*) FILTER (NOT is_before) AS rows_after,
        count(*) FILTER (moved AND NOT is_before) AS moved_in, count(*) FILTER (moved AND is_before) AS moved_out
    FROM ends GROUP BY ALL
"""

AVERAGE_REPORT = f"SELECT month, area, {AVG_MEASURES} FROM {GOLD} GROUP BY ALL"

INCREMENTAL_AVERAGE_REPORT = f"""
    SELECT month, area, count(*) AS readings, {AVG_MEASURES} FROM {enrich_readings_sql(upsert_batches_sql(STORED_SILVER, clean_readings_sql(BRONZE)))} GROUP BY ALL
"""

_THREE_BATCHES = clean_batches_sql(
    "received <= '2024-03-24'",
    "received BETWEEN '2024-03-25' AND '2024-03-31'",
    "received > '2024-03-31'",
)
INCREMENTAL_REFRESH = f"SELECT * FROM {enrich_readings_sql(upsert_batches_sql(STORED_SILVER, *_THREE_BATCHES))}"

FIX_DAYS_THROUGH_LAYERS = f"""
    SELECT {SILVER_COLUMNS}, area FROM {enrich_readings_sql(upsert_batches_sql(clean_readings_sql(BRONZE), clean_readings_sql(typed_readings_sql("resent_samples"))))}
"""

FIX_DAYS_WITH_RETRACTIONS = (
    f"SELECT * FROM {enrich_readings_sql(clean_readings_sql(CORRECTED_BRONZE))}"
)

GOLD_COMPACTION = GOLD_SAMPLES

SILVER_RETENTION = device_days_sql("stored_samples", "2024-03-08")

# Parse each line into a `doc` column, which is null unless the line is a valid JSON object.
JSON_OBJECTS = """(
    SELECT *, CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line::JSON END END AS doc
    FROM landing_lines
)"""


def json_integer_sql(value: str) -> str:
    return rf"CASE WHEN regexp_full_match(({value})::VARCHAR, '-?\d+') THEN try_cast(({value})::VARCHAR AS BIGINT) END"


PARSED_LINES = f"""(
    SELECT doc ->> 'device' AS device, doc ->> 'timestamp' AS timestamp, received,
        {json_integer_sql("doc -> 'CO2_level'")} AS co2_level,
        {json_integer_sql("doc -> 'humidity'")} AS humidity,
        {json_integer_sql("doc -> 'temperature'")} AS temperature,
        CASE WHEN json_type(doc, 'firmware') = 'VARCHAR' THEN doc ->> 'firmware' END AS firmware,
        CASE WHEN json_type(doc, 'battery') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite((doc -> 'battery')::DOUBLE)
            THEN (doc -> 'battery')::DOUBLE END AS battery
    FROM {JSON_OBJECTS} WHERE doc IS NOT NULL
)"""

NEW_FIELDS_THROUGH_LAYERS = f"""
    WITH preferred AS (
        SELECT {SILVER_COLUMNS}, firmware, battery FROM {typed_readings_sql(PARSED_LINES, further=", firmware, battery")}
        WHERE device IS NOT NULL AND detailed_timestamp IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY device, detailed_timestamp ORDER BY {DEDUP_ORDER}, firmware NULLS FIRST, battery NULLS FIRST
        ) = 1
    ), survivors AS (
        SELECT * FROM preferred WHERE received - timestamp < 2
    ), silver AS (
        SELECT * FROM survivors
        UNION ALL BY NAME
        SELECT * FROM {STORED_SILVER} AS s ANTI JOIN survivors USING (device, detailed_timestamp)
    )
    SELECT {SILVER_COLUMNS}, nullif(area, '') AS area, firmware, battery
    FROM silver LEFT JOIN stored_devices ON code = device
"""

ERASE_CUSTOMER = """
    WITH layers AS (
        SELECT 'devices' AS layer, NULL::DATE AS received, code AS device FROM stored_devices
        UNION ALL SELECT 'bronze', received, device FROM landing_samples
        UNION ALL SELECT 'silver', received, device FROM stored_samples
        UNION ALL SELECT 'gold', received, device FROM stored_samples
    )
    SELECT layer, received, count(code) AS erased, count(*) - count(code) AS remaining
    FROM layers LEFT JOIN stored_devices ON code = device AND customer = 'Ovrelkin Estates'
    GROUP BY layer, received
"""

SILVER_RETENTION_BACKFILL = SILVER_RETENTION

# Archived readings keep their values unless their entire (device, event day, arrival day) group is resent.
_STILL_ARCHIVED = f"""(
    SELECT was.* FROM {STORED_SILVER} AS was LEFT JOIN {clean_readings_sql(BRONZE)} AS back
        ON back.device = was.device AND back.detailed_timestamp = was.detailed_timestamp
    WHERE was.timestamp < '2024-03-19'
    QUALIFY bool_or(back.device IS NULL) OVER (PARTITION BY was.device, was.timestamp, was.received)
)"""

SILVER_RETENTION_RESENDS = device_days_sql(
    upsert_batches_sql(STORED_SILVER, clean_readings_sql(BRONZE), _STILL_ARCHIVED),
    "2024-03-19",
)

_CLEANED_RESENT = clean_readings_sql(typed_readings_sql("resent_samples"))

CATCH_UP_REFRESH = f"""
    SELECT month, area, count(*) AS readings, {AVG_MEASURES}
    FROM {enrich_readings_sql(upsert_batches_sql(STORED_SILVER, clean_readings_sql(BRONZE), _CLEANED_RESENT))} GROUP BY ALL
"""

_CORRECTED_LANDING = """(
    SELECT * FROM landing_samples ANTI JOIN resent_samples USING (received) UNION ALL BY NAME FROM resent_samples
)"""

CATCH_UP_WITH_RETRACTIONS = f"""
    SELECT month, area, count(*) AS readings, {AVG_MEASURES} FROM {enrich_readings_sql(clean_readings_sql(typed_readings_sql(_CORRECTED_LANDING)))} GROUP BY ALL
"""

REPAIR_GOLD = f"""
    SELECT due.*, CASE
        WHEN was.device IS NULL THEN 'missing'
        WHEN (due.co2_level, due.humidity, due.temperature, due.timestamp, due.received) IS DISTINCT FROM
             (was.co2_level, was.humidity, was.temperature, was.timestamp, was.received) THEN 'stale_reading'
        WHEN (due.type, due.area, due.customer) IS DISTINCT FROM (was.type, was.area, was.customer) THEN 'stale_device'
    END AS finding
    FROM {enrich_readings_sql(upsert_batches_sql(STORED_SILVER, _CLEANED_RESENT), UPDATED_DEVICES)} AS due
    LEFT JOIN {GOLD} AS was ON was.device = due.device AND was.detailed_timestamp = due.detailed_timestamp
    WHERE finding IS NOT NULL
"""


def _pseudonymize_sql(column: str, key: bytes = b"example-mask-key") -> str:
    inner_key, outer_key = (
        bytes(byte ^ pad for byte in key.ljust(64, b"\0")).hex() for pad in (0x36, 0x5C)
    )
    hmac_sql = f"sha256(unhex('{outer_key}') || unhex(sha256(unhex('{inner_key}') || encode({column}))))"
    return f"CASE WHEN {column} = '' THEN '' ELSE {hmac_sql} END"


MASKED_ENVIRONMENT_COPY = f"""
    SELECT * REPLACE ({_pseudonymize_sql("device")} AS device, {_pseudonymize_sql("customer")} AS customer) FROM (
        SELECT 'gold' AS layer, * FROM {GOLD}
        UNION ALL BY NAME SELECT 'silver' AS layer, * FROM {STORED_SILVER}
        UNION ALL BY NAME SELECT 'bronze' AS layer, * FROM {BRONZE}
        UNION ALL BY NAME SELECT 'devices' AS layer, code AS device, type, area, customer FROM stored_devices
    )
"""
