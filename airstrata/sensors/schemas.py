"""Schemas, keys and thresholds for the sensor tables.

`received` is the arrival day. In the landing zone, `timestamp` is the raw string sent by the device. From bronze
onward it is the event day, and `detailed_timestamp` holds the full event time.
"""

from collections.abc import Mapping
from datetime import timedelta

MEASURES = ("co2_level", "humidity", "temperature")

# Prefix used for each measure in derived column names.
SHORT_NAMES = {"co2_level": "co2", "humidity": "humidity", "temperature": "temperature"}

# Sentinel values that a faulty sensor sends instead of a measurement.
FAULT_CODES = {"co2_level": (0, 65535), "humidity": (255,), "temperature": (-127,)}

# JSON key of each measure in the landing files.
JSON_KEYS = {
    "co2_level": "CO2_level",
    "humidity": "humidity",
    "temperature": "temperature",
}

READING_KEY = ("device", "detailed_timestamp")
REQUIRED_FIELDS = ("device", "timestamp")
DEVICE_ATTRIBUTES = ("type", "area", "customer")

# Deduplication keeps the first row in this sort order (ascending, nulls first).
DEDUP_ORDER = ("humidity", "received", "co2_level", "temperature")

# A reading may arrive on its event day or up to this many days later.
MAX_DELAY_DAYS = 1

# A longer gap between a device's readings counts as an outage.
MAX_SESSION_GAP = timedelta(hours=6)

LANDED_JSON_SCHEMA = "device string, timestamp string, CO2_level bigint, humidity bigint, temperature bigint, received date"
LANDED_READINGS_SCHEMA = "device string, timestamp string, co2_level bigint, humidity bigint, temperature bigint, received date"
LANDED_LINES_SCHEMA = "received date, file_name string, line string"
CLEAN_READINGS_SCHEMA = (
    "device string, co2_level bigint, humidity bigint, temperature bigint, "
    "timestamp date, detailed_timestamp timestamp_ltz, received date"
)
DEVICES_SCHEMA = "code string, type string, area string, customer string"
DEVICE_UPDATES_SCHEMA = f"{DEVICES_SCHEMA}, received date"
AVERAGE_REPORT_SCHEMA = "month int, area string, avg_co2_level double, avg_humidity double, avg_temperature double"

BRONZE_COLUMNS = (
    "co2_level",
    "device",
    "humidity",
    "temperature",
    "timestamp",
    "detailed_timestamp",
    "received",
)
SILVER_COLUMNS = (
    "device",
    "co2_level",
    "humidity",
    "temperature",
    "timestamp",
    "detailed_timestamp",
    "received",
)
GOLD_COLUMNS = (
    "device",
    "humidity",
    "co2_level",
    "temperature",
    "timestamp",
    "month",
    "detailed_timestamp",
    "type",
    "area",
    "customer",
    "received",
)


def build_landed_json_schema(added_fields: Mapping[str, str]) -> str:
    """Return `LANDED_JSON_SCHEMA` extended with `added_fields`, a mapping of field name to type."""
    return ", ".join(
        [
            LANDED_JSON_SCHEMA,
            *(f"{name} {data_type}" for name, data_type in added_fields.items()),
        ]
    )
