"""DuckDB reference query for the crash recovery drill: the gold aggregates after two uninterrupted refreshes."""

from airstrata.queries.layers_sql import (
    clean_batches_sql,
    enrich_readings_sql,
    upsert_batches_sql,
)

_TWO_BATCHES = clean_batches_sql("received < '2024-03-28'", "received >= '2024-03-28'")

REFRESH_RESTART = f"""
    SELECT timestamp, area, count(*) AS readings, avg(humidity) AS avg_humidity
    FROM {enrich_readings_sql(upsert_batches_sql(*_TWO_BATCHES))} GROUP BY ALL
"""
