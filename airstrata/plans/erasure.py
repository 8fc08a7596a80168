"""Customer data erasure: delete a customer's devices and all of their data from the lake's tables."""

from __future__ import annotations

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.plans.lake import Lake
from airstrata.session import materialize, run_concurrently, temporary_copy
from airstrata.sinks.staging import recover_pending_write, list_unreferenced_folders
from airstrata.sinks.upsert import delete
from airstrata.sources.tables import Table


class ErasureResult(NamedTuple):
    """The `erased` and `remaining` row counts per `layer` and `received` day, and the folders still to be deleted."""

    account: DataFrame
    leftovers: list[str]


def erase_customer(lake: Lake, customer: str) -> ErasureResult:
    """Delete the devices that belong to `customer` and every row with one of their codes, both by exact match.

    Rows are deleted from bronze, silver and gold, and from any late copies, archive, retired keys, sessions and gold
    findings. Only files with matching rows are rewritten. Devices are deleted last, so an interrupted run can still
    look up their codes on retry. An unknown customer or a rerun deletes nothing. The landing zone and the quarantine
    tables are not modified.

    Tables never delete the files they replace, so erasure is complete only once the caller has deleted `leftovers`:
    the hidden, unreferenced folders of replaced and staged files. A rerun lists them again.
    """
    derived_tables = [
        lake.late_copies,
        lake.archive,
        lake.retired_keys,
        lake.sessions,
        lake.gold_findings,
    ]
    device_keyed_tables = [lake.bronze, lake.silver, lake.gold, *derived_tables]
    for table in (lake.devices, *device_keyed_tables):
        recover_pending_write(table)

    with temporary_copy(
        lake.devices.read().filter(F.col("customer") == customer).select("code")
    ) as codes_df:
        before_df = materialize(_count_rows_by_layer(lake.layers))
        run_concurrently(
            lake.spark,
            *[
                partial(delete, table, codes_df, {"device": "code"})
                for table in device_keyed_tables
            ],
        )
        delete(lake.devices, codes_df, ["code"])

    after_df = _count_rows_by_layer(lake.layers).withColumnRenamed("rows", "remaining")
    counts_df = before_df.withColumn("remaining", F.lit(0)).unionByName(
        after_df, allowMissingColumns=True
    )
    summary_df = counts_df.groupBy("layer", "received").agg(
        (F.sum("rows") - F.sum("remaining")).alias("erased"),
        F.sum("remaining").alias("remaining"),
    )
    return ErasureResult(
        summary_df,
        [
            path
            for table in (lake.devices, *device_keyed_tables)
            for path in list_unreferenced_folders(table)
        ],
    )


def _count_rows_by_layer(layers: dict[str, Table]) -> DataFrame:
    """Count the stored `rows` per `layer` and `received` day. `received` is null for the device table."""
    layer_dfs = [
        table.read().select(
            F.lit(layer).alias("layer"),
            F.expr("date(NULL)" if layer == "devices" else "received"),
        )
        for layer, table in layers.items()
        if table.exists()
    ]
    combined_df = reduce(lambda left, right: left.union(right), layer_dfs).toDF(
        "layer", "received"
    )
    return combined_df.groupBy("layer", "received").agg(F.count("*").alias("rows"))
