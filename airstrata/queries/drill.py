"""Crash recovery drill: inject a failure partway through a refresh's write to gold, then rerun the refresh."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from airstrata.operators.averages import compute_group_averages
from airstrata.plans.lake import Lake
from airstrata.plans.layers import refresh_layers
from airstrata.queries.sandbox import Exports, create_lake
from airstrata.sources.files import list_delivered_days
from airstrata.sources.folders import Folder
from airstrata.sources.tables import Table


class SimulatedCrash(BaseException):
    """Simulates a process crash. Extends `BaseException` so that `except Exception` handlers cannot clean up."""


@dataclass(frozen=True)
class FailingTable(Table):
    """A table whose writer crashes after `moves` renames. The default of two leaves a mix of old and new data."""

    moves: int = 2

    @cached_property
    def folder(self) -> Folder:
        return _FailingFolder(self.spark, self.path, self.moves)


class _FailingFolder(Folder):
    def __init__(self, spark: SparkSession, path: str, moves: int):
        super().__init__(spark, path)
        self._moves_left = moves

    def _rename(self, name: str, new_name: str) -> None:
        if self._moves_left == 0:
            raise SimulatedCrash(self.path)
        self._moves_left -= 1
        super()._rename(name, new_name)


class LakeWithFailingGold(Lake):
    """A lake with the same paths whose next write to gold crashes partway through."""

    @property
    def gold(self) -> Table:
        table = super().gold
        return FailingTable(
            table.spark,
            table.path,
            table.partitions,
            table.sort_by,
            table.cluster_by,
            stamped=True,
        )


def refresh_restart(
    spark: SparkSession, data_dir: str, *, second_batch_from: date = date(2024, 3, 28)
) -> DataFrame:
    """Aggregate gold by event day and area after two refreshes, the second of which crashes writing gold and is rerun."""
    exports = Exports(spark, data_dir)
    lake = create_lake(
        spark, landed_readings=exports.landing_samples, devices=exports.stored_devices
    )
    days = list_delivered_days(spark, lake.readings_inbox, "received")
    refresh_layers(lake, [day for day in days if day < second_batch_from])

    second_batch = [day for day in days if day >= second_batch_from]
    with suppress(SimulatedCrash):
        refresh_layers(LakeWithFailingGold(spark, lake.root, lake.env), second_batch)
    refresh_layers(lake, second_batch)
    return compute_group_averages(lake.gold.read(), ["timestamp", "area"], ["humidity"])
