"""Partition the blocks of the Jaccard join into tiles of bounded size while minimising row replication.

A block with s slices has one tile per pair of slices, so each row is replicated to at most s tiles. Heavily overlapping
blocks are merged when that reduces total replication, which therefore never exceeds that of a single block of all rows.
Slices are ranges of set sizes, so the Jaccard length filter can prune entire tiles.

Tile DataFrames have the columns `block`, `across`, `slice` and `node`, where `across` is the lower slice index.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstrata.llm.frames import (
    Materializer,
    explode_slices,
    slice_indices,
    hash_to_slice,
    with_group_aggregates,
)

_SHINGLES_PER_TILE_ROW = 1024


@dataclass(frozen=True)
class Tiling:
    threshold: Fraction
    tile_rows: int
    store: Materializer

    def blocks(self, members: DataFrame) -> DataFrame:
        """Build merged blocks from distinct (`block`, `node`, `size`) rows, adding `slices` and each node's `slice`."""
        with_load = self.store(
            with_group_aggregates(
                members, ["block"], "node", {"load": (F.sum, self._weight())}
            )
        )
        merged = with_load.drop("load").join(self._mergers(with_load), "block")
        projected = merged.select(
            F.col("name").alias("block"),
            self._slices("load").alias("slices"),
            "node",
            "size",
        )
        return self.store(self._sliced(projected.distinct(), ["size"]))

    def all_tiles(self, blocks: DataFrame) -> DataFrame:
        return self._tiles(
            blocks.withColumns(
                {"open_slices": F.col("slices"), "resliced": F.lit(True)}
            )
        )

    def diagonal_tiles(self, blocks: DataFrame) -> DataFrame:
        """Return the tiles that pair each slice with itself.

        The node whose id is the block id is replicated to every slice, to connect near duplicates across slices.
        """
        slices = F.when(
            F.col("node") == F.col("block"), slice_indices("slices")
        ).otherwise(F.array("slice"))
        return blocks.select(
            "block", "node", F.explode(slices).alias("slice")
        ).withColumn("across", F.col("slice"))

    def remaining_tiles(self, blocks: DataFrame) -> DataFrame:
        """Return the tiles that could still connect components, given each node's `label` after the diagonal tiles.

        If it reduces replication, a block is resliced with its largest component last, and only the slices before that
        component are paired with all others.
        """
        component_loads = blocks.groupBy("block", "slices", "label").agg(
            F.sum(self._weight()).alias("part")
        )
        block_stats = component_loads.groupBy("block", "slices").agg(
            F.max(F.struct("part", "label"))["label"].alias("largest"),
            F.sum("part").alias("load"),
            self._slices(F.sum("part") - F.max("part")).alias("open_slices"),
        )
        open_load = f"least(open_slices * {self.tile_rows}, load)"
        should_reslice = F.expr(
            f"{open_load} * slices + (load - {open_load}) * open_slices < load * (slices - 1)"
        )
        plans = block_stats.filter("open_slices > 0").withColumn(
            "resliced", should_reslice
        )
        plans = plans.selectExpr(
            "block",
            "largest",
            "resliced",
            "if(resliced, open_slices, slices) AS open_slices",
        )

        members = self.store(
            blocks.join(plans, "block").withColumn(
                "settled", F.expr("resliced AND label = largest")
            )
        )
        return self._tiles(
            self._sliced(members, ["settled", "size"]).filter("node != block")
        )

    def _weight(self) -> Column:
        """Return a set's weight in tile rows. Large sets count as several rows."""
        return F.least(
            F.ceil(F.col("size") / _SHINGLES_PER_TILE_ROW), F.lit(self.tile_rows)
        )

    def _slices(self, load: str | Column) -> Column:
        return F.ceil((F.col(load) if isinstance(load, str) else load) / self.tile_rows)

    def _mergers(self, members: DataFrame) -> DataFrame:
        """Map each `block` to the id (`name`) and `load` of the block it is merged into.

        A row's `home` is the largest block containing it. Blocks with the same most common `home` form a `family` of
        merge candidates.
        """
        cost = F.col("load") * self._slices("load")
        largest_block = F.max(F.struct("load", "block"))
        with_home = members.withColumn(
            "home", largest_block.over(Window.partitionBy("node"))["block"]
        )
        home_weights = with_home.groupBy("block", "load", "home").agg(
            F.sum(self._weight()).alias("votes")
        )
        top_home = F.expr("max(struct(votes, home)).home")
        home_load = F.expr("sum(if(home = block, votes, 0))")
        blocks = self.store(
            home_weights.groupBy("block", "load").agg(
                top_home.alias("family"), home_load.alias("residents")
            )
        )

        unmerged_costs = blocks.groupBy("family").agg(
            F.sum(cost).alias("apart"), largest_block["block"].alias("name")
        )
        family_nodes = (
            members.join(blocks.select("block", "family"), "block")
            .select("family", "node", "size")
            .distinct()
        )
        merged_loads = family_nodes.groupBy("family").agg(
            F.sum(self._weight()).alias("load")
        )
        to_merge = (
            merged_loads.join(unmerged_costs, "family")
            .filter(cost < F.col("apart"))
            .withColumnRenamed("load", "joint")
        )
        select_exprs = [
            "block",
            "residents",
            "coalesce(name, block) AS name",
            "coalesce(joint, load) AS load",
        ]
        merge_plan = self.store(
            blocks.join(to_merge, "family", "left").selectExpr(*select_exprs)
        )

        target_cost = F.when(F.col("name") == F.col("block"), cost)
        plan_cost, total_load, largest_id = merge_plan.agg(
            F.sum(target_cost), F.sum("residents"), F.max_by("name", "load")
        ).first()
        if plan_cost and plan_cost > total_load * -(-total_load // self.tile_rows):
            merge_plan = merge_plan.withColumns(
                {"name": F.lit(largest_id).cast("long"), "load": F.lit(total_load)}
            )
        return merge_plan.drop("residents")

    def _sliced(self, df: DataFrame, sort_columns: list[str]) -> DataFrame:
        """Add each row's `slice` within its block. Only salted totals per sort key are ranked in a single task."""
        n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salted = df.filter("slices > 1").withColumn(
            "salt", hash_to_slice("node", F.least("slices", F.lit(n_salts)))
        )
        group_loads = salted.groupBy("block", *sort_columns, "salt").agg(
            F.sum(self._weight()).alias("step")
        )
        offset = F.sum("step").over(
            Window.partitionBy("block").orderBy(*sort_columns, "salt")
        ) - F.col("step")
        with_offsets = salted.join(
            group_loads.withColumn("before", offset), ["block", *sort_columns, "salt"]
        )
        slice_index = F.expr(
            f"int((before + pmod(xxhash64(node, salt), step)) div {self.tile_rows})"
        )
        single_slice = df.filter("slices = 1").withColumn("slice", F.lit(0))
        return single_slice.unionByName(
            with_offsets.withColumn("slice", slice_index).select(single_slice.columns)
        )

    def _tiles(self, df: DataFrame) -> DataFrame:
        """Pair each of a block's first `open_slices` slices with all later slices and, if `resliced`, with itself."""
        size_range = F.struct(
            F.min("size").alias("least"), F.max("size").alias("most")
        ).alias("sizes")
        slices = df.groupBy("block", "open_slices", "resliced", "slice").agg(size_range)
        pairs = slices.withColumn(
            "across", explode_slices(F.least(F.col("slice") + 1, "open_slices"))
        )
        across_sizes = slices.selectExpr(
            "block", "slice AS across", "sizes AS sizes_across"
        )
        tiles = pairs.filter("resliced OR across < slice").join(
            across_sizes, ["block", "across"]
        )
        sides = "array_distinct(array(struct(slice AS own, sizes_across AS met), struct(across AS own, sizes AS met)))"
        tile_sides = tiles.selectExpr("block", "across", "slice", f"inline({sides})")
        num = self.threshold.numerator
        denom = self.threshold.denominator
        replicated = df.withColumnRenamed("slice", "own").join(
            tile_sides, ["block", "own"]
        )
        candidates = replicated.filter(
            f"size * {denom} >= met.least * {num} AND met.most * {denom} >= size * {num}"
        )
        return candidates.select("block", "across", "slice", "node")
