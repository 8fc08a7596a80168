"""Temperature-based mixing of data sources under a token budget, using only DataFrame operations.

A source with a fraction p of all tokens gets the normalised weight p ** exponent: an exponent of 1 keeps the natural
proportions, and 0 weights all sources equally. Each source fills its token quota with full epochs over its documents,
followed by a partial epoch that takes blocks of documents in shuffled order.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstrata.llm.frames import (
    WHITE_SPACE,
    Materializer,
    named,
    scratch_tables,
    stored,
    make_unique_column_name,
    sanitize_text,
    with_lookup_columns,
)

# A single aggregation evaluates every midpoint that five bisection steps could visit.
_BISECTIONS_PER_PASS = 5
_SEARCH_PASSES = 4
_TOLERANCE = 1e-9
_MAX_RANDOM_KEY = 2**63 - 1


def word_count(text: Column) -> Column:
    """Count whitespace-separated words, as a cheap approximation of the token count."""
    return F.regexp_count(text, F.lit(WHITE_SPACE.replace("[", "[^") + "+")).cast(
        "long"
    )


def mix_sources(
    docs: DataFrame,
    *,
    budget: int | None = None,
    target_entropy: float = 1.0,
    max_epochs: float = 4.0,
    tokens: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    blocks: int = 1 << 16,
    seed: int = 0,
) -> DataFrame:
    """Resample rows to match the mixture, adding a zero-based `epoch`, `position`, `weight` and `exponent`.

    The exponent is the one closest to 1 at which the entropy of the weights reaches `target_entropy`, given as a
    fraction of the maximum entropy. It is raised further if a source would otherwise exceed `max_epochs` epochs.
    `budget` is measured in `tokens` (word counts by default) and defaults to the total token count. A budget that
    `max_epochs` epochs over all the data cannot fill raises ValueError. Sorting by `epoch` and `position` gives the
    blocks in shuffled order. The result depends on `seed`, not on partitioning.

    A null source is treated like any other. Null and negative token counts are treated as 0: such rows are sampled
    with their block, and a source with no tokens is dropped. Rows with the same source, id and text are sampled
    together, so they count as one document. Each source meets its quota to within half of such a document.
    """
    if (
        not 0 <= target_entropy <= 1
        or max_epochs <= 0
        or blocks < 1
        or (budget or 0) < 0
    ):
        raise ValueError(
            "target_entropy must be between 0 and 1, max_epochs and blocks positive, budget not negative"
        )
    source_key = F.struct(named(source_column).alias("name"))
    doc_hash = F.xxhash64(F.lit(seed), named(id_column), sanitize_text(text_column))
    token_count = F.greatest(
        (word_count(sanitize_text(text_column)) if tokens is None else tokens).cast(
            "long"
        ),
        F.lit(0),
    )

    with scratch_tables() as materialize:
        doc_sizes = materialize(
            docs.select(
                source_key.alias("source"),
                doc_hash.alias("draw"),
                token_count.alias("tokens"),
            )
        )
        with_blocks = doc_sizes.withColumn("block", F.pmod("draw", F.lit(blocks)))
        block_sizes = materialize(
            with_blocks.groupBy("source", "block").agg(F.sum("tokens").alias("tokens"))
        )
        totals = materialize(
            block_sizes.groupBy("source")
            .agg(F.sum("tokens").alias("total"))
            .filter("total > 0")
        )
        quotas = materialize(
            compute_source_quotas(totals, budget, target_entropy, max_epochs)
        )
        plan = stored(
            quotas.join(
                _find_partial_epoch_cutoffs(
                    with_blocks, block_sizes, quotas, seed, materialize
                ),
                "source",
            )
        )

    plan_column = make_unique_column_name(docs, "entry")
    hash_column = make_unique_column_name(docs, "draw")
    with_plan = with_lookup_columns(
        docs.withColumn(hash_column, doc_hash),
        source_key,
        plan,
        "source",
        lambda match: {plan_column: match},
    )
    source_plan = F.col(plan_column)

    def build_position(epoch: Column) -> Column:
        block = F.pmod(hash_column, F.lit(blocks))
        return F.struct(
            _block_shuffle_key(source_plan["source"], block, epoch, seed).alias(
                "block"
            ),
            F.col(hash_column).alias("draw"),
        )

    in_partial_epoch = build_position(source_plan["passes"]) < source_plan["left_out"]
    num_copies = source_plan["passes"] + (
        (source_plan["rest"] > 0) & in_partial_epoch
    ).cast("long")
    resampled = with_plan.filter(num_copies > 0).withColumn(
        "epoch", F.explode(F.sequence(F.lit(0).cast("long"), num_copies - 1))
    )
    output_columns = {
        "position": build_position(F.col("epoch")),
        "weight": source_plan["weight"],
        "exponent": source_plan["exponent"],
    }
    return resampled.withColumns(output_columns).drop(plan_column, hash_column)


def compute_source_quotas(
    totals: DataFrame, budget: int | None, target_entropy: float, max_epochs: float
) -> DataFrame:
    """From each source's `total` tokens, compute its `weight`, full epochs (`passes`) and remaining quota (`rest`)."""
    num_sources, total_tokens, min_tokens = totals.agg(
        F.count("*"), F.sum("total"), F.min("total")
    ).first()
    exponent, scale = 1.0, 1.0
    budget = (total_tokens or 0) if budget is None else budget
    if num_sources:
        if budget > max_epochs * total_tokens:
            raise ValueError(
                f"{max_epochs} passes over {total_tokens} tokens cannot fill a budget of {budget}"
            )

        def should_raise_exponent(mixture: _Mixture) -> bool:
            epochs = min_tokens**mixture.exponent / mixture.scale * budget / min_tokens
            meets_entropy_target = (
                mixture.entropy >= target_entropy * math.log(num_sources) - _TOLERANCE
            )
            return meets_entropy_target or epochs > max_epochs

        # Bisection works because the entropy and the smallest source's epoch count both fall as the exponent rises.
        lower, upper = _bisect_exponent(totals, should_raise_exponent)
        within_epoch_limit = (
            min_tokens**lower.exponent / lower.scale * budget / min_tokens <= max_epochs
        )
        selected = lower if within_epoch_limit else upper
        exponent = selected.exponent
        scale = selected.scale

    weighted = totals.withColumns(
        {"exponent": F.lit(exponent), "weight": F.pow("total", F.lit(exponent)) / scale}
    )
    quotas = weighted.withColumn(
        "quota", F.round(F.col("weight") * budget).cast("long")
    )
    return quotas.selectExpr(
        "source",
        "exponent",
        "weight",
        "quota div total AS passes",
        "quota % total AS rest",
    )


@dataclass(frozen=True)
class _Mixture:
    exponent: float
    scale: float
    entropy: float


def _evaluate_mixtures(totals: DataFrame, exponents: list[float]) -> list[_Mixture]:
    raw_weights = totals.select(
        "total", F.explode(F.lit(exponents)).alias("exponent")
    ).withColumn("raised", F.pow("total", "exponent"))
    scale = F.sum("raised")
    entropy = F.log(scale) - F.sum(F.col("raised") * F.log("raised")) / scale
    return [
        _Mixture(*row)
        for row in sorted(raw_weights.groupBy("exponent").agg(scale, entropy).collect())
    ]


def _bisect_exponent(
    totals: DataFrame, predicate: Callable[[_Mixture], bool]
) -> tuple[_Mixture, _Mixture]:
    """Return the mixtures bracketing the exponent where `predicate` turns false, or the same one twice at an endpoint."""
    low, high, steps = 0.0, 1.0, 2**_BISECTIONS_PER_PASS
    for _ in range(_SEARCH_PASSES):
        mixtures = _evaluate_mixtures(
            totals, [low + (high - low) * step / steps for step in range(steps + 1)]
        )
        first_false = next(
            (step for step, mixture in enumerate(mixtures) if not predicate(mixture)),
            None,
        )
        if first_false is None or first_false == 0:
            endpoint = mixtures[-1 if first_false is None else 0]
            return endpoint, endpoint
        lower = mixtures[first_false - 1]
        upper = mixtures[first_false]
        low, high = lower.exponent, upper.exponent
    return lower, upper


def _block_shuffle_key(
    source: Column, block: Column, epoch: Column, seed: int
) -> Column:
    """Return a sort key that permutes a source's blocks differently in each epoch."""
    return F.xxhash64(F.lit(seed), source, epoch, block)


def _find_partial_epoch_cutoffs(
    rows: DataFrame,
    block_sizes: DataFrame,
    quotas: DataFrame,
    seed: int,
    materialize: Materializer,
) -> DataFrame:
    """Find the position at which each source's partial epoch exhausts its quota.

    The search narrows from blocks to rows, bucketing each level by the key's leading byte first, so no running sum
    covers more than 1/256 of a source's blocks or of one block's rows.
    """
    blocks_with_quota = block_sizes.join(
        quotas.select("source", "passes", F.col("rest").alias("room")), "source"
    )
    sort_key = _block_shuffle_key(
        F.col("source"), F.col("block"), F.col("passes"), seed
    )
    boundary_blocks = materialize(
        _find_quota_boundary(
            blocks_with_quota.withColumn("order", sort_key), "order", "block"
        )
    )
    boundary_rows = _find_quota_boundary(
        rows.join(boundary_blocks.drop("tokens"), ["source", "block"]), "draw", "order"
    )
    # Include the boundary row if at least half of its tokens fit in the remaining quota.
    cutoff = F.col("draw") + (
        (F.col("tokens") <= 2 * F.col("room")) & (F.col("draw") < _MAX_RANDOM_KEY)
    ).cast("long")
    return boundary_rows.select(
        "source",
        F.struct(F.col("order").alias("block"), cutoff.alias("draw")).alias("left_out"),
    )


def _find_quota_boundary(
    items: DataFrame, key_column: str, passthrough_column: str
) -> DataFrame:
    """Per source, find the lowest key where cumulative `tokens` exceed the quota (`room`), and the quota left for it."""

    def find_boundary_group(rows: DataFrame, *group_columns: str) -> DataFrame:
        group_totals = rows.groupBy("source", "room", *group_columns).agg(
            F.sum("tokens").alias("tokens")
        )
        preceding_tokens = F.sum("tokens").over(
            Window.partitionBy("source").orderBy(*group_columns)
        ) - F.col("tokens")
        return group_totals.withColumn("room", F.col("room") - preceding_tokens).filter(
            "room >= 0 AND room < tokens"
        )

    bucketed = items.withColumn("byte", F.shiftright(key_column, 56))
    return find_boundary_group(
        bucketed.drop("room").join(
            find_boundary_group(bucketed, "byte").drop("tokens"), ["source", "byte"]
        ),
        key_column,
        passthrough_column,
    )
