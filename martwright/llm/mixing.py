"""Resample sources to target weights using capped water-filling."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.columns import (
    WHITESPACE_WORD_PATTERN,
    restore_columns,
    count_words,
    stash_columns,
    text_or_empty,
)
from martwright.operators.joins import enrich
from martwright.operators.keys import number_rows
from martwright.session import materialize_as_parquet

# Takes a DataFrame with one row per ``source`` and adds a ``weight`` column.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. Unlisted sources get a weight of 0."""
    weight = F.coalesce(
        *[
            F.when(F.col("source").eqNullSafe(name), value)
            for name, value in weights.items()
        ],
        F.lit(0),
    )
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    weight = F.lit([float(value) for value in weights])[
        (F.col("turn") % len(weights)).cast("int")
    ]
    return lambda sources: number_rows(sources, ["source"], "turn", start=0).withColumn(
        "weight", weight
    )


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    budget_share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size`` in words, its source's ``source_size`` and ``target``, and its ``copies``.

    A budget of ``budget_share`` times the total word count is allocated to sources by weight. Each
    source is capped at ``max_epochs`` times its size and the excess is redistributed to the others.
    If all sources reach their cap, the rest of the budget is left unused. Every document is included
    once per full epoch of its source. The fractional epoch is sampled in seeded order: first that
    fraction of the long documents, then short documents until the target is reached. The result is
    within half a document of the target, and usually within half a short document.

    Null is treated as a regular source. Duplicate rows have the same sampling hash and get the same
    number of copies. Sources with no words are never sampled.
    """
    if budget_share < 0 or max_epochs < 0:
        raise ValueError("neither the budget nor the epochs can be negative")
    # Wrap the source in a struct to make the join key null-safe.
    keyed_docs = stash_columns(
        docs,
        origin=F.struct("source"),
        size=count_words(text_or_empty(), WHITESPACE_WORD_PATTERN),
        draw=F.xxhash64(F.lit(seed), "doc_id", text_or_empty()),
    )
    doc_sizes = materialize_as_parquet(keyed_docs.select("origin", "size", "draw"))
    doc_count, mean_size = doc_sizes.agg(F.count("*"), F.avg("size")).first()
    is_long = F.col("size") > 2 * (mean_size or 0)
    source_totals = doc_sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"),
        F.sum(F.when(is_long, F.col("size")).otherwise(0)).alias("long_size"),
    )
    sources = materialize_as_parquet(
        weighting(source_totals.withColumn("source", F.col("origin.source")))
    )

    size = F.col("source_size")
    long_size = F.col("long_size")
    level = _solve_water_filling(sources, budget_share, max_epochs)
    target = F.when(
        F.col("weight") > 0, F.least(size * float(max_epochs), F.col("weight") * level)
    ).otherwise(0.0)
    epochs = F.coalesce(F.try_divide(target, size), F.lit(0.0))
    plans = sources.select(
        "origin", size, long_size, target.alias("target"), epochs.alias("epochs")
    )

    fraction = F.col("epochs") % 1
    range_bits = max(1, doc_count.bit_length() // 2)
    plans = _add_sampling_cutoff(
        plans,
        doc_sizes.filter(is_long),
        fraction * long_size,
        range_bits,
        "last_long_draw",
    )
    short_target = F.least(
        fraction * (size - long_size) + F.col("missed"), size - long_size
    )
    plans = _add_sampling_cutoff(
        plans, doc_sizes.filter(~is_long), short_target, range_bits, "last_short_draw"
    )

    cutoff = F.when(is_long, F.col("last_long_draw")).otherwise(
        F.col("last_short_draw")
    )
    copies = (F.floor("epochs") + F.when(F.col("draw") <= cutoff, 1).otherwise(0)).cast(
        "int"
    )
    planned_docs = enrich(keyed_docs, plans, ["origin"], probe=doc_sizes)
    return restore_columns(
        planned_docs,
        docs,
        size=F.col("size"),
        source_size=size,
        target=F.col("target"),
        copies=copies,
    )


def mix(docs: DataFrame, weighting: Weighting, **options) -> DataFrame:
    """Replicate each row, unchanged, by the number of copies that :func:`plan_mix` assigns to it."""
    stashed_docs = stash_columns(
        docs, doc_id=F.col("doc_id"), text=F.col("text"), source=F.col("source")
    )
    planned_docs = plan_mix(stashed_docs, weighting, **options)
    return restore_columns(
        planned_docs.withColumn(
            "copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
        ),
        docs,
    )


def _solve_water_filling(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> float:
    """Return the words per unit of weight for uncapped sources. Each iteration clamps sources that reach their cap."""
    size = F.col("source_size")
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    level = 0.0
    while True:
        is_capped = (weight > 0) & (size * max_epochs <= weight * level)
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum(size),
            F.sum(F.when(is_capped, size).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if not uncapped_weight:
            return level
        next_level = (
            budget_share * total_words - max_epochs * capped_words
        ) / uncapped_weight
        if next_level <= level:
            return level
        level = next_level


def _add_sampling_cutoff(
    plans: DataFrame,
    doc_sizes: DataFrame,
    target_words: Column,
    range_bits: int,
    cutoff_col: str,
) -> DataFrame:
    """Add the ``draw`` cutoff that gets each source closest to ``target_words``, and the signed shortfall ``missed``.

    Sizes are first aggregated by hash range, then only the range containing the cutoff is searched.
    Each step sorts at most about sqrt(total documents) rows per source.
    """
    bucketed_docs = doc_sizes.withColumn(
        "draw_range", F.shiftright("draw", 64 - range_bits)
    )
    remainders = plans.select("origin", target_words.alias("remainder"))
    range_totals = (
        bucketed_docs.groupBy("origin", "draw_range")
        .agg(F.sum("size").alias("size"))
        .join(remainders, "origin")
    )
    cutoff_ranges = _find_cutoff_rows(range_totals, F.col("draw_range")).drop("size")

    docs_in_range = enrich(
        bucketed_docs, cutoff_ranges, ["origin", "draw_range"], "inner"
    )
    draw_totals = docs_in_range.groupBy("origin", "remainder", "draw").agg(
        F.sum("size").alias("size")
    )
    overshoots = 2 * F.col("remainder") < F.col("size")
    cutoffs = _find_cutoff_rows(draw_totals, F.col("draw")).select(
        "origin",
        F.try_subtract(F.col("draw"), overshoots.cast("long")).alias(cutoff_col),
        (F.col("remainder") - F.when(overshoots, 0).otherwise(F.col("size"))).alias(
            "missed"
        ),
    )
    return materialize_as_parquet(
        plans.drop("missed").join(cutoffs, "origin", "left").fillna({"missed": 0})
    )


def _find_cutoff_rows(df: DataFrame, order_by: Column) -> DataFrame:
    """Return each source's row where the cumulative size reaches ``remainder``, subtracting preceding sizes from it."""
    preceding_size = F.sum("size").over(
        Window.partitionBy("origin").orderBy(order_by)
    ) - F.col("size")
    remainder = F.col("remainder")
    return df.withColumn("remainder", remainder - preceding_size).filter(
        (remainder > 0) & (remainder <= F.col("size"))
    )
