"""Removal of boilerplate lines repeated across a host's documents, using only built-in Spark functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.columns import (
    restore_columns,
    let,
    array_or_empty,
    stash_columns,
    text_or_empty,
)
from martwright.operators.joins import enrich
from martwright.session import materialize_as_parquet


@dataclass(frozen=True)
class LineLimits:
    """Thresholds for a line's document frequency per host and for how much of a document must remain.

    A line may appear in up to ``min_documents`` of a host's documents, regardless of host size. If
    ``host_share`` is set, the limit rises to that fraction of them, capped at ``max_documents``.
    """

    host_share: float | None = None
    min_documents: int = 5
    max_documents: int = 1000
    min_remaining_share: float = 0.3


def remove_frequent_lines(
    docs: DataFrame, host_col: str = "source", limits: LineLimits = LineLimits()
) -> DataFrame:
    """Remove frequent lines, adding ``clean_text``, ``n_removed_lines``, ``remaining_share`` and ``depleted``.

    Line comparison ignores case, whitespace and numeric values. Lines are counted once per distinct
    text within a host, so exact duplicates of a document do not cause all its lines to be removed.
    A document is flagged as ``depleted`` if too small a fraction of its normalized characters remains.

    A null host is treated like any other host. Blank lines are never counted or removed. A null or
    blank text is always flagged as ``depleted``. Duplicate rows each get the same result.
    """
    text_hash = F.xxhash64(text_or_empty()).alias("text_hash")
    row_key = F.struct(
        "doc_id", F.xxhash64(host_col, F.isnull(host_col)).alias("host_hash"), text_hash
    )
    keyed = stash_columns(docs, row_key=row_key, text=text_or_empty())

    exploded = keyed.select(
        "row_key",
        F.posexplode(F.split(_normalized(F.col("text")), "\n")).alias(
            "line_no", "line"
        ),
    )
    line_hash = F.xxhash64("row_key.host_hash", "line").alias("line_hash")
    lines = materialize_as_parquet(
        exploded.select(
            "row_key", "line_no", line_hash, F.length("line").alias("size")
        ).filter("size > 0")
    )

    flagged = enrich(
        lines,
        materialize_as_parquet(_find_frequent_lines(lines, limits)),
        ["line_hash"],
        probe=lines,
    )
    is_frequent = F.col("documents").isNotNull()
    removal_stats = flagged.groupBy("row_key").agg(
        F.collect_set(F.when(is_frequent, F.col("line_no"))).alias("removed"),
        (F.sum(F.when(is_frequent, 0).otherwise(F.col("size"))) / F.sum("size")).alias(
            "remaining_share"
        ),
    )

    removed = array_or_empty("removed")
    remaining_share = F.coalesce("remaining_share", F.lit(0.0))
    return restore_columns(
        enrich(keyed, removal_stats, ["row_key"]),
        docs,
        clean_text=_remove_lines(F.col("text"), removed),
        n_removed_lines=F.size(removed).cast("long"),
        remaining_share=remaining_share,
        depleted=(remaining_share == 0)
        | (remaining_share < limits.min_remaining_share),
    )


def _normalized(text: Column) -> Column:
    """Lowercase the text, remove all whitespace except newlines, and replace each run of digits with 0."""
    return F.regexp_replace(
        F.regexp_replace(F.lower(text), r"[\x20\x09\x0B-\x0D]+", ""), "[0-9]+", "0"
    )


def _find_frequent_lines(lines: DataFrame, limits: LineLimits) -> DataFrame:
    """Return the lines whose document frequency exceeds their host's limit.

    Distinct counts are partitioned by text hash, so neither a very large host nor a line that
    appears in all its texts causes skew.
    """
    occurrences = lines.select("row_key.host_hash", "row_key.text_hash", "line_hash")
    line_counts = occurrences.groupBy("host_hash", "line_hash").agg(
        F.count_distinct("text_hash").alias("documents")
    )
    repeated = line_counts.filter(F.col("documents") > limits.min_documents)
    if limits.host_share is None:
        return repeated.select("line_hash", "documents")

    repeated = materialize_as_parquet(repeated)
    host_counts = occurrences.groupBy("host_hash").agg(
        F.count_distinct("text_hash").alias("host_documents")
    )
    limit = F.least(
        F.col("host_documents") * limits.host_share, F.lit(limits.max_documents)
    )
    over_limit = enrich(
        repeated, host_counts, ["host_hash"], "inner", probe=repeated
    ).filter(F.col("documents") > limit)
    return over_limit.select("line_hash", "documents")


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return let(F.split(text, "\n"), join_remaining_lines)
