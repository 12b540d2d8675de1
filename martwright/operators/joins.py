"""Skew-tolerant many-to-one joins without row fan-out."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions import ColumnOrName
from martwright.functions.conditions import all_of, all_present
from martwright.functions.text import match_key
from martwright.operators.ordered import OrderedGroups, last_known
from martwright.operators.rows import first_per_key, latest_per_key, union_all
from martwright.session import fits_broadcast, materialize, get_shuffle_partitions

_PROBE_FRACTION = 0.01


class SharedProbe:
    """A skew probe shared by several joins of one table, so that it is sampled at most once."""

    def __init__(self, rows: DataFrame):
        self.rows = rows

    @cached_property
    def sample(self) -> DataFrame:
        """The materialized sample used to detect hot keys."""
        return materialize(_sample(self.rows))


def enrich(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    probe: DataFrame | SharedProbe | None = None,
) -> DataFrame:
    """Join rows to a lookup table that has one row per key. Null keys never match.

    Spark broadcasts a small lookup; otherwise adaptive query execution (AQE) splits skewed
    partitions. AQE only does so when both join sides come directly from a shuffle, which is not
    the case for a lookup just aggregated by the same keys. Null-safe equality changes the join
    key expressions and so forces the required shuffles.

    AQE also measures skew by compressed size, so it misses large numbers of near-identical rows.
    Joins of full fact tables should therefore pass a ``probe``: a table with the same keys that
    is cheap to scan. Unless either side can be broadcast, the probe's hot keys are salted.
    """
    lookup_df = lookup.filter(all_present(*keys))
    is_shared = isinstance(probe, SharedProbe)
    if (
        probe is not None
        and not fits_broadcast(lookup_df)
        and not fits_broadcast(probe.rows if is_shared else probe)
    ):
        salt_buckets = _salt_buckets_per_key(
            probe.sample if is_shared else _sample(probe), lookup_df, keys
        )
        rows = rows.withColumn("_salt", F.spark_partition_id() % salt_buckets)
        lookup_df = lookup_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), salt_buckets - 1))
        )
        keys = [*keys, "_salt"]
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    return rows.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        "_salt", *aliases.values()
    )


def _sample(rows: DataFrame) -> DataFrame:
    return rows.sample(_PROBE_FRACTION, seed=0)


def _salt_buckets_per_key(
    sample_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> Column:
    """Return an expression for the number of salt buckets each key is spread across.

    A key that would fill at least half a partition is split into buckets of at most a quarter partition.
    There can be at most twice as many such keys as partitions, which bounds how many are collected.
    """
    num_partitions = get_shuffle_partitions(sample_df.sparkSession)
    key_hash = F.xxhash64(
        *[F.col(key).try_cast(lookup_df.schema[key].dataType) for key in keys]
    )
    counts_df = sample_df.select(key_hash.alias("key_hash")).rollup("key_hash").count()
    counts = dict(counts_df.orderBy(F.desc("count")).take(2 * num_partitions + 1))
    total = counts.pop(None, 0)
    hashes_by_buckets = defaultdict(list)
    for hash_value, count in counts.items():
        if (fill_ratio := num_partitions * count / total) >= 0.5:
            hashes_by_buckets[
                min(num_partitions, 2 ** math.ceil(math.log2(4 * fill_ratio)))
            ].append(hash_value)
    return F.coalesce(
        *[F.when(key_hash.isin(hashes), n) for n, hashes in hashes_by_buckets.items()],
        F.lit(1),
    )


def with_match(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    probe: DataFrame | None = None,
) -> DataFrame:
    """Return the rows whose key exists in ``other`` (left semi join)."""
    return enrich(rows, other.select(*keys).distinct(), keys, "left_semi", probe)


def without_match(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    probe: DataFrame | None = None,
) -> DataFrame:
    """Return the rows whose key is null or missing from ``other`` (left anti join)."""
    return enrich(rows, other.select(*keys).distinct(), keys, "left_anti", probe)


def lookup_first(
    rows: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Left join the first candidate per key by ``order_by``. Unmatched rows get nulls."""
    return enrich(rows, first_per_key(candidates, keys, order_by), keys)


def lookup_normalized(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    order_by: Sequence[ColumnOrName],
    columns: Sequence[ColumnOrName],
    normalize: Callable[[ColumnOrName], Column] = match_key,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add ``columns`` from the latest lookup record whose key matches after normalizing both sides.

    Distinct raw keys can normalize to the same value, so the lookup is deduplicated on the
    normalized key before the join.
    """
    join_key = normalize(key).alias("_match")
    latest_df = latest_per_key(
        lookup.select("*", join_key).drop(key), ["_match"], order_by
    ).select("_match", *columns)
    normalized_probe = None if probe is None else probe.select(join_key)
    return enrich(
        rows.select("*", join_key), latest_df, ["_match"], probe=normalized_probe
    ).drop("_match")


def join_as_of(
    events: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    event_time: str,
    state_time: str,
    forward: bool = False,
) -> DataFrame:
    """Join each event to the latest state for its key at or before the event time.

    With ``forward``, use the earliest state at or after that time. States must be unique by key
    and time. State columns, including ``state_time``, are null when there is no match, and every
    event appears exactly once.

    Events and states are unioned into one timeline per key and forward-filled, which takes a
    single sort instead of comparing every event with every state.
    """
    state_columns = [name for name in states.columns if name not in keys]

    def to_timeline(
        rows: DataFrame, time_col: str, tiebreaker: Column, payload: Column
    ) -> DataFrame:
        since_epoch = F.col(time_col).cast("timestamp_ntz") - F.lit("1970-01-01").cast(
            "timestamp_ntz"
        )
        sort_key = (-since_epoch if forward else since_epoch).alias("_clock")
        return rows.select(*keys, sort_key, tiebreaker.alias("_tiebreak"), payload)

    # A null tiebreaker sorts a state before events with the same timestamp. Events get a unique
    # tiebreaker so that even a large number of simultaneous events can be split across partitions.
    valid_states = states.filter(all_present(*keys, state_time))
    timeline_df = union_all(
        [
            to_timeline(
                valid_states,
                state_time,
                F.lit(None),
                F.struct(*state_columns).alias("_state"),
            ),
            to_timeline(
                events,
                event_time,
                F.monotonically_increasing_id(),
                F.struct("*").alias("_event"),
            ),
        ]
    )
    filled = OrderedGroups.of_any_size(timeline_df, keys, ["_clock", "_tiebreak"]).scan(
        _known=last_known("_state")
    )
    return filled.rows.filter(F.col("_event").isNotNull()).select(
        "_event.*", "_known.*"
    )
