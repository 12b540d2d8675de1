"""Generate dense surrogate keys without moving all rows to a single partition."""

from __future__ import annotations

import itertools
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.text import format_padded_code
from martwright.session import materialize_and_aggregate

# monotonically_increasing_id stores the row position within a partition in its lower 33 bits.
_POSITION_BITS = 33


def number_rows(
    rows: DataFrame, order_by: Sequence[str], name: str, start: int = 1
) -> DataFrame:
    """Prepend a row number column that counts from ``start`` in ascending order, nulls last.

    The rows are range-partitioned, sorted and materialized, which keeps their positions stable.
    Each partition is then offset by the size of those before it; one count per partition is collected.
    """
    sorted_df = rows.orderBy(*[F.asc_nulls_last(column) for column in order_by])
    indexed_df, max_id = materialize_and_aggregate(
        sorted_df.withColumn(name, F.monotonically_increasing_id()), F.max(name)
    )
    last_partition = (max_id or 0) >> _POSITION_BITS
    partition_id = F.shiftright(name, _POSITION_BITS).cast("int")
    partition_sizes = (
        dict(indexed_df.groupBy(partition_id).count().collect())
        if last_partition
        else {}
    )
    offsets = itertools.accumulate(
        (partition_sizes.get(index, 0) for index in range(last_partition)),
        initial=start,
    )
    partition_offset = F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>")[
        partition_id
    ]
    row_number = partition_offset + F.col(name).bitwiseAND((1 << _POSITION_BITS) - 1)
    return indexed_df.select(row_number.alias(name), *rows.columns)


def assign_surrogate_keys(
    rows: DataFrame, key: str, order_by: Sequence[str], max_used_key: int = 0
) -> DataFrame:
    """Assign the next free keys above ``max_used_key``, in order, to rows without one. Existing keys are preserved."""
    if key not in rows.columns:
        return number_rows(rows, order_by, key, max_used_key + 1)
    rows, max_key = materialize_and_aggregate(rows, F.max(key))
    new_df = number_rows(
        rows.filter(F.col(key).isNull()).drop(key),
        order_by,
        key,
        max(max_key or 0, max_used_key) + 1,
    )
    return new_df.unionByName(rows.filter(F.col(key).isNotNull()))


def add_sequence_codes(
    rows: DataFrame, order_by: Sequence[str], name: str, prefix: str, width: int
) -> DataFrame:
    """Prepend a column of sequential codes such as ``SKU-0001``."""
    return number_rows(rows, order_by, name).withColumn(
        name, format_padded_code(prefix, name, width)
    )
