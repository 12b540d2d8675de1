"""Run Arrow functions on executors in size-bounded batches."""

from __future__ import annotations

import io
import itertools
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

import martwright
from martwright.session import new_scratch_path

Batches = Iterable[pa.RecordBatch]

BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONFIG = "spark.sql.execution.arrow.maxBytesPerBatch"

_contexts_with_library = weakref.WeakSet()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this package available on the executors.

    Per-word arrays use about 30 times the memory of the input batch, so a small batch size
    is set unless the session already configures one.
    """
    spark = df.sparkSession
    if spark.conf.get(_BATCH_BYTES_CONFIG, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG, BATCH_BYTES)
    _ship_package(spark)
    return df.mapInArrow(func, schema)


def split_text_batches(
    batches: Batches, max_bytes: int = 2 * BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices whose ``text`` exceeds ``max_bytes`` by at most one row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        slice_ids = (np.cumsum(sizes) - sizes) // max_bytes
        slice_starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in itertools.pairwise([*slice_starts, len(sizes)]):
            yield batch.slice(start, end - start)


def schema_ddl(df: DataFrame, *columns: str) -> str:
    """Return the nullable DDL for ``columns``, for declaring pass-through columns in an output schema."""
    return df.select(*columns).schema.toNullable().toDDL()


def _ship_package(spark: SparkSession) -> None:
    """Make the package importable on executors, unless it was loaded from an archive Spark already distributes."""
    package_dir = Path(martwright.__file__).parent
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source_file in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )

    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        f"{new_scratch_path(spark, 'library')}.zip"
    )
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    stream = file_system.create(path, False)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(file_system.makeQualified(path).toString())
    _contexts_with_library.add(spark.sparkContext)
