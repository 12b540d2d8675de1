"""Storage for token ids as raw binary shards, with a minimal perfect hash index from document key to location.

A store is a directory with this layout::

    shard-000000.bin   raw little-endian token ids; documents are sorted by id across shards in name order
    index-000000.mph   the index for one hash partition of the keys: key count (int64), pilots (int32), slots
    entries/           a Parquet table of all keys and locations, used to build the index
    store.json         the id dtype, the number of index files and the shard sizes; written last

A key consists of ``doc_id`` and ``copy_no``, the zero-based row number among rows with that id. Executors
access the directory through Arrow, so it must be on HDFS, an object store or a shared file system.
"""

from __future__ import annotations

import contextlib
import functools
import itertools
import json
import math
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martwright.llm import perfect_hash
from martwright.llm.arrays import from_byte_buffers, find_runs
from martwright.llm.columns import text_or_empty
from martwright.llm.tasks import Batches, map_batches, schema_ddl, split_text_batches
from martwright.llm.token_ids import broadcast_tokenizer, encoder_for
from martwright.llm.workspace import store
from martwright.sources.filesystem import Folder

_SLOT_DTYPE = np.dtype(
    [("fingerprint", "<i8"), ("shard", "<i4"), ("offset", "<i8"), ("n_tokens", "<i8")]
)
_LOCATION_COLUMNS = ("shard", "offset", "n_tokens")
_LOCATION_SCHEMA = "shard int, offset long, n_tokens long"
_IDS_PER_READ = 1 << 20


@dataclass(frozen=True)
class TokenStore:
    """A handle to a persisted token store. Create one with :meth:`write` or :meth:`open`."""

    path: str
    id_type: str
    index_files: int
    shard_sizes: list[int]

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_path: str,
        end_id: int,
        keys_per_index_file: int = 100_000,
    ) -> TokenStore:
        """Tokenize each text, append ``end_id``, and write a store to ``path``, which must not exist.

        Each shuffle partition becomes one shard, streamed to a temporary file and renamed on
        completion, so task retries are idempotent. A null or empty text is stored as just the
        end id. Rows with duplicate ids are all stored, ordered by text; null ids sort first.
        """
        spark = docs.sparkSession
        folder = Folder(spark, path)
        if folder.exists():
            raise FileExistsError(path)
        path = _qualify_path(spark, path)
        max_token_id = max(
            end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values()
        )
        id_type = "<u2" if max_token_id < 1 << 16 else "<u4"

        sorted_docs = (
            docs.select("doc_id", text_or_empty())
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id", "text")
        )
        copy_no = F.expr(
            "row_number() OVER (PARTITION BY doc_id ORDER BY text) - 1"
        ).alias("copy_no")
        keyed_docs = sorted_docs.select("doc_id", copy_no, "text").withColumn(
            "shard", F.spark_partition_id()
        )
        write_shard = functools.partial(
            _write_shard,
            path,
            broadcast_tokenizer(spark, tokenizer_path),
            end_id,
            id_type,
        )
        locations = map_batches(
            keyed_docs,
            write_shard,
            f"{schema_ddl(keyed_docs, 'doc_id', 'copy_no')}, {_LOCATION_SCHEMA}",
        )
        entries = store(locations, f"{path}/entries")

        shard_stats = (
            entries.groupBy("shard")
            .agg(F.sum("n_tokens").alias("ids"), F.count("*").alias("keys"))
            .collect()
        )
        shard_sizes = {row.shard: row.ids for row in shard_stats}
        num_index_files = max(
            1, math.ceil(sum(row["keys"] for row in shard_stats) / keys_per_index_file)
        )
        token_store = cls(
            path,
            id_type,
            num_index_files,
            [
                shard_sizes.get(shard, 0)
                for shard in range(max(shard_sizes, default=0) + 1)
            ],
        )
        hashed_entries = entries.select(*token_store._key_hashes(), *_LOCATION_COLUMNS)
        hashed_entries.groupBy("index_file").applyInArrow(
            lambda table: _write_index_file(path, table), "keys long"
        ).count()
        metadata = {
            name: value for name, value in asdict(token_store).items() if name != "path"
        }
        folder.create_text("store.json", json.dumps(metadata))
        return token_store

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> TokenStore:
        """Open the store at ``path``. A partially written store cannot be opened."""
        return cls(
            _qualify_path(spark, path),
            **json.loads(Folder(spark, path).read_text("store.json")),
        )

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` and ``copy_no`` of every stored document."""
        return spark.read.parquet(f"{self.path}/entries").select("doc_id", "copy_no")

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``copy_no``, ``start``, ``n_tokens`` and ``ids`` for each row whose key is in the store.

        ``copy_no`` defaults to 0 if the column is missing. ``start`` is the document's global token offset,
        and ``ids`` holds little-endian unsigned 32-bit integers. Each key needs one pilot, one slot and
        one byte range of a shard regardless of the store's size, with no join or table scan.
        """
        doc_id = F.col("doc_id").cast(
            self.keys(keys.sparkSession).schema["doc_id"].dataType
        )
        copy_no = (
            F.col("copy_no").cast("int") if "copy_no" in keys.columns else F.lit(0)
        )
        lookup_keys = keys.select(doc_id.alias("doc_id"), copy_no.alias("copy_no"))
        key_schema = schema_ddl(lookup_keys, "doc_id", "copy_no")

        hashed_keys = lookup_keys.select("*", *self._key_hashes())
        by_index_file = hashed_keys.hint(
            "rebalance", "index_file"
        ).sortWithinPartitions("index_file")
        locations = map_batches(
            by_index_file, self._locate, f"{key_schema}, {_LOCATION_SCHEMA}"
        )
        # Location rows are small but expand into large token arrays, so Spark must not coalesce these partitions.
        by_shard = locations.repartition(
            len(self.shard_sizes), "shard"
        ).sortWithinPartitions("shard", "offset")
        return map_batches(
            by_shard,
            self._fetch,
            f"{key_schema}, start long, n_tokens long, ids binary",
        )

    def _key_hashes(self) -> list[Column]:
        index_file = F.pmod(
            F.xxhash64(F.lit("file"), "doc_id", "copy_no"), F.lit(self.index_files)
        )
        return [
            index_file.alias("index_file"),
            F.xxhash64("doc_id", "copy_no").alias("fingerprint"),
        ]

    def _locate(self, batches: Batches) -> Batches:
        read_index = functools.lru_cache(maxsize=1)(
            functools.partial(_read_index_file, self.path)
        )
        for batch in batches:
            for start, length in zip(*find_runs(batch["index_file"].to_numpy())):
                keys = batch.slice(start, length)
                if index := read_index(keys["index_file"][0].as_py()):
                    pilots, slots = index
                    fingerprints = keys["fingerprint"].to_numpy()
                    candidate_slots = slots[
                        perfect_hash.lookup_slots(fingerprints, pilots, len(slots))
                    ]
                    locations = _with_keys(
                        keys,
                        {
                            name: candidate_slots[name].copy()
                            for name in _LOCATION_COLUMNS
                        },
                    )
                    yield locations.filter(
                        candidate_slots["fingerprint"] == fingerprints
                    )

    def _fetch(self, batches: Batches) -> Batches:
        """Read the token ids at each location, combining contiguous documents in a shard into a single read."""
        shard_starts = np.cumsum([0, *self.shard_sizes])
        bytes_per_id = np.dtype(self.id_type).itemsize
        for batch in batches:
            shards, offsets, token_counts = (
                batch[name].to_numpy() for name in _LOCATION_COLUMNS
            )
            output_offsets = np.cumsum(token_counts) - token_counts
            reads = zip(
                *find_runs(
                    shards, offsets - output_offsets, output_offsets // _IDS_PER_READ
                )
            )
            for shard, shard_reads in itertools.groupby(
                reads, lambda read: shards[read[0]]
            ):
                file_system, file_path = _resolve_filesystem(
                    _shard_path(self.path, shard)
                )
                with file_system.open_input_file(file_path) as file:
                    for start, length in shard_reads:
                        row_slice = slice(start, start + length)
                        data = file.read_at(
                            bytes_per_id * int(token_counts[row_slice].sum()),
                            bytes_per_id * int(offsets[start]),
                        )
                        ids = np.frombuffer(data, self.id_type).astype("<u4")
                        columns = {
                            "start": shard_starts[shard] + offsets[row_slice],
                            "n_tokens": token_counts[row_slice],
                            "ids": from_byte_buffers(
                                ids,
                                ids.itemsize * np.cumsum([0, *token_counts[row_slice]]),
                                pa.binary(),
                            ),
                        }
                        yield _with_keys(batch[row_slice], columns)


def _write_shard(
    path: str, tokenizer: Broadcast[bytes], end_id: int, id_type: str, batches: Batches
) -> Batches:
    encoder = encoder_for(tokenizer.value)
    for shard, shard_batches in itertools.groupby(
        split_text_batches(batches), lambda batch: batch["shard"][0].as_py()
    ):
        with _atomic_write(_shard_path(path, shard)) as file:
            tokens_written = 0
            for batch in shard_batches:
                ids, token_counts = encoder.encode(batch["text"])
                file.write(
                    np.insert(ids.astype(id_type), np.cumsum(token_counts), end_id)
                )
                token_counts = token_counts.astype(np.int64) + 1
                offsets = tokens_written + np.cumsum(token_counts) - token_counts
                tokens_written += token_counts.sum()
                yield _with_keys(
                    batch,
                    {
                        "shard": batch["shard"],
                        "offset": offsets,
                        "n_tokens": token_counts,
                    },
                )


def _write_index_file(path: str, entries: pa.Table) -> pa.Table:
    fingerprints = entries["fingerprint"].to_numpy()
    pilots = perfect_hash.find_pilots(fingerprints)
    positions = perfect_hash.lookup_slots(fingerprints, pilots, len(entries))
    slots = np.zeros(len(entries), _SLOT_DTYPE)
    for name in _SLOT_DTYPE.names:
        slots[name][positions] = entries[name].to_numpy()
    with _atomic_write(_index_path(path, entries["index_file"][0].as_py())) as file:
        file.write(
            len(slots).to_bytes(8, "little")
            + pilots.astype("<i4").tobytes()
            + slots.tobytes()
        )
    return pa.table({"keys": [len(slots)]})


def _read_index_file(path: str, number: int) -> tuple[np.ndarray, np.ndarray] | None:
    """Return the pilots and slots of an index file, or None if its partition has no keys."""
    file_system, file_path = _resolve_filesystem(_index_path(path, number))
    if not file_system.get_file_info(file_path).is_file:
        return None
    with file_system.open_input_file(file_path) as file:
        key_count = int.from_bytes(file.read(8), "little")
        pilots = np.frombuffer(
            file.read(4 * perfect_hash.pilot_count(key_count)), "<i4"
        )
        return pilots, np.frombuffer(file.read(), _SLOT_DTYPE, key_count)


def _with_keys(batch: pa.RecordBatch, columns: dict) -> pa.RecordBatch:
    return pa.record_batch(
        {"doc_id": batch["doc_id"], "copy_no": batch["copy_no"], **columns}
    )


def _shard_path(path: str, number: int) -> str:
    return f"{path}/shard-{number:06d}.bin"


def _index_path(path: str, number: int) -> str:
    return f"{path}/index-{number:06d}.mph"


def _qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme of the file system Spark resolves it to."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )


def _resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = address.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), rest
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else address)


@contextlib.contextmanager
def _atomic_write(address: str) -> Iterator[pa.NativeFile]:
    file_system, file_path = _resolve_filesystem(address)
    parent_dir = file_path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(temp_path) as file:
        yield file
    file_system.move(temp_path, file_path)
