"""Count tokens without materializing them by running chunks through a transducer and merging with a prefix scan."""

from __future__ import annotations

import functools
import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from martwright.llm.arrays import segment_positions
from martwright.llm.columns import text_or_empty
from martwright.llm.tasks import Batches, map_batches, schema_ddl, split_text_batches
from martwright.llm.token_ids import broadcast_tokenizer
from martwright.llm.transducer import START_STATE, CountingTransducer, check_compilable

_SLICE_BYTES = 1 << 20


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_length: int = 64,
    max_transitions: int = 800_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, exactly matching the ``tokenizers`` library's counts.

    No special tokens are added, and any that appear in the text count as one token each. A null or
    empty text has 0 bytes and 0 tokens. Duplicate rows are counted separately. No shuffle is needed.
    To bound memory, a worker clears its transition cache once it exceeds ``max_transitions``.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    check_compilable(json.loads(tokenizer.value))

    def count_partition(batches: Batches) -> Batches:
        transducer = _get_transducer(tokenizer.value)
        for batch in split_text_batches(batches, _SLICE_BYTES):
            if len(transducer) > max_transitions:
                transducer.forget()
            n_tokens = count_tokens_per_text(
                transducer, batch["text"].to_pylist(), chunk_length
            )
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens}
            )

    schema = f"{schema_ddl(docs, 'doc_id')}, n_bytes long, n_tokens long"
    return map_batches(docs.select("doc_id", text_or_empty()), count_partition, schema)


def count_tokens_per_text(
    transducer: CountingTransducer, texts: Sequence[str], chunk_length: int
) -> np.ndarray:
    """Return the token count of each text. Processing is vectorized across all chunks of all texts."""
    prepared_texts, special_counts = zip(*map(transducer.prepare, texts))
    chunk_counts = np.array([len(text) // chunk_length + 1 for text in prepared_texts])
    padded_text = "".join(
        text.ljust(count * chunk_length)
        for text, count in zip(prepared_texts, chunk_counts)
    )
    chunks = np.frombuffer(padded_text.encode("utf-32-le"), "<u4").reshape(
        -1, chunk_length
    )
    chunk_positions = segment_positions(chunk_counts)
    totals = _prefix_scan(
        *_build_state_maps(transducer, chunks, chunk_positions), chunk_positions
    )
    return totals[np.cumsum(chunk_counts) - 1] + special_counts


@functools.lru_cache(maxsize=1)
def _get_transducer(definition: bytes) -> CountingTransducer:
    return CountingTransducer(definition)


def _build_state_maps(
    transducer: CountingTransducer, chunks: np.ndarray, chunk_positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map each (chunk, entry state) pair to the index of the next chunk's entry state and a token count.

    Entry 0 of each chunk is the start state, and the other entries are the previous chunk's possible
    exit states. Runs from different states converge quickly, so there are rarely more than two entries.
    """
    entry_states = np.full((len(chunks), 1), START_STATE)
    successors, counts = np.zeros_like(entry_states), np.zeros_like(entry_states)
    has_next_chunk = np.append(chunk_positions[1:] > 0, False)
    rows = np.arange(len(chunks))
    columns = np.zeros(len(chunks), int)
    while len(rows):
        exit_states, counts[rows, columns] = transducer.run(
            entry_states[rows, columns], chunks[rows]
        )
        active = has_next_chunk[rows]
        rows = rows[active]
        columns = columns[active]
        exit_states = exit_states[active]

        state_matches = entry_states[rows + 1] == exit_states[:, None]
        is_new = ~state_matches.any(axis=1)
        next_entries = np.where(
            is_new,
            (entry_states[rows + 1] >= 0).sum(axis=1),
            state_matches.argmax(axis=1),
        )
        if next_entries.max(initial=0) == entry_states.shape[1]:
            entry_states = np.pad(entry_states, ((0, 0), (0, 1)), constant_values=-1)
            successors, counts = (
                np.pad(table, ((0, 0), (0, 1))) for table in (successors, counts)
            )
        successors[rows, columns] = next_entries
        rows = rows[is_new] + 1
        columns = next_entries[is_new]
        entry_states[rows, columns] = exit_states[is_new]
    return successors, counts


def _prefix_scan(
    successors: np.ndarray, counts: np.ndarray, chunk_positions: np.ndarray
) -> np.ndarray:
    """Return each text's cumulative token count per chunk. Each pass composes maps spanning twice as many chunks."""
    stride = 1
    while len(active := np.flatnonzero(chunk_positions >= stride)):
        entry_index = active[:, None], successors[active - stride]
        counts[active], successors[active] = (
            counts[active - stride] + counts[entry_index],
            successors[entry_index],
        )
        stride *= 2
    return counts[:, 0]
