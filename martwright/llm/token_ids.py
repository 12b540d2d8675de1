"""Text tokenization using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import functools
import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from martwright.llm.arrays import (
    StringCache,
    from_byte_buffers,
    to_list_array,
    to_byte_buffers,
)

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_PIECES_PER_LINE = 200


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast the contents of a tokenizer file so executors don't need a local copy."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


class Encoder:
    """Produces the same token ids as ``tokenizers``, without adding special tokens, padding or truncating.

    A plain byte-level tokenizer always starts a new token at a space or newline followed by a visible
    character. Texts are split at those boundaries, and each distinct piece is encoded once and cached.
    Any other tokenizer encodes whole texts.
    """

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        consumes_whitespace = any(
            token.lstrip or token.rstrip or re.search(r"\s", token.content)
            for token in added_tokens.values()
        )
        self._can_cut = self._is_plain_byte_level() and not consumes_whitespace

        # Lookup table by a character's first byte: whether the preceding whitespace starts a new piece.
        self._is_visible = np.arange(256) > ord(" ")
        self._is_visible[
            [
                *_UNICODE_SPACE_LEAD_BYTES,
                *(token.content.encode()[0] for token in added_tokens.values()),
            ]
        ] = False
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._token_bytes[list(added_tokens)] = [
            len(token.content.encode()) for token in added_tokens.values()
        ]
        self._ids_of = StringCache(self._encode_pieces)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self._can_cut:
            encoded = self._ask_library(texts)
            return encoded.flatten().to_numpy(), encoded.value_lengths().to_numpy()
        data, offsets = to_byte_buffers(texts)
        is_boundary = self._may_cut(data, offsets)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        piece_ids = self._ids_of(from_byte_buffers(data, boundaries, pa.string()))
        return piece_ids.flatten().to_numpy(), np.diff(
            piece_ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        )

    def _is_plain_byte_level(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        options = (
            json.loads(pre_tokenizer.__getstate__())
            if pre_tokenizer is not None
            else {}
        )
        expected_options = {
            "type": "ByteLevel",
            "use_regex": True,
            "add_prefix_space": False,
        }
        return (
            self._tokenizer.normalizer is None
            and expected_options.items() <= options.items()
        )

    def _may_cut(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the byte offsets in ``data`` that are guaranteed token boundaries."""
        is_boundary = np.zeros(len(data) + 1, bool)
        whitespace_positions = np.flatnonzero(
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        )
        is_boundary[whitespace_positions] = self._is_visible[
            data[whitespace_positions + 1]
        ]
        # Never split at a string's last byte: the byte after it belongs to the next string.
        is_boundary[offsets - 1] = False
        return is_boundary

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces concatenated into lines for speed, then split the ids per piece using token byte lengths."""
        data, offsets = to_byte_buffers(pieces)
        is_line_end = ~self._may_cut(data, offsets)[offsets]
        is_line_end[::_PIECES_PER_LINE] = True
        ids = (
            self._ask_library(
                from_byte_buffers(data, offsets[is_line_end], pa.string())
            )
            .flatten()
            .to_numpy()
        )
        return to_list_array(
            ids,
            np.diff(
                np.searchsorted(np.cumsum(self._token_bytes[ids]), offsets, "right")
            ),
        )

    def _ask_library(self, texts: pa.Array) -> pa.ListArray:
        encode = functools.partial(
            self._tokenizer.encode_batch_fast, add_special_tokens=False
        )
        return pa.array(
            (encode([text])[0].ids for text in texts.to_pylist()), pa.list_(pa.uint32())
        )


@functools.lru_cache(maxsize=1)
def encoder_for(definition: bytes) -> Encoder:
    """Return the per-process encoder, whose piece cache is reused across tasks.

    Tokenizer parallelism is disabled by default because each task has a single core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
