"""Tokenize texts by encoding each distinct word only once.

A byte-level tokenizer pre-tokenizes a text into pieces and never merges across them. Some of those boundaries can be
detected from the neighbouring bytes alone. Splitting there gives *segments*, usually a word with its leading space,
whose token ids do not depend on context.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakemart.llm.batches import unflatten_bytes, flat_bytes

# Takes UTF-8 segments and returns their concatenated token ids and each segment's start offset.
SegmentEncodeFn = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# Unicode's White_Space characters.
_WHITE_SPACE = (
    *range(9, 14),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_MAY_END_WHITE_SPACE = np.isin(
    np.arange(256), [chr(code_point).encode()[-1] for code_point in _WHITE_SPACE]
)
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_LATIN_LETTER = np.array([chr(code_point).isalpha() for code_point in range(256)])
# The UTF-8 lead byte of U+00C0 to U+00FF. No two-byte whitespace character starts with this byte or a greater one.
_LATIN_LEAD_BYTE = 0xC3

_MAX_CACHED_SEGMENTS = 2**21
_BYTES_PER_SEGMENT = 20


def read_tokenizer(path: str | None = None) -> str:
    """Read the JSON of a byte-level BPE tokenizer, by default from ``$TOKENIZER_DIR/byte_bpe_50k.json``.

    Raises ValueError if splitting a text into segments could change the tokenizer's output.
    """
    tokenizer_json = Path(
        path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    splitter = config["pre_tokenizer"] or {}
    is_plain_split = (
        splitter.get("type") == "ByteLevel"
        and splitter["use_regex"]
        and not splitter["add_prefix_space"]
    )
    if (
        config["normalizer"]
        or not is_plain_split
        or config["model"]["type"] != "BPE"
        or config["model"].get("dropout")
    ):
        raise ValueError(
            "only byte-level BPE without a normalizer, a prefix space or dropout is supported"
        )
    for token in config["added_tokens"]:
        # The first two bytes of a batch are never split, so prefix the token with two padding bytes.
        has_boundary = (
            np.count_nonzero(
                _segment_offsets(*flat_bytes(pa.array([f"--{token['content']}"]))) > 2
            )
            > 1
        )
        if has_boundary or token["lstrip"] or token["rstrip"] or token["single_word"]:
            raise ValueError(
                f"the added token {token['content']!r} depends on the text around it"
            )
    return tokenizer_json


class SegmentEncoder:
    """Encodes whole texts segment by segment, caching the results for up to ``remembered`` segments."""

    def __init__(
        self, encode_segments: SegmentEncodeFn, remembered: int = _MAX_CACHED_SEGMENTS
    ):
        self._encode_segments = encode_segments
        self._entry_of_slot = np.zeros(2 * remembered, np.int32)
        self._segments = _ByteStringPool(remembered)
        self._ids = _ByteStringPool(remembered)
        # Entry 0 is an empty sentinel that never matches a segment.
        self._entries = 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's start offset."""
        data, text_offsets = flat_bytes(texts)
        offsets = _segment_offsets(data, text_offsets)
        segments = unflatten_bytes(data, offsets).dictionary_encode()
        ids, id_offsets = flat_bytes(
            self._packed_ids(segments.dictionary).take(segments.indices)
        )
        return (
            ids.view(np.int32),
            id_offsets[np.searchsorted(offsets, text_offsets)] // 4,
        )

    def _packed_ids(self, segments: pa.Array) -> pa.Array:
        """Return the token ids of distinct segments as bytes, encoding and caching any cache misses."""
        slots = np.fromiter(
            map(hash, segments.to_numpy(zero_copy_only=False)), np.int64
        ) % len(self._entry_of_slot)
        entries = self._entry_of_slot[slots]
        is_miss = pc.not_equal(self._segments.take(entries), segments).to_numpy(
            zero_copy_only=False
        )
        new_segments = segments.filter(is_miss)
        ids, offsets = self._encode_segments(new_segments)
        new_ids = unflatten_bytes(ids.astype(np.int32), 4 * offsets)
        packed = pc.replace_with_mask(self._ids.take(entries), is_miss, new_ids)
        self._remember(slots[is_miss], new_segments, new_ids)
        return packed

    def _remember(self, slots: np.ndarray, segments: pa.Array, ids: pa.Array) -> None:
        """Cache the entries if they fit. Otherwise evict the newer half, since frequent segments appear early."""
        if self._segments.put(self._entries, segments) and self._ids.put(
            self._entries, ids
        ):
            self._entry_of_slot[slots] = self._entries + np.arange(len(segments))
            self._entries += len(segments)
        else:
            self._entries -= self._entries // 2
            self._entry_of_slot[self._entry_of_slot >= self._entries] = 0


class _ByteStringPool:
    """Indexed byte strings in fixed-size buffers. Python objects would take four times the memory."""

    def __init__(self, count: int):
        self._data = np.zeros(count * _BYTES_PER_SEGMENT, np.uint8)
        self._offsets = np.zeros(count + 1, np.int64)

    def take(self, indices: np.ndarray) -> pa.Array:
        return unflatten_bytes(
            self._data, self._offsets[: indices.max(initial=0) + 2]
        ).take(indices)

    def put(self, index: int, values: pa.Array) -> bool:
        """Store values starting at ``index``, replacing all later entries. Return whether they fit."""
        data, offsets = flat_bytes(values)
        start = self._offsets[index]
        if fits := start + len(data) <= len(self._data) and index + len(offsets) <= len(
            self._offsets
        ):
            self._data[start : start + len(data)] = data
            self._offsets[index : index + len(offsets)] = start + offsets
        return fits


def segments_to_strings(segments: pa.Array, max_joined: int = 1) -> list[str]:
    """Decode segments to strings, joining up to ``max_joined`` where re-splitting would give the same boundaries."""
    data, offsets = flat_bytes(segments)
    can_join = np.isin(offsets, _segment_offsets(data, offsets[:0]))
    can_join[::max_joined] = False
    return [
        text.decode(errors="replace")
        for text in unflatten_bytes(data, offsets[~can_join]).to_pylist()
    ]


def _segment_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of the segment boundaries.

    Boundaries fall between texts, before a space or newline that does not follow whitespace, and between a letter and
    a full stop or comma.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    space_pos = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    is_boundary[space_pos] = ~_MAY_END_WHITE_SPACE[data[space_pos - 1]] | (
        data[space_pos - 2] >= _LATIN_LEAD_BYTE
    )
    punct_pos = np.flatnonzero((data[2:] == ord(".")) | (data[2:] == ord(","))) + 2
    is_accented = (data[punct_pos - 2] == _LATIN_LEAD_BYTE) & _IS_LATIN_LETTER[
        data[punct_pos - 1] | 0xC0
    ]
    is_boundary[punct_pos] = _IS_ASCII_LETTER[data[punct_pos - 1]] | is_accented
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
