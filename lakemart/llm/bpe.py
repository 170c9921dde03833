"""Column functions for byte-level BPE encoding and decoding. There is no shuffle, and only the vocabulary is broadcast.

Token ids match those the ``tokenizers`` library produces from the same file, without depending on that library.
"""

from __future__ import annotations

import hashlib
import json
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm.batches import (
    unflatten_bytes,
    unflatten_lists,
    flat_bytes,
    flatten_lists,
    limit_arrow_batch_size,
    broadcast_factory,
    iter_text_batches,
)
from lakemart.llm.merge_rounds import MergeTable
from lakemart.llm.segments import SegmentEncoder, segments_to_strings, read_tokenizer

# Pre-tokenization pattern for byte-level BPE. Merges never cross the boundaries of the resulting pieces.
PIECE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


class BytePairCodec:
    """A BPE tokenizer loaded from a ``tokenizers`` JSON file. Executors do not need access to the file."""

    def __init__(self, spark: SparkSession, tokenizer_path: str | None = None):
        limit_arrow_batch_size(spark)
        self._vocabulary = broadcast_factory(
            spark, partial(Vocabulary, read_tokenizer(tokenizer_path))
        )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids. Empty or null text gives an empty array; added tokens map to their ids."""
        get_vocab = self._vocabulary

        @F.arrow_udf("array<int>")
        def bpe_encode(texts: pa.Array) -> pa.Array:
            encoder = get_vocab().encoder
            return pa.concat_arrays(
                [
                    unflatten_lists(*encoder.encode(batch))
                    for batch in iter_text_batches(texts)
                ]
            )

        return bpe_encode(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids. Null gives an empty string, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        get_vocab = self._vocabulary

        @F.arrow_udf("string")
        def bpe_decode(id_lists: pa.Array) -> pa.Array:
            return get_vocab().decode(*flatten_lists(id_lists))

        return bpe_decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one Python worker, returning a struct of ``ids_sha256``, ``decoded_sha256`` and ``ids``.

        The ids are hashed as little-endian unsigned 32-bit integers, and the decoded text as UTF-8.
        """
        get_vocab = self._vocabulary

        def to_struct(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
            packed = unflatten_bytes(ids.astype("<u4"), 4 * offsets)
            decoded = get_vocab().decode(ids, offsets)
            columns = [_sha256(packed), _sha256(decoded), unflatten_lists(ids, offsets)]
            return pa.StructArray.from_arrays(
                columns, ["ids_sha256", "decoded_sha256", "ids"]
            )

        @F.arrow_udf("ids_sha256 string, decoded_sha256 string, ids array<int>")
        def bpe_round_trip(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    to_struct(*get_vocab().encoder.encode(batch))
                    for batch in iter_text_batches(texts)
                ]
            )

        return bpe_round_trip(text)


def tokenize_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Encode and decode each row's ``text``, adding checksums so that both can be verified without the tokenizer.

    Returns ``doc_id``, ``n_tokens``, the digests ``ids_sha256`` and ``decoded_sha256``, and ``ids``. Null text is
    treated as empty, null document ids and duplicate rows are preserved, and other columns are ignored.
    """
    tokenized = docs.select(
        "doc_id",
        BytePairCodec(docs.sparkSession, tokenizer_path)
        .round_trip("text")
        .alias("trip"),
    )
    return tokenized.select(
        "doc_id", F.size("trip.ids").cast("bigint").alias("n_tokens"), "trip.*"
    )


class Vocabulary:
    """A tokenizer's tokens and merge rules, stored as arrays."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        alphabet = _byte_alphabet()
        if (
            model.get("ignore_merges")
            or model.get("continuing_subword_prefix")
            or model.get("end_of_word_suffix")
        ):
            raise ValueError(
                "only plain merges are supported, without word markers or whole-word lookups"
            )
        vocab = model["vocab"]
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        added_pattern = (
            "|".join(map(regex.escape, sorted(self._added, key=len, reverse=True)))
            or "(?!)"
        )
        self._split_added = regex.compile(f"({added_pattern})").split
        self._find_pieces = regex.compile(PIECE_PATTERN).findall

        self._byte_ids = np.array([vocab[char] for char in alphabet], np.int32)
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = np.array(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
            np.int32,
        )
        self._merges = MergeTable.of(merges.reshape(-1, 3), max(map(len, vocab)))

        byte_decoder = {ord(char): byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            i: token.translate(byte_decoder).encode("latin-1", "ignore")
            for token, i in vocab.items()
        }
        id_to_bytes |= {i: content.encode() for content, i in self._added.items()}
        # All unknown ids map to an extra, empty entry at the end.
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)],
            pa.large_binary(),
        )
        self.encoder = SegmentEncoder(self._encode_segments)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        indices = np.minimum(ids.astype(np.uint32), len(self._spellings) - 1)
        data, token_offsets = flat_bytes(self._spellings.take(indices))
        texts = unflatten_bytes(data, token_offsets[offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _encode_segments(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pieces: list[str] = []
        segment_starts, added_token_ids = [], {}
        for segment in segments_to_strings(segments):
            segment_starts.append(len(pieces))
            for part in self._split_added(segment):
                if part in self._added:
                    # Use a single-symbol placeholder, which cannot be merged. It is replaced with the token's id below.
                    added_token_ids[len(pieces)] = self._added[part]
                    pieces.append("?")
                else:
                    pieces += self._find_pieces(part)
        data, offsets = flat_bytes(pa.array(pieces, pa.large_string()))
        symbols = self._byte_ids[data]
        symbols[offsets[list(added_token_ids)]] = list(added_token_ids.values())
        ids, id_offsets = self._merges.merge(symbols, np.diff(offsets))
        return ids, id_offsets[[*segment_starts, len(pieces)]]


def _sha256(values: pa.Array) -> pa.Array:
    return pa.array(
        [
            hashlib.sha256(value).hexdigest()
            for value in values.cast(pa.large_binary()).to_pylist()
        ]
    )


def _byte_alphabet() -> list[str]:
    """Return the byte-to-Unicode table: visible bytes map to themselves, the rest to code points from U+0100 up."""
    substitutes = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 32 else next(substitutes)
        for byte in range(256)
    ]
