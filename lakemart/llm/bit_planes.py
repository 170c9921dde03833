"""A random-access file format for token ids that compresses each bit plane or byte plane separately.

File layout (all numbers are little-endian)::

    chunks          a fixed number of token ids each (the last may have fewer), one zstandard frame per plane
    chunk index     per chunk: byte offset, token count, and the size of each plane's frame
    document index  per document: document id, validity flag, and token count
    trailer         entry counts of both indexes, token ids per chunk, bits per plane, and magic bytes

Plane ``p`` stores ``plane_bits`` bits of every id in its chunk, starting at bit ``p * plane_bits``. All-zero planes
are omitted, so the unused high planes of a small vocabulary's 32-bit ids take no space.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import zstandard

from lakemart.llm.batches import sizes_to_offsets

MAGIC = b"IDPLANE1"
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("ids", "<i8")])

_CHUNK_DTYPE = np.dtype([("offset", "<i8"), ("ids", "<i4"), ("frames", "<i4", 32)])
_TRAILER_FORMAT = "<qqii8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)


class PlaneWriter:
    """Writes tokenized documents to a stream, buffering less than one chunk of token ids between appends."""

    def __init__(
        self, stream: pa.NativeFile, chunk_ids: int, plane_bits: int, level: int = 3
    ):
        self._stream = stream
        self._chunk_ids = chunk_ids
        self._plane_bits = plane_bits
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._pending = np.empty(0, "<u4")
        self._chunks: list[tuple] = []
        self._documents = [np.empty(0, DOCUMENT_DTYPE)]
        self.documents = self.ids = self.bytes = 0

    def append(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        columns = (
            doc_ids.fill_null(0),
            doc_ids.is_valid().to_numpy(zero_copy_only=False),
            np.diff(offsets),
        )
        self._documents.append(np.rec.fromarrays(columns, dtype=DOCUMENT_DTYPE))
        self.documents += len(doc_ids)
        self.ids += len(ids)
        self._pending = np.concatenate([self._pending, ids.astype("<u4")])
        while len(self._pending) >= self._chunk_ids:
            self._write_chunk()

    def finish(self) -> None:
        if len(self._pending):
            self._write_chunk()
        trailer = struct.pack(
            _TRAILER_FORMAT,
            len(self._chunks),
            self.documents,
            self._chunk_ids,
            self._plane_bits,
            MAGIC,
        )
        indexes = np.array(self._chunks, _CHUNK_DTYPE), *self._documents
        self.bytes += self._stream.write(
            b"".join(index.tobytes() for index in indexes) + trailer
        )

    def _write_chunk(self) -> None:
        ids, self._pending = (
            self._pending[: self._chunk_ids],
            self._pending[self._chunk_ids :],
        )
        planes = _to_planes(ids, self._plane_bits)
        frames = [
            self._compressor.compress(plane.tobytes()) if plane.any() else b""
            for plane in planes
        ]
        self._chunks.append(
            (
                self.bytes,
                len(ids),
                [len(frame) for frame in frames] + [0] * (32 - len(frames)),
            )
        )
        self.bytes += self._stream.write(b"".join(frames))


class PlaneReader:
    """Reads any range of token ids from a file, fetching and decompressing only the chunks that overlap it."""

    def __init__(self, file: pa.NativeFile):
        trailer_offset = file.size() - _TRAILER_BYTES
        if trailer_offset < 0 or not (
            trailer := file.read_at(_TRAILER_BYTES, trailer_offset)
        ).endswith(MAGIC):
            raise ValueError("not a complete file of id planes")
        num_chunks, num_docs, self._chunk_ids, self._plane_bits, _ = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        index_bytes = (
            num_chunks * _CHUNK_DTYPE.itemsize + num_docs * DOCUMENT_DTYPE.itemsize
        )
        indexes = file.read_at(index_bytes, trailer_offset - index_bytes)
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        self._chunks = np.frombuffer(indexes, _CHUNK_DTYPE, num_chunks)
        self.documents = np.frombuffer(
            indexes, DOCUMENT_DTYPE, num_docs, num_chunks * _CHUNK_DTYPE.itemsize
        )
        self.offsets = sizes_to_offsets(self.documents["ids"])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, with positions counted across all documents in the file."""
        first_chunk, offset = divmod(start, self._chunk_ids)
        chunks = [
            self._read_chunk(chunk)
            for chunk in self._chunks[first_chunk : -(-stop // self._chunk_ids)]
        ]
        return np.concatenate([np.empty(0, "<u4"), *chunks])[
            offset : offset + stop - start
        ]

    def _read_chunk(self, chunk: np.void) -> np.ndarray:
        count = int(chunk["ids"])
        frame_offsets = sizes_to_offsets(chunk["frames"])
        frames = self._file.read_at(frame_offsets[-1], chunk["offset"])
        planes = np.zeros(
            (32 // self._plane_bits, -(-count * self._plane_bits // 8)), np.uint8
        )
        for plane_index in np.flatnonzero(chunk["frames"]):
            plane = self._decompressor.decompress(
                frames[frame_offsets[plane_index] : frame_offsets[plane_index + 1]]
            )
            planes[plane_index] = np.frombuffer(plane, np.uint8)
        return _from_planes(planes, count)


def _to_planes(ids: np.ndarray, plane_bits: int) -> np.ndarray:
    planes = ids.view(np.uint8).reshape(-1, 4).T.copy()
    return (
        planes
        if plane_bits == 8
        else np.packbits(np.unpackbits(planes, axis=0, bitorder="little"), axis=1)
    )


def _from_planes(planes: np.ndarray, count: int) -> np.ndarray:
    if len(planes) == 32:
        planes = np.packbits(
            np.unpackbits(planes, axis=1, count=count), axis=0, bitorder="little"
        )
    return np.stack(planes, axis=1).view("<u4").ravel()
