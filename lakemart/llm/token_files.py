"""Parallel reads and writes of a tokenized corpus, stored in bit-plane files as one token stream in ``doc_id`` order."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakemart.llm.batches import (
    SLICE_BYTES,
    unflatten_bytes,
    unflatten_lists,
    flat_bytes,
    limit_arrow_batch_size,
    sizes_to_offsets,
    broadcast_factory,
    batch_slices,
)
from lakemart.llm.bit_planes import PlaneReader, PlaneWriter
from lakemart.llm.segments import SegmentEncoder, segments_to_strings, read_tokenizer
from lakemart.llm.task_files import (
    create_file,
    open_file,
    read_manifest,
    require_empty_folder,
    write_manifest,
)
from lakemart.operators.partitioning import repartition_for_fan_out
from lakemart.operators.running import sum_before, with_running_aggregates
from lakemart.storage.files import Folder
from lakemart.storage.scratch import materialize

_SEGMENTS_PER_CALL = 16


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    *,
    end_id: int = 0,
    chunk_ids: int = 2**16,
    plane_bits: int = 8,
) -> DataFrame:
    """Tokenize each text with the ``tokenizers`` library, append ``end_id``, and write the token ids.

    Documents are range-partitioned by ``doc_id``. Each task writes one file, in chunks of ``chunk_ids`` tokens
    transposed into planes of ``plane_bits`` bits (1 or 8). A null or empty text produces only ``end_id``. Null
    ``doc_id`` values sort first, and ties are ordered by text.

    Returns the manifest: one row per ``file`` with its ``documents``, ``ids`` and ``bytes`` counts and its ``start``
    offset in the global token stream. Empty input produces no token files.
    """
    if plane_bits not in (1, 8) or chunk_ids < 1:
        raise ValueError(
            "planes are 1 or 8 bits wide, and a chunk holds at least one id"
        )
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    write_partition = partial(
        _write_file,
        folder=require_empty_folder(spark, folder),
        encoder=broadcast_factory(
            spark, partial(_build_segment_encoder, read_tokenizer(tokenizer_path))
        ),
        new_writer=partial(PlaneWriter, chunk_ids=chunk_ids, plane_bits=plane_bits),
        end_id=end_id,
    )
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    file_stats = materialize(
        sorted_texts.mapInArrow(
            write_partition, "file string, documents bigint, ids bigint, bytes bigint"
        )
    )
    return write_manifest(
        with_running_aggregates(file_stats, ["file"], start=sum_before(F.col("ids"))),
        folder,
    )


def read_token_files(
    spark: SparkSession, folder: str, *, packed: bool = False
) -> DataFrame:
    """Return one row per document with its ``doc_id``, global token offset (``start``) and token ``ids``.

    ``ids`` is an integer array, or a binary value of little-endian uint32s if ``packed`` is true.
    """
    read_partition = partial(
        _read_files, folder=Folder(spark, folder).full_path(), packed=packed
    )
    files = repartition_for_fan_out(
        read_manifest(spark, folder).select("file", "start")
    )
    return files.mapInArrow(
        read_partition,
        f"doc_id bigint, start bigint, ids {'binary' if packed else 'array<int>'}",
    )


def _build_segment_encoder(definition: str) -> SegmentEncoder:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Byte-level tokens have one character per byte. Added tokens are literal text, so use their UTF-8 length.
    size_by_id = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    size_by_id |= {
        token_id: len(str(token).encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    token_sizes = np.array(
        [size_by_id.get(token_id, 0) for token_id in range(max(size_by_id) + 1)]
    )

    def encode_segments(segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode several segments per tokenizer call, then recover segment offsets from token byte lengths."""
        encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
        encoded = (
            encode([text])[0].ids
            for text in segments_to_strings(segments, _SEGMENTS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        return ids, np.searchsorted(
            sizes_to_offsets(token_sizes[ids]), flat_bytes(segments)[1]
        )

    return SegmentEncoder(encode_segments)


def _write_file(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    encoder: Callable[[], SegmentEncoder],
    new_writer: Callable[[pa.NativeFile], PlaneWriter],
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    file_name = f"part-{TaskContext.get().partitionId():08}.planes"
    with create_file(f"{folder}/{file_name}") as stream:
        writer = new_writer(stream)
        for batch in chain([first_batch], batches):
            texts = batch["text"].fill_null("")
            for row_slice in batch_slices(
                pc.binary_length(texts).to_numpy(), SLICE_BYTES
            ):
                ids, offsets = encoder().encode(texts[row_slice])
                ids_with_eos = np.insert(ids, offsets[1:], end_id)
                writer.append(
                    batch["doc_id"][row_slice],
                    ids_with_eos,
                    offsets + np.arange(len(offsets)),
                )
        writer.finish()
    manifest_entry = {
        "file": file_name,
        "documents": writer.documents,
        "ids": writer.ids,
        "bytes": writer.bytes,
    }
    yield pa.RecordBatch.from_pylist([manifest_entry])


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str, packed: bool
) -> Iterator[pa.RecordBatch]:
    for manifest_entry in (row for batch in batches for row in batch.to_pylist()):
        with open_file(f"{folder}/{manifest_entry['file']}") as file:
            reader = PlaneReader(file)
            for row_slice in batch_slices(reader.documents["ids"], SLICE_BYTES // 4):
                documents, offsets = (
                    reader.documents[row_slice],
                    reader.offsets[row_slice.start : row_slice.stop + 1],
                )
                ids, local_offsets = (
                    reader.read(offsets[0], offsets[-1]),
                    offsets - offsets[0],
                )
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            documents["doc_id"].copy(), mask=~documents["has_id"]
                        ),
                        "start": manifest_entry["start"] + offsets[:-1],
                        "ids": (
                            unflatten_bytes(ids, 4 * local_offsets)
                            if packed
                            else unflatten_lists(ids.view(np.int32), local_offsets)
                        ),
                    }
                )
