"""Tests for BPE against the reference tokenizers library, and round-trip tests for bit-plane token files."""

from __future__ import annotations

import json
import random
import string
from hashlib import sha256
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from zstandard import ZstdError

from lakemart.llm.batches import flat_bytes
from lakemart.llm.bit_planes import PlaneReader, PlaneWriter
from lakemart.llm.bpe import BytePairCodec, Vocabulary, tokenize_documents
from lakemart.llm.corpus import read_corpus_table
from lakemart.llm.merge_rounds import MergeTable
from lakemart.llm.segments import SegmentEncoder, read_tokenizer
from lakemart.llm.token_files import read_token_files, write_token_files
from lakemart.session import create_local_dataframe
from tests import compare
from tests.compare import to_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

FRAGMENTS = [
    *" \n\t\r.,'sa1é\u00a0\u2003\u3000\x85\x1c東",
    "  ",
    "×",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|",
    "🙂",
]
FRAGMENTS += map(chr, (0xA0, 0x1680, 0x2003, 0x2028, 0x2029, 0x202F, 0x205F, 0xFEFF))
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=25).map(
    "".join
)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary(read_tokenizer())


@pytest.fixture(scope="module")
def rows(spark, sample_dir) -> list[tuple]:
    sample_rows = to_sorted_rows(
        read_corpus_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    duplicate_id_rows = [(2**40, text) for text in ("again", "again", "long " * 10**6)]
    return [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS, start=-50),
        *sample_rows,
        *duplicate_id_rows,
    ]


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_to_lists(vocabulary: Vocabulary, texts: list[str]) -> list[list[int]]:
    ids, offsets = vocabulary.encoder.encode(pa.array(texts))
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_arbitrary_text_encoding_matches_reference(library, vocabulary, texts):
    assert encode_to_lists(vocabulary, texts) == [
        reference_token_ids(library, text) for text in texts
    ]


@pytest.mark.parametrize(
    "letters", [string.ascii_lowercase, "ab", "a" * 50 + "b", "-=" + "*" * 200, "01"]
)
def test_long_word_encoding_matches_reference(library, vocabulary, letters):
    word = "".join(random.Random(9).choices(letters, k=50_000))
    assert encode_to_lists(vocabulary, [word]) == [reference_token_ids(library, word)]


def test_segment_encoder_handles_cache_evictions_and_collisions():
    encoder = SegmentEncoder(flat_bytes, remembered=40)
    rng = random.Random(15)
    for num_words in [*range(60), 5000, *range(60)]:
        text = generate_text(rng, num_words)
        assert bytes(encoder.encode(pa.array([text]))[0].tolist()) == text.encode()


def test_column_encoding_and_decoding_match_reference(spark, library, rows):
    codec = BytePairCodec(spark)
    encoded_df = documents(spark, rows).select(
        "text", codec.encode("text").alias("ids")
    )
    for text, ids, decoded in to_sorted_rows(
        encoded_df.withColumn("decoded", codec.decode("ids"))
    ):
        assert (ids, decoded) == (reference_token_ids(library, text), text or "")


def test_token_id_and_decoded_text_checksums_match_reference(spark, library, rows):
    def summarize_tokens(ids: list[int]) -> tuple:
        packed = np.array(ids, "<u4").tobytes()
        text = library.decode(ids, skip_special_tokens=False)
        return (
            len(ids),
            sha256(packed).hexdigest(),
            sha256(text.encode()).hexdigest(),
            ids,
        )

    expected = [
        (doc_id, *summarize_tokens(reference_token_ids(library, text)))
        for doc_id, text in rows
    ]
    assert to_sorted_rows(tokenize_documents(documents(spark, rows))) == expected


def test_decoding_unknown_ids_and_invalid_utf8_matches_reference(spark, library):
    rng = random.Random(10)
    id_lists = [
        [],
        [50256, 60000, 0],
        *(rng.choices(range(300), k=8) for _ in range(300)),
    ]
    df = create_local_dataframe(
        spark, [(ids,) for ids in (None, *id_lists)], "ids array<int>"
    )
    for ids, text in to_sorted_rows(
        df.withColumn("text", BytePairCodec(spark).decode("ids"))
    ):
        assert text == library.decode(ids or [], skip_special_tokens=False)


def test_rejects_unsupported_tokenizers(tmp_path):
    path = tmp_path / "lower.json"
    path.write_text(
        json.dumps(json.loads(read_tokenizer()) | {"normalizer": {"type": "Lowercase"}})
    )
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(str(path))
    path.write_text(read_tokenizer().replace("<|endoftext|>", "a b"), encoding="utf-8")
    with pytest.raises(ValueError, match="added token"):
        read_tokenizer(str(path))
    with pytest.raises(ValueError, match="later merge"):
        MergeTable.of(np.array([(3, 2, 4), (0, 1, 3)]), 3)


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_token_files_match_reference_in_doc_id_order(
    spark, library, rows, tmp_path, plane_bits
):
    with compare.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        manifest = write_token_files(
            documents(spark, rows), str(tmp_path), chunk_ids=5001, plane_bits=plane_bits
        )
    ids = [[*reference_token_ids(library, text), 0] for _, text in rows]
    expected = list(
        zip(
            (doc_id for doc_id, _ in rows),
            accumulate(map(len, ids), initial=0),
            ids,
            strict=False,
        )
    )
    assert to_sorted_rows(read_token_files(spark, str(tmp_path))) == expected
    packed_rows = to_sorted_rows(read_token_files(spark, str(tmp_path), packed=True))
    assert [np.frombuffer(data, "<u4").tolist() for *_, data in packed_rows] == ids
    assert manifest.count() == 3 and manifest.groupBy().sum("bytes").first()[
        0
    ] < 2 * sum(map(len, ids))


def serialize_token_ids(ids: np.ndarray, chunk_ids: int, plane_bits: int) -> bytes:
    stream = pa.BufferOutputStream()
    writer = PlaneWriter(stream, chunk_ids, plane_bits)
    writer.append(pa.array([1]), ids, np.array([0, len(ids)]))
    writer.finish()
    return stream.getvalue().to_pybytes()


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2**32 - 1), max_size=60),
    st.integers(1, 20),
    st.sampled_from([1, 8]),
    st.data(),
)
def test_range_reads_return_written_ids(ids, chunk_ids, plane_bits, data):
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    reader = PlaneReader(
        pa.BufferReader(
            serialize_token_ids(np.array(ids, np.uint32), chunk_ids, plane_bits)
        )
    )
    assert reader.read(start, stop).tolist() == ids[start:stop]


def test_corruption_is_detected_and_isolated_to_its_chunk():
    # Deliberately corrupt the file by flipping one bit.
    file_bytes = bytearray(serialize_token_ids(np.arange(1000), 100, 8))
    file_bytes[20] ^= 1
    reader = PlaneReader(pa.BufferReader(file_bytes))
    assert reader.read(100, 103).tolist() == [100, 101, 102]
    with pytest.raises(ZstdError):
        reader.read(0, 1)
    with pytest.raises(ValueError, match="not a complete file"):
        PlaneReader(pa.BufferReader(file_bytes[:-1]))
