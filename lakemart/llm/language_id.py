"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Every letter has a fixed random vector of +1 and -1. An n-gram is encoded by *binding* its letters: each vector is
rotated by its distance from the end of the n-gram, and the results are multiplied. A text is encoded by *bundling*
(summing) its n-grams, and a language prototype by bundling all texts in that language. A text is classified by the
prototype with the highest cosine similarity.
"""

from __future__ import annotations

import hashlib
import unicodedata
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm.batches import (
    limit_arrow_batch_size,
    broadcast_model,
    iter_text_batches,
)
from lakemart.llm.model_files import load_model, pack_arrays, save_model, unpack_arrays

UNDETERMINED = "und"

_BOUNDARY = ord(" ")
_POSITION_BATCH_SIZE = 2**21
_NGRAM_BATCH_SIZE = 2048
# Bundling uses a dense matrix product, which is efficient only for batches small enough to share most n-grams.
_TEXT_BATCH_SIZE = 96


@dataclass(frozen=True)
class ProfileSpace:
    """Vector dimensionality and n-gram length. Letter vectors are derived from a seeded hash."""

    dimensions: int = 2048
    gram: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.dimensions % 8 or not 1 <= self.gram <= 4:
            raise ValueError(
                "dimensions must be a multiple of 8, and an n-gram has 1 to 4 letters"
            )

    def letter_vector(self, code_point: int) -> np.ndarray:
        random_bytes = hashlib.shake_128(f"{self.seed} {code_point}".encode()).digest(
            self.dimensions // 8
        )
        return 1 - 2 * np.unpackbits(np.frombuffer(random_bytes, np.uint8)).astype(
            np.int8
        )

    def bundle(
        self, texts: pa.Array, bundle_ids: np.ndarray, num_bundles: int
    ) -> np.ndarray:
        """Sum each text's n-gram vectors into its bundle. Each distinct n-gram is bound once and weighted by count."""
        letters, text_indices, alphabet = self._letters(texts)
        vectors = np.array([self.letter_vector(code_point) for code_point in alphabet])
        # Multiplying signs is equivalent to XOR on their sign bits, which pack eight to a byte.
        rotated = [
            np.packbits(np.roll(vectors, shift, axis=1) < 0, axis=1)
            for shift in reversed(range(self.gram))
        ]
        end_text_indices = text_indices[self.gram - 1 :]
        ngram_starts = np.flatnonzero(
            text_indices[: len(end_text_indices)] == end_text_indices
        )

        profiles = np.zeros((num_bundles, self.dimensions), np.int64)
        for positions in np.array_split(
            ngram_starts, len(ngram_starts) // _POSITION_BATCH_SIZE + 1
        ):
            shape = (len(alphabet),) * self.gram
            keys = np.ravel_multi_index(
                [letters[positions + offset] for offset in range(self.gram)], shape
            )
            ngrams = pa.array(keys).dictionary_encode()
            bin_ids = (
                ngrams.indices.to_numpy().astype(np.int64) * num_bundles
                + bundle_ids[text_indices[positions]]
            )
            counts = np.bincount(
                bin_ids, minlength=len(ngrams.dictionary) * num_bundles
            ).reshape(-1, num_bundles)
            ngram_letters = np.unravel_index(ngrams.dictionary.to_numpy(), shape)
            for block_start in range(0, len(counts), _NGRAM_BATCH_SIZE):
                block = slice(block_start, block_start + _NGRAM_BATCH_SIZE)
                bound = np.bitwise_xor.reduce(
                    [
                        table[letter[block]]
                        for table, letter in zip(rotated, ngram_letters)
                    ]
                )
                # These sums stay below 2**24, so single precision is exact.
                negative_counts = counts[block].T.astype(np.float32) @ np.unpackbits(
                    bound, axis=1
                ).astype(np.float32)
                profiles += counts[block].sum(axis=0)[
                    :, None
                ] - 2 * negative_counts.astype(np.int64)
        return profiles

    def _letters(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[int]]:
        """Encode lowercased letters and marks as alphabet indices, collapsing runs of other characters to one boundary.

        Returns the encoded letters, the index of the text each came from, and the alphabet's code points.
        """
        padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<i4")
        distinct_points = np.flatnonzero(np.bincount(code_points)).tolist()
        alphabet = [
            _BOUNDARY,
            *(
                point
                for point in distinct_points
                if unicodedata.category(chr(point))[0] in "LM"
            ),
        ]
        alphabet_lookup = np.zeros(distinct_points[-1] + 1, np.int32)
        alphabet_lookup[alphabet] = np.arange(len(alphabet))
        letters = alphabet_lookup[code_points]
        text_indices = np.repeat(
            np.arange(len(padded), dtype=np.int32), list(map(len, padded))
        )
        keep_mask = np.concatenate(
            [
                [True],
                (letters[1:] > 0)
                | (letters[:-1] > 0)
                | (text_indices[1:] != text_indices[:-1]),
            ]
        )
        return letters[keep_mask], text_indices[keep_mask], alphabet


@dataclass(frozen=True)
class LanguageProfiles:
    """A language classifier with one row of ``prototypes`` per language, in alphabetical order."""

    space: ProfileSpace
    languages: tuple[str, ...]
    prototypes: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        space: ProfileSpace = ProfileSpace(),
        most_languages: int = 2000,
    ) -> LanguageProfiles:
        """Fit one prototype per language from the full ``text`` of every row with a non-null ``lang``.

        Null texts contribute nothing, and duplicate rows count each time. Each task pre-aggregates its texts and
        shuffles one vector per language, so language skew adds no cost. The sums are exact integers and do not depend
        on the partitioning. One vector per language is collected to the driver; raises ValueError if there are more
        than ``most_languages``.
        """
        limit_arrow_batch_size(docs.sparkSession)
        examples = docs.select("lang", "text").filter(F.isnotnull("lang"))
        partial_sums = examples.mapInArrow(
            partial(_bundle_languages, space=space),
            "lang string, profile array<bigint>",
        )
        dimension_sums = (
            partial_sums.select("lang", F.posexplode("profile"))
            .groupBy("lang", "pos")
            .agg(F.sum("col").alias("sum"))
        )
        profiles = dimension_sums.groupBy("lang").agg(
            F.array_sort(F.collect_list(F.struct("pos", "sum")))["sum"]
        )
        rows = profiles.orderBy("lang").limit(most_languages + 1).collect()
        if len(rows) > most_languages:
            raise ValueError(f"lang has more than {most_languages} values")
        prototypes = np.array([profile for _, profile in rows], np.int64).reshape(
            -1, space.dimensions
        )
        return cls(space, tuple(language for language, _ in rows), prototypes)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageProfiles:
        metadata, packed = load_model(spark, folder)
        return cls(
            ProfileSpace(**metadata["space"]),
            tuple(metadata["languages"]),
            **unpack_arrays(packed),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        metadata = {"space": asdict(self.space), "languages": self.languages}
        save_model(
            spark, folder, metadata, pack_arrays({"prototypes": self.prototypes})
        )

    def identify(self, spark: SparkSession, text_col: Column | str) -> Column:
        """Return a struct of the full text's nearest ``language`` and its cosine similarity ``score``, clipped at 0.

        Ties are broken alphabetically. A text that is null or has no letters gets ``und`` with a score of 0, as does
        every text if the model has no languages.
        """
        limit_arrow_batch_size(spark)
        get_model = broadcast_model(spark, self)

        @F.arrow_udf("language string, score double")
        def identify_language(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    get_model()._nearest(batch)
                    for batch in iter_text_batches(texts, 2**19, _TEXT_BATCH_SIZE)
                ]
            )

        return identify_language(text_col)

    def _nearest(self, texts: pa.Array) -> pa.Array:
        profiles = self.space.bundle(texts, np.arange(len(texts)), len(texts))
        has_letter = np.array(
            [any(map(str.isalpha, text)) for text in texts.to_pylist()]
        )
        similarities = np.where(
            has_letter[:, None],
            _l2_normalize(profiles) @ _l2_normalize(self.prototypes).T,
            -3.0,
        )
        # "und" scores below any valid cosine similarity, so it is selected only as a fallback.
        similarities = np.column_stack([similarities, np.full(len(texts), -2.0)])
        languages = pa.array([*self.languages, UNDETERMINED]).take(
            similarities.argmax(axis=1)
        )
        scores = pa.array(similarities.max(axis=1).clip(0, 1).round(12))
        return pa.StructArray.from_arrays([languages, scores], ["language", "score"])


def _bundle_languages(
    batches: Iterator[pa.RecordBatch], space: ProfileSpace
) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            for texts in iter_text_batches(
                batch["text"].filter(pc.equal(batch["lang"], language)), 2**20
            ):
                totals[language] = (
                    totals.get(language, 0)
                    + space.bundle(texts, np.zeros(len(texts), int), 1)[0]
                )
    for language, profile in totals.items():
        yield pa.record_batch({"lang": [language], "profile": [profile]})


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1.0)
