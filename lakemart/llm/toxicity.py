"""Toxicity filtering with a text-only CNN classifier and per-language thresholds."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm.batches import (
    limit_arrow_batch_size,
    broadcast_factory,
    iter_text_batches,
)
from lakemart.llm.corpus import text_or_empty
from lakemart.llm.model_files import load_model, pack_arrays, save_model, unpack_arrays
from lakemart.llm.sieve import bloom_prefilter
from lakemart.llm.text_cnn import CnnSettings, TextCnn
from lakemart.llm.word_hashes import HashedWords
from lakemart.storage.scratch import materialize

DEFAULT_THRESHOLD = 0.5

_THRESHOLD_STEPS = 50
_MAX_LANGUAGES = 2000
_SHINGLE_WORDS = 5


@dataclass(frozen=True)
class SampleLimits:
    """Per-label limits on text count and total bytes, since training runs on full texts in a single task."""

    texts: int = 10_000
    bytes: int = 24 * 2**20


@dataclass(frozen=True)
class ToxicityModel:
    """Serialized CNN ``weights`` and a rejection threshold for each labelled language."""

    settings: CnnSettings
    weights: bytes
    thresholds: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: CnnSettings = CnnSettings(),
        limits: SampleLimits = SampleLimits(),
    ) -> ToxicityModel:
        """Train the CNN on a bounded random sample, then calibrate the thresholds on all labelled documents.

        ``docs`` has ``doc_id``, ``text`` and ``lang``; ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null labels
        and ids are ignored, and conflicting labels resolve to toxic. With no labels, the model rejects nothing.
        """
        spark = docs.sparkSession
        doc_labels = labels.select(
            "doc_id", (F.col("toxic") > 0).cast("int").alias("toxic")
        ).dropna()
        doc_labels = materialize(
            doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        )
        candidate_docs = bloom_prefilter(
            docs.select("doc_id", "text", "lang"), doc_labels, "doc_id"
        )

        weights = _fit_weights(
            select_training_sample(candidate_docs, doc_labels, limits), settings
        )
        scored = candidate_docs.select(
            "doc_id",
            "lang",
            cls(settings, weights, {}).score(spark, "text").alias("score"),
        )
        return cls(
            settings, weights, calibrate_thresholds(scored.join(doc_labels, "doc_id"))
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ToxicityModel:
        metadata, weights = load_model(spark, folder)
        return cls(CnnSettings(**metadata["settings"]), weights, metadata["thresholds"])

    def save(self, spark: SparkSession, folder: str) -> None:
        metadata = {
            "settings": asdict(self.settings),
            "thresholds": dict(self.thresholds),
        }
        save_model(spark, folder, metadata, self.weights)

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null is treated as empty. Requires no shuffle."""
        limit_arrow_batch_size(spark)
        get_model = broadcast_factory(
            spark, partial(_deserialize_model, self.settings, self.weights)
        )
        settings = self.settings

        @F.arrow_udf("double")
        def toxicity_score(texts: pa.Array) -> pa.Array:
            scores = [
                get_model().probabilities(*settings.table_rows(batch))
                for batch in iter_text_batches(texts)
            ]
            return pa.array(np.concatenate(scores))

        return toxicity_score(text)

    def threshold(self, language: Column | str) -> Column:
        """Look up the language's threshold, defaulting to 0.5 for a null or unknown language."""
        threshold_map = F.create_map(
            *(F.lit(item) for entry in self.thresholds.items() for item in entry)
        )
        return F.coalesce(
            F.try_element_at(threshold_map.cast("map<string, double>"), language),
            F.lit(DEFAULT_THRESHOLD),
        )

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score``, the language ``threshold`` and ``rejected`` per row, including duplicates."""
        score = self.score(docs.sparkSession, "text")
        scored = docs.select(
            "doc_id", score.alias("score"), self.threshold("lang").alias("threshold")
        )
        return scored.withColumn("rejected", F.col("score") >= F.col("threshold"))

    def drop_rejected(self, docs: DataFrame) -> DataFrame:
        """Filter out the rows that :meth:`judge` rejects, preserving all input columns."""
        return docs.filter(
            self.score(docs.sparkSession, "text") < self.threshold("lang")
        )


def calibrate_thresholds(scored: DataFrame) -> dict[str, float]:
    """Use a ``score`` histogram to find the threshold per ``lang`` that minimises errors on the ``toxic`` labels.

    A penalty of one error per unit of absolute log odds keeps the threshold near 0.5 for languages with few labels.
    """
    score_bin = F.floor(F.col("score") * _THRESHOLD_STEPS).alias("step")
    histogram = (
        scored.filter(F.isnotnull("lang")).groupBy("lang", "toxic", score_bin).count()
    )
    candidates = histogram.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
    )
    is_misclassified = (F.col("step") >= F.col("cut")) != (F.col("toxic") == 1)
    errors = candidates.groupBy("lang", "cut").agg(
        F.sum(F.col("count") * is_misclassified.cast("int")).alias("errors")
    )
    threshold = F.col("cut") / _THRESHOLD_STEPS
    cost = F.col("errors") + F.abs(F.log(threshold / (1 - threshold)))
    best_thresholds = (
        errors.groupBy("lang")
        .agg(F.min_by(threshold, F.struct(cost, "cut")))
        .limit(_MAX_LANGUAGES + 1)
        .collect()
    )
    if len(best_thresholds) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} values")
    return dict(best_thresholds)


def select_training_sample(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Sample distinct texts per label using only hashes and sizes, so that only the selected texts are shuffled."""
    hashed_docs = docs.select(
        "doc_id",
        F.xxhash64(text_or_empty()).alias("draw"),
        text_or_empty().alias("text"),
    )
    doc_sizes = hashed_docs.select(
        "doc_id", "draw", F.octet_length("text").alias("bytes")
    ).join(labels, "doc_id")
    eligible = doc_sizes.filter(F.col("bytes") <= limits.bytes)
    deduplicated = materialize(
        eligible.groupBy("toxic", "draw", "bytes").agg(F.min("doc_id").alias("doc_id"))
    )
    class_samples = [
        deduplicated.filter(F.col("toxic") == label)
        .orderBy("draw")
        .limit(limits.texts)
        .toArrow()
        for label in (0, 1)
    ]
    selected = pa.concat_tables(
        table.filter(table["bytes"].to_numpy().cumsum() <= limits.bytes)
        for table in class_samples
    )
    texts = hashed_docs.join(
        F.broadcast(docs.sparkSession.createDataFrame(selected)), ["doc_id", "draw"]
    )
    return texts.select("draw", "toxic", "text").distinct()


def _deserialize_model(settings: CnnSettings, weights: bytes) -> TextCnn:
    return TextCnn(settings, **unpack_arrays(weights))


def _fit_weights(sample: DataFrame, settings: CnnSettings) -> bytes:
    """Train in one task without collecting the texts to the driver. Sorting makes task retries deterministic."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, labels = _deduplicate_examples(batches)
        pa.default_memory_pool().release_unused()
        model = TextCnn.blank(settings).fit(texts, labels)
        yield pa.record_batch({"arrays": [pack_arrays(model.parameters())]})

    sorted_sample = sample.repartition(1).sortWithinPartitions("draw", "toxic")
    weight_rows = sorted_sample.mapInArrow(fit, "arrays binary").collect()
    return (
        weight_rows[0].arrays
        if weight_rows
        else pack_arrays(TextCnn.blank(settings).parameters())
    )


def _deduplicate_examples(
    batches: Iterator[pa.RecordBatch],
) -> tuple[pa.Array, np.ndarray]:
    """Return texts and labels with near-duplicates removed within each label.

    Otherwise, the model would learn every word of a heavily duplicated toxic text as toxic.
    """
    texts = [pa.array([], pa.large_string())]
    labels_by_key = {}
    for batch in batches:
        word_batches = map(HashedWords.of, iter_text_batches(batch["text"]))
        shingle_sets = (
            hashes
            for words in word_batches
            for hashes in words.shingle_sets(_SHINGLE_WORDS)
        )
        unique_indices = []
        for index, (hashes, label) in enumerate(
            zip(shingle_sets, batch["toxic"].to_pylist(), strict=True)
        ):
            if (dedup_key := (hashes[:1].tobytes(), label)) not in labels_by_key:
                labels_by_key[dedup_key] = label
                unique_indices.append(index)
        texts.append(
            batch["text"]
            .take(np.array(unique_indices, np.int64))
            .cast(pa.large_string())
        )
    return pa.concat_arrays(texts), np.array(list(labels_by_key.values()), np.int64)
