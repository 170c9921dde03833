"""Detect benchmark contamination in training documents using phrase search over a positional index."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.corpus import doc_key, text_or_empty, words
from lakemart.llm.positional_index import PositionalIndex
from lakemart.storage.scratch import materialize, new_scratch_path


@dataclass(frozen=True)
class ContaminationRule:
    """N-gram overlap criteria for flagging a document as contaminated.

    An n-gram is ``window_words`` consecutive words of a benchmark item, or the whole item if it is shorter. A document
    word is a *hit* if it falls within an n-gram match, which may include up to ``slop`` intervening words. A document
    is contaminated if it has a hit and at least ``1 / one_word_in`` of its words are hits.
    """

    window_words: int = 13
    slop: int = 0
    one_word_in: int = 20


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    index: PositionalIndex | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, the sorted matching ``item_ids`` and ``contaminated`` per document.

    ``benchmark`` has ``item_id`` and ``text``. Pass a prebuilt document ``index`` to check more benchmarks without
    rescanning the texts. Null texts have no words. Items with a null id produce hits but are omitted from ``item_ids``.
    Duplicate rows in either table do not affect the counts, and documents that share an id are scored together.
    """
    index = index or _build_scratch_index(docs)
    keys = docs.select("doc_id", doc_key().alias("key"))
    return keys.join(
        _score_documents(index, benchmark, rule).withColumnRenamed("doc_id", "key"),
        "key",
        "left",
    ).select(
        "doc_id",
        F.zeroifnull("n_words").alias("n_words"),
        F.zeroifnull("n_hit").alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("contaminated", F.lit(False)).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows that :func:`measure_contamination` flags as contaminated, preserving all columns."""
    scores = _score_documents(_build_scratch_index(docs), benchmark, rule)
    contaminated_ids = materialize(scores.filter("contaminated").select("doc_id"))
    keyed_docs = docs.select(doc_key().alias("doc_id"), F.struct("*").alias("row"))
    return keyed_docs.join(contaminated_ids, "doc_id", "left_anti").select("row.*")


def extract_benchmark_ngrams(benchmark: DataFrame, n: int) -> DataFrame:
    """Return ``item_id``, ``terms`` and ``phrase_id`` for each n-gram. Identical n-grams share a ``phrase_id``."""
    items = benchmark.select("item_id", words(text_or_empty()).alias("words")).filter(
        F.size("words") > 0
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - n + 1, F.lit(1)))
    ngrams = items.select(
        "item_id",
        F.explode(F.transform(starts, lambda start: F.slice("words", start, n))),
    )
    return ngrams.toDF("item_id", "terms").withColumn(
        "phrase_id", F.unhex(F.md5(F.array_join("terms", " ")))
    )


def _build_scratch_index(docs: DataFrame) -> PositionalIndex:
    return PositionalIndex.build(docs, new_scratch_path(docs.sparkSession, "postings"))


def _score_documents(
    index: PositionalIndex, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Score documents that contain words, leaving nulls where there are no hits. Search each distinct n-gram once."""
    ngrams = extract_benchmark_ngrams(benchmark, rule.window_words)
    matches = materialize(
        index.search(ngrams.select("phrase_id", "terms").distinct(), rule.slop)
    )

    positions = matches.select(
        "doc_id", F.explode(F.sequence("start", "end")).alias("position")
    )
    hit_counts = positions.groupBy("doc_id").agg(
        F.count_distinct("position").alias("n_hit")
    )
    item_matches = (
        matches.select("doc_id", "phrase_id")
        .distinct()
        .join(ngrams.drop("terms").distinct(), "phrase_id")
    )
    items_per_doc = item_matches.groupBy("doc_id").agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids")
    )
    scores = (
        index.lengths()
        .join(hit_counts, "doc_id", "left")
        .join(items_per_doc, "doc_id", "left")
    )
    return scores.withColumn(
        "contaminated", rule.one_word_in * F.col("n_hit") >= F.col("n_words")
    )
