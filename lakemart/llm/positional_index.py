"""A positional inverted index with exact phrase and proximity search, using only built-in DataFrame functions.

The index is partitioned by document: each task sorts its documents' postings by term and writes them as one segment.
Building it needs no shuffle, and the posting list of a very common term is distributed as evenly as the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.llm.corpus import doc_key, text_or_empty, words
from lakemart.llm.sieve import bloom_prefilter
from lakemart.operators.groups import per_key
from lakemart.storage.scratch import materialize

# Number of a phrase's rarest terms whose posting lists are read in full. The rest are read only where these intersect.
_NUM_LEADING_POSTING_LISTS = 2
_MATCH_KEYS = ["phrase_id", "doc_id", "start"]


@dataclass(frozen=True)
class PositionalIndex:
    """An index whose ``postings`` hold a ``term``, ``doc_id`` and zero-based ``position`` for every word occurrence."""

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, folder: str) -> PositionalIndex:
        """Index full texts into a new folder. A null text has no words, and a null id gets a surrogate key."""
        postings = docs.select(
            doc_key().alias("doc_id"),
            F.posexplode(words(text_or_empty())).alias("position", "term"),
        )
        # Sorting by a single numeric key uses a stable radix sort, which keeps each posting list in document order.
        postings.sortWithinPartitions(F.hash("term")).write.option(
            "compression", "zstd"
        ).parquet(folder)
        return cls.open(docs.sparkSession, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> PositionalIndex:
        return cls(
            spark.read.schema("doc_id bigint, position int, term string").parquet(
                folder
            )
        )

    def lengths(self) -> DataFrame:
        """Return ``doc_id`` and ``n_words`` for each document with at least one word."""
        return self.postings.groupBy("doc_id").agg(
            (F.max("position") + 1).cast("bigint").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of any number of phrases at once.

        ``phrases`` has a unique ``phrase_id`` and an array of ``terms``; a phrase without terms never matches. Terms
        must appear in order, with at most ``slop`` other words between them in total. Returns ``phrase_id``,
        ``doc_id``, ``start`` (the first term's position) and ``end`` (the last term's earliest possible position).

        Subtracting a term's offset in the phrase from its positions gives candidate start positions, and a match is a
        start shared by all posting lists. The rarest terms are intersected first, so postings of frequent terms are
        shuffled only for the few remaining documents.
        """
        terms = self._ranked_terms(phrases)
        rarest = terms.filter(F.col("rarity") <= _NUM_LEADING_POSTING_LISTS)
        starts = _with_start_positions(
            bloom_prefilter(self.postings, rarest, "term").join(rarest, "term"), slop
        )
        counts = starts.groupBy(*_MATCH_KEYS, "length").agg(
            F.bit_count(F.bit_or(_bit_mask("rarity"))).alias("lists")
        )
        in_all_lists = F.col("lists") == F.least(
            "length", F.lit(_NUM_LEADING_POSTING_LISTS)
        )
        candidates = materialize(counts.filter(in_all_lists).select(_MATCH_KEYS))

        probes = candidates.join(terms, "phrase_id").withColumn(
            "delay", _explode_slop_offsets(slop)
        )
        probes = probes.withColumn(
            "position", F.col("start") + F.col("offset") + F.col("delay")
        )
        candidate_postings = bloom_prefilter(
            bloom_prefilter(self.postings, candidates, "doc_id"), terms, "term"
        )
        hits = probes.join(
            candidate_postings, ["doc_id", "position", "term"], "left_semi"
        )
        steps = hits.groupBy(*_MATCH_KEYS, "length").agg(
            F.collect_list(F.struct("offset", "delay")).alias("steps")
        )
        matches = steps.withColumn("last", _last_matched_step(F.array_sort("steps")))
        end = F.col("start") + F.col("last.offset") + F.col("last.delay")
        return matches.filter(F.col("last.offset") == F.col("length") - 1).select(
            *_MATCH_KEYS, end.alias("end")
        )

    def _ranked_terms(self, phrases: DataFrame) -> DataFrame:
        """Return each phrase's terms with their ``offset``, the phrase ``length`` and a ``rarity`` rank (1 = rarest)."""
        terms = materialize(
            phrases.select(
                "phrase_id",
                F.size("terms").alias("length"),
                F.posexplode("terms").alias("offset", "term"),
            )
        )
        frequencies = per_key(
            bloom_prefilter(self.postings, terms, "term"),
            ["term"],
            F.count("*").alias("frequency"),
        )
        rarest_first = Window.partitionBy("phrase_id").orderBy(
            F.asc_nulls_first("frequency"), "offset"
        )
        with_frequency = terms.join(frequencies, "term", "left")
        return materialize(
            with_frequency.withColumn("rarity", F.row_number().over(rarest_first)).drop(
                "frequency"
            )
        )


def _explode_slop_offsets(slop: int) -> Column:
    """Generate one row per possible number of extra words before a term: 0 to ``slop``, or 0 for the first term."""
    return F.explode(
        F.sequence(F.lit(0), F.when(F.col("offset") > 0, slop).otherwise(0))
    )


def _with_start_positions(postings: DataFrame, slop: int) -> DataFrame:
    start = F.col("position") - F.col("offset") - F.col("delay")
    return (
        postings.withColumn("delay", _explode_slop_offsets(slop))
        .withColumn("start", start)
        .filter(F.col("start") >= 0)
    )


def _bit_mask(bit_col: str) -> Column:
    return F.call_function("shiftleft", F.lit(1), F.col(bit_col))


def _last_matched_step(steps: Column) -> Column:
    """Greedily match each term at its earliest position after the previous one, and return the last matched step."""

    def advance(acc: Column, step: Column) -> Column:
        is_next = (step["offset"] == acc["offset"] + 1) & (
            step["delay"] >= acc["delay"]
        )
        return F.when(is_next, step).otherwise(acc)

    return F.aggregate(
        steps, F.struct(F.lit(-1).alias("offset"), F.lit(0).alias("delay")), advance
    )
