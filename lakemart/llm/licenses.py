"""Licence detection with ordered signature rules, using only built-in DataFrame functions.

A rule's regex runs only on texts that contain its keyword, so most texts skip regex matching entirely. Texts are
scanned once and never shuffled; only the detections are shuffled, by document.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.llm.corpus import text_or_empty, words
from lakemart.llm.license_rules import CONFIDENCE, RULES, Priority, Rule

# Patterns run on text like ":apache 7:license 8", where each word is followed by its index, so a match includes its
# own position.
_NUMBER_PATTERN = r" \d+"
_DOCUMENT_KEY = ["doc_id", "version"]


def find_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the unsuppressed detections: ``doc_id``, ``label``, ``first_word``, ``last_word`` and ``confidence``.

    Word positions are zero-based. A detection is suppressed by an overlapping one of higher priority, or by one of the
    same priority that contains it; for identical spans, the earlier rule wins. Null and empty texts have no detections.
    """
    unsuppressed = _find_detections(docs, rules).filter("stands")
    return unsuppressed.select(
        "doc_id", "label", "first_word", "last_word", "confidence"
    )


def summarize_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_words`` and a summary of its detections.

    ``n_base`` counts all base rule matches, suppressed or not; ``first_word`` and ``last_word`` are the start positions
    of the first and last of them, or null. ``base_labels`` holds their labels, and ``labels`` adds those of the
    unsuppressed detections; both are sorted arrays. ``score`` is the highest unsuppressed confidence, or 0. A null text
    has no words, a null id is treated like any other id, and duplicate input rows each get an identical output row.
    """

    def collect_labels(condition: Column) -> Column:
        return F.array_sort(F.collect_set(F.when(condition, F.col("label"))))

    base_start = F.when(F.col("is_base"), F.col("first_word"))
    summaries = (
        _find_detections(docs, rules)
        .groupBy(_DOCUMENT_KEY)
        .agg(
            F.count("n_words").alias("repeats"),
            F.max("n_words").cast("bigint").alias("n_words"),
            (F.count(base_start) / F.count("n_words")).cast("bigint").alias("n_base"),
            F.min(base_start).alias("first_word"),
            F.max(base_start).alias("last_word"),
            collect_labels(F.col("is_base")).alias("base_labels"),
            collect_labels(F.col("is_base") | F.col("stands")).alias("labels"),
            F.zeroifnull(F.max(F.when(F.col("stands"), F.col("confidence")))).alias(
                "score"
            ),
        )
    )
    with_duplicates = summaries.withColumn(
        "repeats", F.explode(F.sequence(F.lit(1), "repeats"))
    )
    return with_duplicates.drop("version", "repeats")


def _find_detections(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return all rule matches, with ``stands`` true if unsuppressed, plus one ``n_words``-only row per input row."""
    rules_by_keyword: dict[str, list[dict]] = {}
    for order, rule in enumerate(rules):
        pattern = f":(?:{rule.pattern.replace(' ', f'(?:{_NUMBER_PATTERN}:)')}){_NUMBER_PATTERN}"
        rule_spec = rule._asdict() | {
            "order": order,
            "pattern": pattern,
            "confidence": CONFIDENCE[rule.priority],
        }
        rules_by_keyword.setdefault(rule.keyword, []).append(rule_spec)
    rule_schema = "order int, label string, priority int, confidence double, is_base boolean, pattern string"
    rule_map = F.from_json(
        F.lit(json.dumps(rules_by_keyword)),
        f"map<string, array<struct<{rule_schema}>>>",
    )

    tokenized = docs.select(
        "doc_id",
        F.xxhash64("text").alias("version"),
        words(text_or_empty()).alias("words"),
    )
    keywords = F.array_intersect("words", F.map_keys(rule_map))
    with_rules = tokenized.withColumn(
        "rules", F.flatten(F.transform(keywords, lambda keyword: rule_map[keyword]))
    )
    indexed_words = F.transform(
        "words",
        lambda word, pos: F.concat(F.lit(":"), word, F.lit(" "), pos.cast("string")),
    )
    indexed_text = F.when(F.size("rules") > 0, F.array_join(indexed_words, ""))
    # The outer transform binds the indexed text to a lambda variable, so it is built once rather than once per rule.
    by_rule = F.transform(
        F.array(indexed_text),
        lambda text: F.transform("rules", lambda r: _extract_matches(text, r)),
    )
    hits = F.flatten(by_rule[0])

    df = with_rules.select(
        *_DOCUMENT_KEY,
        F.size("words").alias("n_words"),
        F.array_prepend(hits, None).alias("found"),
    )
    exploded = df.withColumn("found", F.explode_outer("found"))
    word_count = F.when(F.isnull("found"), F.col("n_words")).alias("n_words")
    return _with_suppression_status(
        exploded.select(*_DOCUMENT_KEY, word_count, "found.*")
    )


def _extract_matches(indexed_text: Column, rule: Column) -> Column:
    def to_detection(match: Column) -> Column:
        return F.struct(
            *(
                rule[name].alias(name)
                for name in ("order", "label", "priority", "confidence", "is_base")
            ),
            F.regexp_extract(match, r" (\d+)", 1).cast("bigint").alias("first_word"),
            F.substring_index(match, " ", -1).cast("bigint").alias("last_word"),
        )

    return F.transform(
        F.regexp_extract_all(indexed_text, rule["pattern"], 0), to_detection
    )


def _with_suppression_status(detections: DataFrame) -> DataFrame:
    """Add the ``stands`` flag. Two window passes per document track span bounds by priority, avoiding a self-join."""
    first = F.col("first_word")
    last = F.col("last_word")
    priority = F.col("priority")
    preceding_rows = Window.partitionBy(_DOCUMENT_KEY).rowsBetween(
        Window.unboundedPreceding, -1
    )
    forward = preceding_rows.orderBy(first, last.desc(), F.col("order"))
    backward = preceding_rows.orderBy(first.desc(), last, F.desc("order"))

    def select_by_priority(running_agg) -> Column:
        return F.array(*(running_agg(int(level)) for level in Priority))[priority]

    is_contained = (
        select_by_priority(
            lambda level: F.max(F.when(priority == level, last)).over(forward)
        )
        >= last
    )
    outranked_left = (
        select_by_priority(
            lambda level: F.max(F.when(priority > level, last)).over(forward)
        )
        >= first
    )
    outranked_right = (
        select_by_priority(
            lambda level: F.min(F.when(priority > level, first)).over(backward)
        )
        <= last
    )
    is_suppressed = F.coalesce(
        is_contained | outranked_left | outranked_right, F.lit(False)
    )
    return detections.withColumn(
        "stands", ~is_suppressed & (priority < int(Priority.DENIAL))
    )
