"""Preprocess a text corpus: filter toxic documents, remove exact and near duplicates, decontaminate, and tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``, ``labels``
and ``benchmark`` tables. Filter stages preserve the input schema and do not modify the rows they return.
Null text is treated as empty, rows are not dropped for having a null ID, and empty input produces empty output.

Run it with ``spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER``.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakemart.llm.bpe import tokenize_documents
from lakemart.llm.content_sort import drop_exact_duplicates
from lakemart.llm.corpus import read_corpus_table
from lakemart.llm.decontamination import drop_contaminated
from lakemart.llm.jaccard_join import drop_near_duplicates
from lakemart.llm.jobs import fit_toxicity_model
from lakemart.session import build_session, apply_default_settings
from lakemart.storage.scratch import materialize_with_cleanup


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labels table and drop documents scoring at or above their language's threshold."""
    return fit_toxicity_model(spark, sf_dir).drop_rejected(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that match apart from whitespace, keeping the longest and breaking ties by smallest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID per connected component of near duplicates (Jaccard threshold 0.8, 5-word shingles)."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words are covered by 13-grams from the benchmark."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token IDs, with a digest of the decoded text to verify a lossless round trip."""
    return tokenize_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    apply_default_settings(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder that holds the input tables")
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
