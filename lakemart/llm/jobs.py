"""Jobs that run each operator on a full table from the data directory and return one row per document or page."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm import warc
from lakemart.llm.bpe import tokenize_documents
from lakemart.llm.content_sort import find_exact_duplicates
from lakemart.llm.corpus import held_out, read_corpus_table, text_or_empty
from lakemart.llm.decontamination import measure_contamination
from lakemart.llm.jaccard_join import cluster_near_duplicates
from lakemart.llm.language_id import LanguageProfiles
from lakemart.llm.licenses import summarize_licenses
from lakemart.llm.sharding import assign_shards
from lakemart.llm.token_files import read_token_files, write_token_files
from lakemart.llm.toxicity import DEFAULT_THRESHOLD, ToxicityModel
from lakemart.registry import job
from lakemart.storage.scratch import new_scratch_path

SHARDS = 16


@job
def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to deduplicated WARC archives, read them back and resolve their revisit records."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(
        warc.pages_to_captures(
            read_corpus_table(spark, data_dir, "pages"), datetime.now(UTC)
        ),
        archive_dir,
    )
    return warc.resolve_revisits(warc.read_records(spark, archive_dir)).drop(
        "url", "record_id"
    )


@job
def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace, and flag the one to keep in each group."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


@job
def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses mentioned in each document."""
    summaries = summarize_licenses(read_corpus_table(spark, data_dir, "documents"))
    return summaries.withColumns(
        {name: F.array_join(name, ",") for name in ("base_labels", "labels")}
    )


@job
def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates (Jaccard similarity >= 0.8 on five-word shingles) and count each document's links."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


@job
def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents' token ids as compressed byte planes, then read them back and checksum each document."""
    token_dir = new_scratch_path(spark, "tokens")
    write_token_files(read_corpus_table(spark, data_dir, "documents"), token_dir)
    documents = read_token_files(spark, token_dir, packed=True)
    return documents.selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


@job
def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. ``predicted`` uses a 0.5 threshold; ``rejected`` uses the per-language one."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predicted = (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    scored = fit_toxicity_model(spark, data_dir).judge(docs)
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )


@job
def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and hash both the token ids and the decoded text."""
    return tokenize_documents(read_corpus_table(spark, data_dir, "documents")).drop(
        "ids"
    )


@job
def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, keeping identical texts in the same shard."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )
    return assign_shards(docs, "text_hash", "size", shards=SHARDS).select(
        *("doc_id", "size", "text_crc32", F.lit("bytes").alias("law")),
        *("shard", "slot", F.lit(None).cast("int").alias("grown_shard")),
    )


@job
def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with benchmark items and flag contaminated documents."""
    contamination = measure_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    items_as_text = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        *(
            "doc_id",
            "n_words",
            "n_hit",
            F.size("item_ids").cast("bigint").alias("n_items"),
        ),
        *(F.sha2(items_as_text, 256).alias("items_sha256"), "contaminated"),
    )


@job
def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit language profiles on all but the 20% holdout set, then predict every document's language."""
    docs = read_corpus_table(spark, data_dir, "documents")
    prediction = LanguageProfiles.fit(docs.filter(~held_out())).identify(spark, "text")
    classified = docs.select(
        "doc_id", held_out().alias("held_out"), prediction.alias("nearest")
    )
    return classified.select(
        "doc_id",
        "held_out",
        F.col("nearest.language").alias("lang_pred"),
        "nearest.score",
    )


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labels in ``data_dir``, excluding the 20% holdout set."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return ToxicityModel.fit(docs, labels.filter(~held_out()))
