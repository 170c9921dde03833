"""Tests for the jobs against reference SQL on realistic, edge-case and empty tables, and for the corpus pipeline."""

from __future__ import annotations

import hashlib
import random
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import corpus_pipeline
from lakemart.llm import __main__ as command_line
from lakemart.llm import jobs, sql
from lakemart.registry import get_jobs
from lakemart.session import run_concurrently
from tests.compare import to_sorted_rows, physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, edited, generate_text

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
SQL_BY_JOB = {
    jobs.archive_pages: sql.ARCHIVED_PAGES_SQL,
    jobs.exact_copies: sql.EXACT_DUPLICATES_SQL,
    jobs.license_scan: sql.BASE_LICENSES_SQL,
    jobs.benchmark_overlap: sql.BENCHMARK_OVERLAP_SQL,
}
CLEAN = range(200)
TOXIC = range(200, 240)
COPY = 240
NEAR_COPY = 241
QUOTING = 242
EDGE_CASE_DOC_IDS = range(300, 300 + len(EDGE_CASE_TEXTS))


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=False)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    """Write clean and edge-case documents, plus some for each filter to drop. "Grobnit" is a made-up insult."""
    rng = random.Random(1)
    benchmark_text = generate_text(rng, 20)
    texts = {doc_id: generate_text(rng, 120) for doc_id in CLEAN}
    texts |= {
        doc_id: f"{generate_text(rng, 30)} grobnit {generate_text(rng, 30)}"
        for doc_id in TOXIC
    }
    texts |= {
        COPY: texts[0],
        NEAR_COPY: edited(rng, texts[1], 1),
        QUOTING: f"{generate_text(rng, 50)} {benchmark_text}",
    }
    texts[2] += " MIT License; cc-by cc by"
    texts |= dict(zip(EDGE_CASE_DOC_IDS, EDGE_CASE_TEXTS, strict=True))
    return write_corpus(
        tmp_path_factory.mktemp("planted"),
        documents=[
            (doc_id, text, ("en", "de", None)[doc_id % 3])
            for doc_id, text in texts.items()
        ],
        labels=[(doc_id, None, int(doc_id in TOXIC)) for doc_id in (*CLEAN, *TOXIC)]
        + [(COPY,), (999, 1, 1)],
        benchmark=[(9, benchmark_text), (10, benchmark_text), (11, None), (12, "...")],
        pages=[(doc_id, None, text) for doc_id, text in texts.items()],
    )


@pytest.fixture(scope="module")
def no_corpus_dir(spark, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("no_corpus"))


@pytest.mark.parametrize("job", SQL_BY_JOB)
@pytest.mark.parametrize("folder", ["sample_dir", "planted_dir"])
def test_job_matches_reference_sql(request, spark, job, folder):
    data_dir = request.getfixturevalue(folder)
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = pa.table(connection.sql(SQL_BY_JOB[job]))
    assert to_sorted_rows(
        job(spark, data_dir).select(expected.column_names)
    ) == to_sorted_rows(expected)


def run_jobs_concurrently(spark, jobs_by_name: dict, *args) -> dict[str, pa.Table]:
    """Run jobs concurrently, since small jobs spend most of their time in single-threaded query planning."""

    def run_job(job) -> pa.Table:
        return job(spark, *args).toArrow()

    futures = run_concurrently(
        spark, {name: partial(run_job, job) for name, job in jobs_by_name.items()}
    )
    return {name: future.result() for name, future in futures.items()}


def test_jobs_return_no_rows_for_empty_tables(spark, no_corpus_dir):
    assert [
        len(table)
        for table in run_jobs_concurrently(
            spark, get_jobs(["llm"]), no_corpus_dir
        ).values()
    ] == [0] * 10


@pytest.mark.parametrize(
    "job", [jobs.exact_copies, jobs.license_scan, jobs.benchmark_overlap]
)
def test_physical_plan_has_no_python_udfs_or_cross_joins(spark, planted_dir, job):
    plan = physical_plan(job(spark, planted_dir))
    assert not any(
        node in plan
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )


def test_cli_runs_job_by_name(spark, planted_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda _: spark)
    command_line.main(
        ["license_scan", "--data", planted_dir, "--output", f"{tmp_path}/out"]
    )
    licensed_df = spark.read.parquet(f"{tmp_path}/out").where("score > 0")
    assert to_sorted_rows(licensed_df.select("doc_id", "labels")) == [(2, "cc-by,mit")]


def test_pipeline_drops_bad_documents_and_tokenizes_the_rest(spark, planted_dir):
    result = dict(
        to_sorted_rows(
            corpus_pipeline.run(spark, planted_dir).select("doc_id", "decoded_sha256")
        )
    )
    texts = dict(
        to_sorted_rows(
            pq.read_table(
                f"{planted_dir}/documents.parquet", columns=["doc_id", "text"]
            )
        )
    )
    # The null and empty texts are dropped as duplicates of the whitespace-only text.
    assert result == {
        doc_id: hashlib.sha256(texts[doc_id].encode()).hexdigest()
        for doc_id in (*CLEAN, *EDGE_CASE_DOC_IDS[2:])
    }


def test_filters_keep_clean_rows_unchanged(spark, planted_dir):
    rng = random.Random(2)
    docs = documents(
        spark,
        [
            (1, None),
            (None, generate_text(rng, 9)),
            (2, generate_text(rng, 40_000)),
            (3, "?!"),
        ],
    )
    for name, result in run_jobs_concurrently(
        spark, dict(corpus_pipeline.STAGES[:-1]), docs, planted_dir
    ).items():
        assert (result.column_names, to_sorted_rows(result)) == (
            docs.columns,
            to_sorted_rows(docs),
        ), name


@pytest.mark.parametrize(
    ("repeats", "rows_by_stage"), [(3, [3, 1, 1, 3, 3]), (0, [0] * 5)]
)
def test_stages_handle_duplicate_rows_and_empty_input(
    spark, planted_dir, repeats, rows_by_stage
):
    docs = documents(spark, [(1, "ka lo mi ne su ta")] * repeats)
    results = run_jobs_concurrently(
        spark, dict(corpus_pipeline.STAGES), docs, planted_dir
    )
    assert [len(table) for table in results.values()] == rows_by_stage
