"""Incremental extraction from the order database, over JDBC or from an export in a data folder."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import accumulate
from typing import Protocol

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lakemart.session import collect_concurrent_results
from lakemart.sources.normalize import conform_to_schema
from lakemart.sources.tables import INSTANT, SCHEMAS, get_id_column, read_table
from lakemart.storage.scratch import materialize

SETTINGS_PREFIX = "spark.lakemart.database."

_BEGIN_READ_ONLY_SQL = "BEGIN ISOLATION LEVEL REPEATABLE READ READ ONLY"
_BOUNDS_COLUMNS = ("number", "first_id", "last_id", "last_time", "last_number")
_HISTOGRAM_BUCKETS = 1024


@dataclass(frozen=True)
class Increment:
    """An incremental read of a feed: rows whose ``mark_column`` is at or after the ``since`` watermark.

    If ``since`` is None, all rows with a non-null ``mark_column`` are selected.
    """

    feed: str
    mark_column: str
    since: datetime | int | None = None

    def condition(self) -> Column:
        watermark_col = F.col(self.mark_column)
        return (
            watermark_col.isNotNull()
            if self.since is None
            else watermark_col >= F.lit(self.since)
        )


class ShopSource(Protocol):
    def extract(self, increments: Sequence[Increment]) -> dict[str, DataFrame]:
        """Extract all increments as of one point in time, keyed by feed. Rereading a result returns the same rows."""


@dataclass(frozen=True)
class ExportedShopSource:
    """Reads a database export, which is already a snapshot. Watermark filters are pushed down to the file scan."""

    spark: SparkSession
    data_dir: str

    def extract(self, increments: Sequence[Increment]) -> dict[str, DataFrame]:
        return {
            increment.feed: read_table(
                self.spark, self.data_dir, increment.feed
            ).filter(increment.condition())
            for increment in increments
        }


@dataclass(frozen=True)
class JdbcShopSource:
    """Reads the live database. Table names are feed names without the ``shop_`` prefix, and timestamps are UTC.

    ``options`` are Spark JDBC options. Each table is read over up to ``numPartitions`` connections, partitioned into
    ID ranges with similar row counts. A single query first captures every table's high watermark, so rows written
    during the extract are deferred to the next run. On PostgreSQL, all connections also share one exported snapshot.
    """

    spark: SparkSession
    options: Mapping[str, str]

    def extract(self, increments: Sequence[Increment]) -> dict[str, DataFrame]:
        with self._shared_snapshot() as options:
            bounds_rows = (
                self._read(options, _build_bounds_query(increments))
                .toDF(*_BOUNDS_COLUMNS)
                .collect()
            )
            increment_bounds = zip(
                increments, sorted(bounds_rows, key=lambda row: row.number), strict=True
            )
            extracts = collect_concurrent_results(
                self.spark,
                (partial(self._land, options, *args) for args in increment_bounds),
            )
        return {
            increment.feed: df
            for increment, df in zip(increments, extracts, strict=True)
        }

    def _land(
        self, options: Mapping[str, str], increment: Increment, bounds: Row
    ) -> DataFrame:
        schema = SCHEMAS[increment.feed]
        condition, predicates = "1 = 0", ["1 = 1"]
        if bounds.first_id is not None:
            high_watermark = (
                bounds.last_time
                if _has_timestamp_watermark(increment)
                else bounds.last_number
            )
            condition = f"{_watermark_predicate(increment)} AND {increment.mark_column} <= {_to_sql_literal(high_watermark)}"
            predicates = self._even_ranges(options, increment, condition, bounds)
        subquery = f"(SELECT {', '.join(schema.names)} FROM {_table_name(increment)} WHERE {condition}) extract_rows"
        df = self.spark.read.jdbc(
            options["url"], subquery, predicates=predicates, properties=dict(options)
        )
        return materialize(conform_to_schema(df, schema))

    def _even_ranges(
        self,
        options: Mapping[str, str],
        increment: Increment,
        condition: str,
        bounds: Row,
    ) -> list[str]:
        """Build JDBC partition predicates that split all IDs into ranges with similar row counts.

        Equal-width ranges would be skewed by a single update to an old row. Instead, compute an ID histogram in
        the database and recursively subdivide any bucket larger than a quarter of the target partition size.
        """
        id_column = get_id_column(increment.feed)
        num_partitions = int(options["numPartitions"])

        def fetch_histogram(min_id: int, max_id: int) -> list[tuple[int, int, int]]:
            bucket_width = (max_id - min_id) // _HISTOGRAM_BUCKETS + 1
            ids_sql = f"SELECT {id_column} AS id, {id_column} / {bucket_width} AS bucket FROM {_table_name(increment)} WHERE {condition}"
            buckets_sql = f"({ids_sql} AND {id_column} BETWEEN {min_id} AND {max_id}) ids GROUP BY bucket"
            counts_df = self._read(
                options,
                f"SELECT MIN(id) AS low, MAX(id) AS high, COUNT(*) AS held FROM {buckets_sql}",
            )
            return sorted(map(tuple, counts_df.collect()))

        def refine_buckets(
            buckets: Sequence[tuple[int, int, int]], max_rows: int
        ) -> Iterator[tuple[int, int]]:
            for min_id, max_id, row_count in buckets:
                if row_count > max_rows and min_id < max_id:
                    yield from refine_buckets(fetch_histogram(min_id, max_id), max_rows)
                else:
                    yield min_id, row_count

        coarse_buckets = fetch_histogram(bounds.first_id, bounds.last_id)
        rows_per_partition = (
            sum(row_count for *_, row_count in coarse_buckets) // num_partitions + 1
        )
        fine_buckets = dict(refine_buckets(coarse_buckets, rows_per_partition // 4 + 1))
        partition_starts: dict[int, int] = {}
        for min_id, row_offset in zip(
            fine_buckets, accumulate(fine_buckets.values(), initial=0)
        ):
            partition_starts.setdefault(
                min(row_offset // rows_per_partition, num_partitions - 1), min_id
            )
        boundaries = list(partition_starts.values())[1:]
        lower_bounds = ["1 = 1", *(f"{id_column} >= {bound}" for bound in boundaries)]
        upper_bounds = [*(f"{id_column} < {bound}" for bound in boundaries), "1 = 1"]
        return [
            f"{lower} AND {upper}"
            for lower, upper in zip(lower_bounds, upper_bounds, strict=True)
        ]

    def _read(self, options: Mapping[str, str], query: str) -> DataFrame:
        return (
            self.spark.read.format("jdbc")
            .options(**options, dbtable=f"({query}) extract_rows")
            .load()
        )

    @contextmanager
    def _shared_snapshot(self) -> Iterator[dict[str, str]]:
        """Yield the JDBC options for an extract's connections. Any exported snapshot lasts until the context exits."""
        options = {
            "numPartitions": "8",
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.options,
        }
        if not options["url"].startswith("jdbc:postgresql:"):
            yield options
            return
        options = {"driver": "org.postgresql.Driver", **options}
        connection = self._connect(options)
        try:
            statement = connection.createStatement()
            statement.execute(_BEGIN_READ_ONLY_SQL)
            result_set = statement.executeQuery("SELECT pg_export_snapshot()")
            result_set.next()
            init_sql = f"{_BEGIN_READ_ONLY_SQL}; SET TRANSACTION SNAPSHOT '{result_set.getString(1)}'; SET TIME ZONE 'UTC'"
            yield {**options, "sessionInitStatement": init_sql}
        finally:
            connection.close()

    def _connect(self, options: Mapping[str, str]):
        """Open a JDBC connection on the Spark driver. Bypasses DriverManager, which cannot see ``--jars`` classes."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for key, value in options.items():
            properties.setProperty(key, value)
        return getattr(jvm, options["driver"])().connect(options["url"], properties)


def get_shop_source(spark: SparkSession, data_dir: str) -> ShopSource:
    """Return a JDBC source if ``spark.lakemart.database.url`` is set, otherwise the export in ``data_dir``.

    Every setting under ``SETTINGS_PREFIX``, such as ``user`` and ``password``, is passed through as a JDBC option.
    """
    if not spark.conf.get(f"{SETTINGS_PREFIX}url", None):
        return ExportedShopSource(spark, data_dir)
    settings = {
        key: value
        for key, value in spark.conf.getAll.items()
        if key.startswith(SETTINGS_PREFIX)
    }
    return JdbcShopSource(
        spark,
        {key.removeprefix(SETTINGS_PREFIX): value for key, value in settings.items()},
    )


def _build_bounds_query(increments: Sequence[Increment]) -> str:
    queries = []
    for index, increment in enumerate(increments):
        id_column = get_id_column(increment.feed)
        max_watermark = f"MAX({increment.mark_column})"
        last_time, last_number = (
            (max_watermark, "NULL")
            if _has_timestamp_watermark(increment)
            else ("NULL", max_watermark)
        )
        queries.append(
            f"SELECT {index} AS feed_no, MIN({id_column}) AS first_id, MAX({id_column}) AS last_id,"
            f" CAST({last_time} AS TIMESTAMP) AS last_time, CAST({last_number} AS BIGINT) AS last_number"
            f" FROM {_table_name(increment)} WHERE {_watermark_predicate(increment)}"
        )
    return " UNION ALL ".join(queries)


def _table_name(increment: Increment) -> str:
    return increment.feed.removeprefix("shop_")


def _has_timestamp_watermark(increment: Increment) -> bool:
    return SCHEMAS[increment.feed][increment.mark_column].dataType == INSTANT


def _watermark_predicate(increment: Increment) -> str:
    comparison = (
        "IS NOT NULL"
        if increment.since is None
        else f">= {_to_sql_literal(increment.since)}"
    )
    return f"{increment.mark_column} {comparison}"


def _to_sql_literal(watermark: datetime | int) -> str:
    """Format a watermark as a SQL literal, using JDBC's portable escape syntax for timestamps."""
    if not isinstance(watermark, datetime):
        return str(int(watermark))
    naive_utc = (
        watermark.astimezone(UTC).replace(tzinfo=None)
        if watermark.tzinfo
        else watermark
    )
    return f"{{ts '{naive_utc.isoformat(sep=' ')}'}}"
