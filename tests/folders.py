"""Builders for test data directories. All names, emails and malformed files are synthetic."""

from __future__ import annotations

import csv
import io
import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from lakemart.ingest.campaign_rules import CAMPAIGN_COLUMNS
from lakemart.session import create_local_dataframe
from lakemart.sources.tables import (
    SCHEMAS,
    SNAPSHOT_TABLES,
    WEATHER_MEASURES,
    table_path,
)

CAMPAIGN_HEADER = ",".join(CAMPAIGN_COLUMNS)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    schema = SCHEMAS[name]
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def make_dataframe(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the named input table."""
    return create_local_dataframe(spark, rows, SCHEMAS[name])


def write_data_folder(folder: Path, **tables: list[tuple]) -> str:
    """Write all input tables to ``folder`` as Parquet and return its path. Unspecified tables are empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), table_path(str(folder), name)
        )
    return str(folder)


def make_weather_body(times: list, offset: int | None = 3600, **measures: list) -> str:
    return json.dumps(
        {"utc_offset_seconds": offset, "hourly": {"time": times, **measures}}
    )


class EdgeCaseShop:
    """Generates small, low-cardinality tables with many ties, duplicates, nulls and boundary values."""

    CITIES = ["Belgrade"] * 6 + ["Niš"] * 3 + ["Novi Sad", "Twin", "Twin", "Twig"]
    MISSPELLED = [
        "Belgrad",
        " belgrade ",
        "Nis\u030c",
        "NIS",
        "Ni",
        "Twix",
        "Twinn",
        "Novi  Sad",
        "Nowhere",
        "",
        None,
    ]
    CHANNELS = ["Email", "Email", "TV", "TV", "Google Ads", "tv", "Radio", "", None]
    STATUSES = [
        "pending",
        "paid",
        "Paid ",
        "shipped",
        "SHIPPED",
        "delivered",
        "cancelled",
        " ",
        None,
    ]
    PRICES = [
        Decimal(text)
        for text in ("0.00", "0.01", "1.00", "1.00", "2.50", "19.99", "-3.00")
    ] + [None]
    MEASURES = [
        -5.5,
        0.0,
        0.0,
        0.1,
        10.0,
        19.9,
        20.0,
        100.0,
        100.5,
        math.nan,
        math.inf,
        None,
    ]
    EDGES = [
        at(text)
        for text in (
            "1969-12-31 23:30",
            "2025-12-31 23:59:59.999999",
            "2026-01-01 00:00",
            "2026-10-01 00:00",
            "2026-11-30 00:00",
            "2026-12-20 00:00",
            "2026-12-20 00:00:00.000001",
            "2026-12-31 23:59:59.999999",
            "2027-01-01 00:00",
        )
    ]
    BUSY_DAY = at("2026-03-28 00:00")
    MARK = at("2026-12-01 09:41:07")
    PULLS = [at("2026-12-23 00:00"), at("2026-12-26 00:00"), at("2026-12-29 00:00")]
    BIG = 2**33

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, list[tuple]]:
        tables = {
            name: getattr(self, name)()
            for name in SCHEMAS
            if name not in SNAPSHOT_TABLES.values()
        }
        for rows in tables.values():
            self.random.shuffle(rows)
        return tables | {
            snapshot_table: self.full_pulls(tables[feed])
            for feed, snapshot_table in SNAPSHOT_TABLES.items()
        }

    def full_pulls(self, initial_rows: list[tuple]) -> list[tuple]:
        """Generate full snapshots with unchanged, updated, reverted, deleted, reinserted, duplicate and new rows."""
        rows = []
        for row in [
            *initial_rows,
            *((row[0] + 500, *row[1:]) for row in initial_rows[:5]),
        ]:
            variants = [[row]] * 3 + [
                [row, row],
                [],
                [(row[0], None, *row[2:])],
                [(row[0], f"{row[1]} ", *row[2:])],
            ]
            rows += [
                (*record, extracted_at)
                for extracted_at in self.PULLS
                for record in self.pick(variants)
            ]
        return rows

    def known(self, count: int) -> int | None:
        """Return a foreign key from 1 to ``count``, skewed towards 1, or occasionally an orphaned or null key."""
        return self.pick(
            [1] * 6 + [self.random.randint(1, count) for _ in range(16)] + [999, None]
        )

    def busy_time(self, step_minutes: int, steps: int) -> datetime:
        return self.BUSY_DAY + timedelta(
            minutes=step_minutes * self.random.randrange(steps)
        )

    def order_time(self) -> datetime | None:
        in_year = at("2025-12-10 12:00") + timedelta(days=self.random.randrange(380))
        return self.pick(
            [self.busy_time(15, 200)] * 8
            + [in_year] * 8
            + [self.pick(self.EDGES)] * 3
            + [None]
        )

    def creation_time(self) -> datetime | None:
        after_watermark = self.MARK + timedelta(
            microseconds=self.pick([1, 500_000, 10**9])
        )
        return self.pick(
            [at("2024-06-30 23:59")] * 4
            + [self.order_time()] * 2
            + [self.MARK, after_watermark]
        )

    def order(self, order_id: int, extracted_at: datetime) -> tuple:
        updated_at = self.pick(
            [extracted_at - timedelta(days=days) for days in (0, 1, 3, 3, 4, 7, 9)]
            + [self.MARK, None]
        )
        return (
            order_id,
            self.known(30),
            self.known(8),
            self.order_time(),
            self.pick(self.STATUSES),
            updated_at,
        )

    def shop_orders(self) -> list[tuple]:
        self.first_pull = [
            self.order(self.BIG + offset, at("2026-12-20 00:00"))
            for offset in range(260)
        ]
        return list(self.first_pull)

    def order_extracts(self) -> list[tuple]:
        rows = []
        latest = {row[0]: row for row in self.first_pull}
        for extracted_at in self.PULLS:
            for order_id in self.random.sample(
                range(self.BIG + 225, self.BIG + 275), 35
            ):
                new = self.order(order_id, extracted_at)
                old = latest.get(order_id, new)
                partial_updates = [
                    old[:4] + new[4:],
                    old[:5] + new[5:],
                    new[:5] + old[5:],
                ]
                latest[order_id] = self.pick([new, old, *partial_updates])
                rows += [(*latest[order_id], extracted_at)] * self.pick([1, 1, 3])
        return rows

    def shop_order_items(self) -> list[tuple]:
        def make_order_item(item_id: int) -> tuple:
            order_id = self.pick(
                [self.BIG + self.random.randrange(280)] * 25 + [self.BIG + 7, None]
            )
            return (
                item_id,
                order_id,
                self.known(14),
                self.pick([1, 1, 1, 2, 3, 0, -1, None]),
                self.pick(self.PRICES),
            )

        return [make_order_item(item_id) for item_id in range(-2, 1300)]

    def shop_customers(self) -> list[tuple]:
        emails = [f"user{index}@shop.example" for index in range(30)] + [
            " USER1@shop.example ",
            "",
            " ",
            None,
        ] * 2
        return [
            (
                customer_id,
                self.pick(["Ana", " ana", "Žarko", "žARKO", "", None]),
                self.pick(["Prima", "Prima", "Druga", "Dž😀" * 900, None]),
                self.pick(emails),
                self.pick(self.CITIES + self.MISSPELLED),
                self.pick(["Serbia", "Serbia", "Serbia", "Elsewhere", None]),
                self.creation_time(),
            )
            for customer_id in range(1, 61)
        ]

    def shop_products(self) -> list[tuple]:
        def make_product(product_id: int, price: Decimal | None) -> tuple:
            name = self.pick(["Bag", "bag", "Tea", "", None])
            category = self.pick(["Toys", "toys", "Audio", None])
            return product_id, name, category, price, self.creation_time()

        return [
            make_product(product_id, self.pick(self.PRICES))
            for product_id in range(1, 40)
        ] + [make_product(40, Decimal("9000.00"))]

    def shop_stores(self) -> list[tuple]:
        cities = [
            "Belgrade",
            "Belgrade",
            "Niš",
            "Twin",
            None,
            *self.random.sample(self.CITIES + self.MISSPELLED, 4),
        ]
        names = ["Centre", "Mall", "Web", None]
        return [
            (
                store_id,
                self.pick(names),
                city,
                self.pick(["Serbia", None]),
                self.creation_time(),
            )
            for store_id, city in enumerate(cities, 1)
        ]

    def city_locations(self) -> list[tuple]:
        return [
            ("Belgrade", "Serbia", 1_200_000, 900.0, 44.8, 20.5),
            ("Niš", "Serbia", 180_000, math.nan, 44.8, 21.5),
            ("Novi Sad", "Serbia", 0, 700.0, 45.3, 19.8),
            ("Novi Sad", "Serbia", None, math.inf, 45.3, 19.8),
            ("Twin", "Serbia", 900, 500.0, 0.0, 179.9),
            ("Twin", "Serbia", 900, 500.0, 0.0, 179.9),
            ("Twin", "Elsewhere", 40, None, 89.8, 10.0),
            ("Twig", None, 7, 1.0, None, 20.0),
            ("Midway", "Serbia", 10, 1.0, 44.8, 21.0),
            ("Dateline", "Elsewhere", 10, 1.0, 0.0, -179.9),
            ("Pole", "Elsewhere", 10, 1.0, 90.0, -170.0),
            ("Remote", "Elsewhere", 10, 1.0, -30.0, 0.0),
            ("Off the globe", "Elsewhere", 10, 1.0, 91.0, 20.0),
            (None, "Serbia", 10, 1.0, 44.8, 20.6),
        ]

    def campaign_span(self) -> tuple[date | None, date | None]:
        start = date.fromisoformat(
            self.pick(
                ["2026-03-25", "2026-03-28", "2025-12-20", "2026-12-30", "2027-02-01"]
            )
        )
        start += timedelta(days=self.random.randrange(4))
        end = start + timedelta(days=self.pick([-1, 0, 0, 1, 2, 7, 30, 90, 91, 500]))
        return self.pick([(start, end)] * 10 + [(None, end), (start, None)])

    def marketing_campaigns(self) -> list[tuple]:
        return [
            (
                campaign_id,
                self.pick(["Spring", "Spring", None]),
                self.pick(self.CHANNELS),
                self.pick(self.CITIES * 2 + self.MISSPELLED),
                *self.campaign_span(),
                self.pick(self.PRICES),
                self.pick(self.PRICES),
                self.MARK,
            )
            for campaign_id in range(1, 90)
        ]

    def campaign_record(self, edge_budgets: list[str]) -> dict[str, str]:
        def sample_value(typical: list[str], edge_cases: list[str]) -> str:
            return self.pick(
                typical if self.random.random() < 0.88 else [*edge_cases, ""]
            )

        campaign_id = self.random.randrange(60, 130)
        edge_dates = [
            "2026-02-30",
            "2026-1-5",
            "2026-11-05 10:00:00",
            "2026-11-05 24:00:00",
            "2026/11/05",
            "05.11.2026",
        ]
        edge_dates += [
            "31.04.2026",
            "11/05/2026",
            "13/05/2026",
            " 2026-11-05",
            "2026-11-05x",
            "0000-01-01",
            "soon",
        ]
        return {
            "campaign_id": sample_value(
                [f"{campaign_id}", f"{campaign_id}.0", f"0{campaign_id}"],
                [f"{campaign_id}.5", "1e2", "-4", "9" * 20],
            ),
            "campaign_name": sample_value(
                ["Sale", 'Two, "for" one', "A\\B\\", " padded ", "☔ #1", '"'],
                ["x" * 5000],
            ),
            "channel": sample_value(["Email", "TV"], [" "]),
            "city": sample_value(["Belgrad", "Niš"], ["Belgrad ", "belgrad"]),
            "start_date": sample_value(
                ["2026-11-01", "2026-11-05", "2024-02-29"], edge_dates
            ),
            "end_date": sample_value(
                ["2026-11-05", "2026-12-01"], [*edge_dates, "2026-10-31"]
            ),
            "budget": sample_value(["100", "0.005", "-7.125"], edge_budgets),
            "spend": sample_value(
                ["0", "2.675", "99.994"],
                ["-0.004", "-0.005", "12k", ".5", "1" + "0" * 17],
            ),
            "remark": self.pick(["", "a,b"]),
        }

    def campaign_content(self, edge_budgets: list[str]) -> str:
        columns = [*CAMPAIGN_COLUMNS, "remark"]
        header = self.pick(
            [columns[:8]] * 2
            + [self.random.sample(columns, size) for size in (9, 9, 8)]
        )
        buffer = io.StringIO()
        line_end = self.pick(["\n", "\r\n"])
        writer = csv.writer(
            buffer,
            lineterminator=line_end,
            quoting=self.pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerow(header)
        for _ in range(self.random.randrange(5, 25)):
            fields = [self.campaign_record(edge_budgets)[name] for name in header]
            writer.writerow(
                self.pick([fields] * 12 + [fields[:3], [*fields, "surplus"]])
            )
            buffer.write(self.pick([""] * 12 + [line_end, " " + line_end]))
        content = self.pick(["", "\ufeff"]) + buffer.getvalue()
        return self.pick([content, content.rstrip("\r\n")])

    def campaign_files(self) -> list[tuple]:
        pending = [
            "b_20261101.csv",
            "a_20261215.csv",
            "B_20261215.csv",
            "_20261102.csv",
            "š 100%41+:*/x_20261103.csv",
        ]
        before_watermark = ["a_20261031.csv", "c_20260901.csv", ".d_20260902.csv"]
        misnamed = [
            "a_final.csv",
            "a_20261201.CSV",
            "a_20261201.csv.gz",
            "a_120261201.csv",
        ]
        contents = {name: self.campaign_content(["9" * 30]) for name in pending}
        contents |= {
            name: self.campaign_content(["1,200", "n/a", "5."])
            for name in before_watermark + misnamed
        }
        contents |= {
            "empty_20270102.csv": "",
            "head_20261120.csv": CAMPAIGN_HEADER,
            "bom_20261121.csv": "\ufeff\r\n",
        }
        return [
            (name, self.pick([self.MARK, at("2026-12-02 00:00")]), text)
            for name, text in contents.items()
        ]

    def weather_responses(self) -> list[tuple]:
        def make_body() -> str:
            valid_times = [f"{self.busy_time(60, 12):%Y-%m-%dT%H:%M}" for _ in range(8)]
            invalid_times = [
                "2026-02-30T00:00",
                "2026-03-28T24:00",
                "2026-03-28 01:00",
                "2026-03-28T01:00:00",
                "",
                None,
            ]
            times = self.random.sample(
                [
                    *valid_times,
                    *valid_times,
                    *invalid_times,
                    "2026-12-31T23:59",
                    "2070-01-01T00:00",
                ],
                6,
            )
            measure_names = self.random.sample(
                WEATHER_MEASURES, self.pick([4, 4, 3, 0])
            )
            measures = {
                name: [self.pick([1, -2.5, 140, None]) for _ in times]
                for name in measure_names
            }
            return make_weather_body(
                times, self.pick([3600, -12600, None]), cloud_cover=[1], **measures
            )

        hour = ["2026-03-28T00:00"]
        malformed = [
            None,
            "",
            "null",
            "[]",
            '{"error":true}',
            make_body()[:-1],
            make_body() + " x",
            make_body().replace('"', "'"),
        ]
        malformed += [
            make_weather_body([]),
            make_weather_body(hour, precipitation=[]),
            make_weather_body(hour, precipitation=[1, 2]),
        ]
        bodies = enumerate([make_body() for _ in range(30)] + malformed)
        return [
            (
                response_id,
                self.pick(["Belgrade", "Niš", "niš"]),
                self.pick(self.PULLS),
                text,
            )
            for response_id, text in bodies
        ]

    def weather_hours(self) -> list[tuple]:
        def make_reading() -> tuple:
            observed_at = self.pick(
                [self.busy_time(60, 70)] * 12 + [self.busy_time(20, 150)] * 3 + [None]
            )
            location = self.pick(["Belgrade"] * 6 + ["Niš", "Twin", "Nowhere"])
            return (
                location,
                observed_at,
                *(self.pick(self.MEASURES) for _ in WEATHER_MEASURES),
                self.MARK,
            )

        rows = [make_reading() for _ in range(160)]
        return (
            rows
            + rows[:10]
            + [
                ("Niš", boundary, 1.0, 50.0, 0.0, 3.0, self.MARK)
                for boundary in self.EDGES[:3]
            ]
        )

    def load_marks(self) -> list[tuple]:
        base_watermarks = {
            "raw.orders": "2026-12-01 09:41:07+00:00",
            "raw.customers": "2026-12-01 10:41:07+01:00",
            "raw.products": self.pick(
                ["2026-12-01 09:41:07.500000+00:00", "2090-01-01 00:00:00+00:00"]
            ),
            "raw.order_items": "700",
            "raw.weather": str(self.BIG + 200),
            "raw.marketing_campaigns": "20261101",
            "raw.gift_cards": "NaT",
        }
        watermarks = {
            name: self.pick([text] * 4 + ["NaT", None])
            for name, text in base_watermarks.items()
        }
        return [(name, text, self.MARK) for name, text in watermarks.items() if text]

    def events(self) -> list[tuple]:
        dst_transitions = [
            "2026-03-29 02:30",
            "2026-03-29 03:00",
            "2026-10-25 02:30",
            "2026-10-25 03:00",
        ]
        times = [
            *map(
                datetime.fromisoformat,
                [*dst_transitions, "2026-03-08 02:30", "1969-07-20 20:17:40.000001"],
            ),
            None,
        ]
        values = [
            0.1,
            2.675,
            -2.675,
            1.005,
            1e-7,
            1e15,
            1e16,
            123456789.125,
            math.nan,
            math.inf,
            None,
        ]
        return [
            (index // 2, timestamp, value)
            for index, value in enumerate(values)
            for timestamp in times
        ]
