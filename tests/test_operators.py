"""Compare distributed operators against brute-force results, with size thresholds lowered to cover every code path."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql import functions as F

from lakemart.analytics.baskets import product_centrality
from lakemart.ml.recommendations import mine_association_rules
from lakemart.operators.batch import Batch
from lakemart.operators.bitmaps import (
    count_rows_and_distinct,
    find_duplicate_candidates,
)
from lakemart.operators.cooccurrence import (
    get_basket_members,
    frequent_pairs,
    find_frequent_itemsets,
    count_neighbours,
    find_weighted_partners,
)
from lakemart.operators.diff import diff_tables
from lakemart.operators.graphs import connected_components, pagerank
from lakemart.operators.groups import keep_first, keep_last
from lakemart.operators.nearest import EARTH_RADIUS_KM, with_nearest_site
from lakemart.operators.partitioning import repartition_for_fan_out
from lakemart.operators.running import max_before, sum_before, with_running_aggregates
from lakemart.operators.sampling import with_sample_flag
from lakemart.operators.timeseries import (
    asof_join,
    events_to_spans,
    merge_sessions,
    find_nearby_sessions,
    find_slot_gaps,
)
from lakemart.session import create_local_dataframe
from lakemart.storage.scratch import materialize
from tests.compare import (
    to_sorted_rows,
    assert_same_rows,
    physical_plan,
    settings,
    capture_shuffle_row_counts,
)
from tests.folders import at

MINUTE = timedelta(minutes=1)
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


def test_deduplication_keeps_entire_row_and_sorts_nulls_first(spark):
    rows = [(1, None, "a"), (1, 2, None), (1, 1, "c"), (None, 5, "d"), (None, 6, "e")]
    df = create_local_dataframe(spark, rows, "k int, at int, v string")
    assert to_sorted_rows(keep_first(df, ["k"], ["at"])) == [
        (None, 5, "d"),
        (1, None, "a"),
    ]
    assert to_sorted_rows(keep_last(df, ["k"], ["at"])) == [
        (None, 6, "e"),
        (1, 2, None),
    ]


def test_diff_distinguishes_null_rows_from_missing_rows_and_ignores_target_only_columns(
    spark,
):
    source_df = create_local_dataframe(
        spark,
        [(1, None, None), (2, None, None), (3, "a", None)],
        "k int, u string, v string",
    )
    target_rows = [(1, None, None, 0), (3, None, "a", 0), (4, None, None, 0)]
    target_df = create_local_dataframe(
        spark, target_rows, "k int, u string, v string, loaded int"
    )
    diff_df = diff_tables(source_df, target_df, "k")
    assert to_sorted_rows(diff_df) == [
        (2, "missing", None),
        (3, "changed", "u,v"),
        (4, "surplus", None),
    ]


def test_bitmaps_count_distinct_and_find_duplicates_across_int64_range(spark):
    duplicate_ids = [-(2**63), -1, 64, 2**63 - 1]
    ids = [*range(-500, 500), -(2**63), 2**63 - 1, *duplicate_ids, 64, None, None]
    df = create_local_dataframe(spark, zip(ids), "id long")
    assert to_sorted_rows(count_rows_and_distinct(df, "id")) == [(len(ids), 1002)]
    candidate_counts = Counter(
        id_ for (id_,) in to_sorted_rows(find_duplicate_candidates(df, "id"))
    )
    assert {
        id_: count for id_, count in candidate_counts.items() if count > 1
    } == dict.fromkeys(duplicate_ids, 2) | {64: 3}
    assert len(candidate_counts) == 2 * 64 + 2


def test_running_aggregates_carry_across_partitions(spark, rng):
    values = [None] * 120 + [
        rng.choice([None, rng.randint(-9, 99)]) for _ in range(180)
    ]
    df = create_local_dataframe(
        spark, rng.sample(list(enumerate(values)), len(values)), "n int, v long"
    )
    with settings(spark, NO_COALESCE_SETTINGS | {"spark.sql.shuffle.partitions": "7"}):
        result_df = with_running_aggregates(
            df, ["n"], total=sum_before(F.col("v")), top=max_before(F.col("v"))
        )
    running_totals = accumulate((value or 0 for value in values), initial=0)
    running_maxima = (
        max((value for value in values[:n] if value is not None), default=None)
        for n in range(len(values))
    )
    assert to_sorted_rows(result_df.select("n", "total", "top")) == list(
        zip(range(len(values)), running_totals, running_maxima, strict=False)
    )


class TestBaskets:
    """Co-occurrence tests in which most baskets exceed the tile size and three contain nearly every item."""

    @pytest.fixture(scope="class")
    @classmethod
    def baskets(cls) -> list[set[int]]:
        rng = random.Random(3)
        sizes = [1, 1, 2, 2, 3, 3, 4, 5, 6, 7] * 4 + [20, 22, 22]
        bundles = [{1, 2, 3, 4, 30, 40 + i} for i in range(5)]
        return [set(rng.sample(range(24), size)) for size in sizes] + bundles + [{99}]

    @pytest.fixture(scope="class")
    @classmethod
    def members(cls, spark, baskets):
        rows = [
            (basket_id, item)
            for basket_id, basket in enumerate(baskets)
            for item in basket
        ]
        dirty_rows = [*rows, *rows[:30], (None, 1), (1, None)]
        return get_basket_members(
            create_local_dataframe(spark, dirty_rows, "b long, i long"), "b", "i"
        )

    @staticmethod
    def count_sets(baskets: list[set[int]], size: int) -> Counter:
        return Counter(
            items for basket in baskets for items in combinations(sorted(basket), size)
        )

    @pytest.mark.parametrize("min_baskets", [1, 2, 5])
    def test_frequent_pairs(self, members, baskets, min_baskets):
        expected = sorted(
            (*pair, count)
            for pair, count in self.count_sets(baskets, 2).items()
            if count >= min_baskets
        )
        assert (
            to_sorted_rows(frequent_pairs(members, min_baskets, tile_size=3))
            == expected
        )

    @pytest.mark.parametrize("tile_size", [1, 3, 256])
    def test_neighbour_counts(self, members, baskets, tile_size):
        expected = Counter(
            item for pair in self.count_sets(baskets, 2) for item in pair
        )
        assert to_sorted_rows(count_neighbours(members, tile_size)) == sorted(
            expected.items()
        )

    def test_frequent_itemsets_of_all_sizes(self, members, baskets):
        counts = sum(
            (self.count_sets(baskets, size) for size in range(2, 7)), Counter()
        )
        expected = sorted(
            (list(items), count) for items, count in counts.items() if count >= 5
        )
        assert 3 < max(len(items) for items, _ in expected) < 6
        assert (
            to_sorted_rows(find_frequent_itemsets(members, 5, tile_size=3)) == expected
        )

    def test_oversized_baskets_contribute_weight_to_candidate_pairs(
        self, members, baskets
    ):
        candidate_pairs = self.count_sets(
            [basket for basket in baskets if len(basket) <= 4], 2
        )
        weights = {
            pair: sum(60 // len(basket) for basket in baskets if basket >= set(pair))
            for pair in candidate_pairs
        }
        expected = [
            (*edge, weight)
            for pair, weight in weights.items()
            for edge in (pair, pair[::-1])
            if weight >= 40
        ]
        thresholds_df = members.select("item", F.lit(40).alias("needed")).distinct()
        assert (
            to_sorted_rows(
                find_weighted_partners(
                    members, F.floor(60 / F.col("size")), thresholds_df, 4
                )
            )
            == sorted(expected)
            != []
        )

    def test_pagerank(self, members, baskets):
        adjacency = defaultdict(dict)
        for (src, dst), weight in self.count_sets(baskets, 2).items():
            adjacency[src][dst] = adjacency[dst][src] = weight
        scores = dict.fromkeys(adjacency, 1 / len(adjacency))
        for _ in range(4):
            contributions = {
                item: scores[item] / sum(adjacency[item].values()) for item in adjacency
            }
            incoming = {
                item: sum(
                    weight * contributions[src]
                    for src, weight in adjacency[item].items()
                )
                for item in adjacency
            }
            scores = {
                item: 0.15 / len(adjacency) + 0.85 * incoming[item]
                for item in adjacency
            }
        ranked_df = pagerank(members.toDF("group", "node", "size"), 4)
        assert_same_rows(
            to_sorted_rows(ranked_df.select("node", "score")), list(scores.items())
        )


def test_full_catalogue_basket_is_counted_without_enumerating_pairs(spark):
    full_basket_df = spark.range(200_000).select(
        F.lit(0).cast("long").alias("b"), F.col("id").alias("i")
    )
    small_baskets_df = create_local_dataframe(
        spark,
        [(basket, item) for basket in (1, 2) for item in (5, 6)],
        "b long, i long",
    )
    members_df = get_basket_members(
        full_basket_df.unionByName(small_baskets_df), "b", "i"
    )
    assert to_sorted_rows(frequent_pairs(members_df, 3)) == [(5, 6, 3)]
    assert to_sorted_rows(
        count_neighbours(members_df).groupBy("neighbours").count()
    ) == [(199_999, 200_000)]


def test_centrality_and_rule_mining_shuffles_stay_linear_for_large_overlapping_baskets(
    spark,
):
    large_baskets_df = spark.range(60_000).selectExpr(
        "id DIV 20000 AS order_id", "id % 20000 + id DIV 20000 * 5000 AS product_id"
    )
    lines_df = large_baskets_df.union(
        create_local_dataframe(
            spark,
            [(order, item) for order in (7, 8) for item in (0, 1)],
            large_baskets_df.schema,
        )
    )
    with capture_shuffle_row_counts(spark) as shuffle_counts:
        ranked_df = product_centrality(lines_df, iterations=2)
        rules = to_sorted_rows(mine_association_rules(lines_df).drop("confidence"))
        degree_counts = to_sorted_rows(ranked_df.groupBy("neighbours").count())
    assert degree_counts == [
        (19_999, 10_000),
        (24_999, 10_000),
        (29_999, 10_000),
    ] and rules == [(0, 1), (1, 0)]
    assert ranked_df.agg(F.sum("score")).first()[0] == pytest.approx(1)
    assert 0 < max(shuffle_counts) <= 2 * lines_df.count()


@pytest.mark.parametrize(
    "partitioning",
    [{}, NO_COALESCE_SETTINGS | {"spark.sql.shuffle.partitions": "7"}],
    ids=["one", "many"],
)
def test_connected_components_handles_long_chain_and_large_group(
    spark, rng, partitioning, monkeypatch
):
    if partitioning:
        monkeypatch.setattr("lakemart.operators.graphs.EDGES_AT_ONCE", 100)
    chain = rng.sample(range(10, 130), 120)
    edges = [
        (node, f"link {index}")
        for index in range(119)
        for node in chain[index : index + 2]
    ]
    edges += [(node, "placeholder") for node in range(1000, 3000)] + [
        (5, "alone"),
        (6, "twice"),
        (6, "twice"),
    ]
    with settings(spark, partitioning):
        components_df = connected_components(
            create_local_dataframe(spark, edges, "node long, shared string"),
            "node",
            "shared",
        )
    assert to_sorted_rows(components_df) == [(node, 10) for node in range(11, 130)] + [
        (node, 1000) for node in range(1001, 3000)
    ]


def test_nearest_site_is_exact_in_dense_areas_near_pole_and_across_antimeridian(
    spark, rng
):
    def sample_point_near(
        latitude: float, longitude: float, max_offset_degrees: float
    ) -> tuple[float, float]:
        lat_offset, lon_offset = (
            rng.uniform(-max_offset_degrees, max_offset_degrees) for _ in range(2)
        )
        return (
            min(latitude + lat_offset, 90.0),
            (longitude + lon_offset + 180) % 360 - 180,
        )

    def great_circle_km(point_a: tuple, point_b: tuple) -> float:
        def to_unit_vector(latitude: float, longitude: float) -> tuple:
            lat_rad = math.radians(latitude)
            lon_rad = math.radians(longitude)
            return (
                math.cos(lat_rad) * math.cos(lon_rad),
                math.cos(lat_rad) * math.sin(lon_rad),
                math.sin(lat_rad),
            )

        return (
            2
            * EARTH_RADIUS_KM
            * math.asin(
                math.dist(to_unit_vector(*point_a), to_unit_vector(*point_b)) / 2
            )
        )

    areas = [
        (44.8, 20.5, 0.01),
        (44.8, 20.5, 3),
        (0, 180, 1),
        (89, 0, 0.9),
        (-30, 0, 60),
    ]
    sites = {
        f"site {number:03}": sample_point_near(*areas[number % 5])
        for number in range(100)
    }
    sites["site 000 again"] = sites["site 000"]
    points = [sample_point_near(*areas[number % 5]) for number in range(100)]
    schema = "latitude double, longitude double"
    sites_df = create_local_dataframe(
        spark,
        [(*coords, name) for name, coords in sites.items()],
        f"{schema}, site string",
    )
    result_df = with_nearest_site(
        create_local_dataframe(spark, points, schema),
        sites_df,
        radius_km=100,
        cell_capacity=8,
    )
    nearest = {
        point: min(
            (great_circle_km(point, coords), name) for name, coords in sites.items()
        )
        for point in points
    }
    expected = {
        point: name if distance <= 100 else None
        for point, (distance, name) in nearest.items()
    }
    assert {
        (row.latitude, row.longitude): row.site for row in result_df.collect()
    } == expected
    assert None in expected.values()


def test_asof_join_matches_latest_reading_within_tolerance(spark, rng):
    start = at("1969-12-31 20:00")
    tolerance = 3 * MINUTE
    readings = {
        (rng.choice("ab"), start + rng.randrange(600) * MINUTE) for _ in range(350)
    }
    events = [
        (i, rng.choice(["a", "b", "c", None]), start + i * MINUTE / 2)
        for i in range(1200)
    ]
    joined_df = asof_join(
        create_local_dataframe(
            spark, [*events, (-1, "a", None)], "id int, k string, happened timestamp"
        ),
        create_local_dataframe(spark, readings, "k string, taken timestamp"),
        "k",
        "happened",
        "taken",
        tolerance,
    )

    def get_latest_reading_ts(key: str, event_ts):
        return max(
            (
                ts
                for k, ts in readings
                if k == key and event_ts - tolerance <= ts <= event_ts
            ),
            default=None,
        )

    assert to_sorted_rows(joined_df.select("id", "taken")) == [(-1, None)] + [
        (id_, get_latest_reading_ts(*event)) for id_, *event in events
    ]


def test_incremental_sessionization_matches_single_pass(spark, rng):
    timestamps = [
        at("2026-01-01 00:00") + rng.randrange(900) * 10 * MINUTE for _ in range(400)
    ]
    sessions = []
    for ts in sorted(timestamps):
        extends_session = sessions and ts - sessions[-1][1] <= 30 * MINUTE
        session_start, _, count = sessions.pop() if extends_session else (ts, None, 0)
        sessions.append((session_start, ts, count + 1))

    def build_spans(batch_timestamps: list):
        events_df = create_local_dataframe(
            spark, [(1, ts) for ts in batch_timestamps], "k int, at timestamp"
        )
        return events_to_spans(events_df, "k", "at", 30 * MINUTE)

    initial_sessions_df = merge_sessions(
        build_spans(timestamps[:200]), "k", 30 * MINUTE
    )
    assert (
        to_sorted_rows(
            merge_sessions(
                initial_sessions_df.unionByName(build_spans(timestamps[200:])),
                "k",
                30 * MINUTE,
            ).drop("k")
        )
        == sessions
    )


def test_nearby_sessions_include_all_affected_sessions_with_few_false_positives(
    spark, rng
):
    start, gap = at("1969-12-01 00:00"), 30 * MINUTE
    sessions = [
        (1, start + n * 3 * gap, start + (n * 3 + 1) * gap, 2) for n in range(1000)
    ]
    timestamps = [
        start + rng.randrange(47) * 64 * gap + rng.choice([-30, -1, 0, 29]) * MINUTE
        for _ in range(12)
    ]
    events_df = create_local_dataframe(
        spark, [(1, ts) for ts in timestamps] + [(2, start)], "k int, at timestamp"
    )
    sessions_df = materialize(
        create_local_dataframe(
            spark, sessions, "k int, first_at timestamp, last_at timestamp, events long"
        )
    )
    spans = Batch.staged(
        events_to_spans(events_df, "k", "at", gap), ["first_at", "last_at"]
    )
    plan = physical_plan(
        nearby_df := find_nearby_sessions(sessions_df, spans, "k", gap)
    )
    assert "GreaterThanOrEqual(last_at" in plan and "LessThanOrEqual(first_at" in plan
    nearby_sessions = to_sorted_rows(nearby_df)
    affected_sessions = {
        row
        for row in sessions
        if any(row[1] - gap <= ts <= row[2] + gap for ts in timestamps)
    }
    assert (
        affected_sessions <= set(nearby_sessions)
        and len(set(nearby_sessions)) == len(nearby_sessions) < 300
    )


def test_finds_gaps_within_and_across_blocks_for_positive_and_negative_slots(
    spark, rng
):
    slots = {
        "dense": rng.sample(range(-300, 300), 560),
        "sparse": [-129, -64, -1, 0, 63, 65, 1000],
        "single": [5],
    }
    df = create_local_dataframe(
        spark,
        [(key, slot) for key in slots for slot in slots[key] * 2],
        "k string, slot long",
    )
    candidate_gaps = [
        (key, prev_slot + 1, next_slot - 1)
        for key in slots
        for prev_slot, next_slot in pairwise(sorted(slots[key]))
    ]
    assert to_sorted_rows(find_slot_gaps(df, "k", "slot")) == sorted(
        gap for gap in candidate_gaps if gap[1] <= gap[2]
    )


def test_fan_out_repartition_is_preserved_after_shuffle_on_same_keys(spark):
    grouped_df = spark.range(1000).groupBy((F.col("id") % 100).alias("k")).count()
    assert (
        len(
            {
                row[0]
                for row in repartition_for_fan_out(grouped_df, "k")
                .select(F.spark_partition_id())
                .collect()
            }
        )
        > 1
    )


def test_stratified_sample_has_exact_sizes_ignores_row_order_and_varies_by_seed(spark):
    sizes = {None: 11, 1: 1, 2: 10, 3: 60_000}
    strata = [stratum for stratum, size in sizes.items() for _ in range(size)]
    population_df = create_local_dataframe(
        spark, enumerate(strata), "id long, stratum long"
    )

    def draw_sample(df, seed: int) -> list[tuple]:
        return to_sorted_rows(
            with_sample_flag(df, "stratum", "id", 10, seed)
            .filter("sampled")
            .drop("sampled")
        )

    sample = draw_sample(population_df, 0)
    assert Counter(stratum for _, stratum in sample) == {None: 2, 1: 1, 2: 1, 3: 6000}
    assert all(
        abs(count - 1000) < 150
        for count in Counter(min(id_ // 10_000, 5) for id_, _ in sample).values()
    )
    assert (
        draw_sample(population_df.repartition(5).sortWithinPartitions(F.desc("id")), 0)
        == sample
        != draw_sample(population_df, 1)
    )
