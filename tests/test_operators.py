"""Test the DataFrame operators against brute-force Python reference implementations."""

import math
from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations, pairwise, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, least, shiftrightunsigned, when

from tests.building import create_dataframe
from tests.comparison import assert_same_rows
from tests.plans import plan_of
from tillhouse.functions.draws import random_bits
from tillhouse.operators import keys, numbering, reports, skew
from tillhouse.operators.cooccurrence import cooccurrence_counts
from tillhouse.operators.graphs import connected_components, page_rank
from tillhouse.operators.itemsets import frequent_itemsets
from tillhouse.operators.sampling import stratified_sample
from tillhouse.operators.similarity import similarity_links

pytestmark = pytest.mark.usefixtures("many_partitions")


def random_sets(seed, num_sets, items, largest):
    rng = Random(seed)
    names = [f"i{number}" for number in range(items - 2)] + ["", "é|,"]
    weights = [1 / rank for rank in range(1, items + 1)]
    samples = (
        rng.choices(names, weights, k=rng.randint(0, largest)) for _ in range(num_sets)
    )
    return [list(dict.fromkeys(members)) for members in samples]


def reference_components(edges):
    groups = []
    for edge in edges:
        overlapping = [group for group in groups if group & set(edge)]
        groups = [group for group in groups if group not in overlapping] + [
            set(edge).union(*overlapping)
        ]
    return {node: min(group) for group in groups if len(group) > 1 for node in group}


def test_group_summary_is_joined_to_each_row_once(spark):
    rows = [
        (n, None if n % 50 == 0 else "hot" if n % 3 else f"k{n % 7}")
        for n in range(3000)
    ]
    group_sizes = Counter(key for _, key in rows if key)
    df = create_dataframe(spark, "n INT, key STRING", rows)
    result_df = skew.with_group_summary(df, "key", ["n"], [F.count("*")])
    assert_same_rows(result_df, [(key, n, group_sizes.get(key)) for n, key in rows])


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("room", [1, 3, 1000])
def test_skew_join_matches_regular_join(spark, split_joins, monkeypatch, how, room):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", room)
    parents = {"hot": 1, "warm": 2, "rare": None, "unused": 4, None: 5}
    key_counts = {None: 90, "hot": 80, "orphan": 70, "warm": 20, "rare": 1, "lost": 1}
    rows = [(key, n) for key, count in key_counts.items() for n in range(count)]
    lookup = {key: value for key, value in parents.items() if key}
    parent_df = create_dataframe(spark, "key STRING, value INT", parents.items())
    joined_df = skew.join_parent(
        create_dataframe(spark, "key STRING, n INT", rows), parent_df, "key", how
    )
    only_null_is_hot = room == 1
    assert "Union" in plan_of(joined_df) or (only_null_is_hot and how == "inner")
    expected_rows = rows if how == "left" else [row for row in rows if row[0] in lookup]
    assert_same_rows(joined_df, [(key, n, lookup.get(key)) for key, n in expected_rows])


def test_primary_key_deduplication_keeps_first_row_even_with_null_values(spark):
    rows = [
        (1, "b", 1, "late"),
        (1, "a", 9, None),
        (2, "a", 2, "only"),
        (None, "a", 1, "keyless"),
    ]
    df = create_dataframe(spark, "id INT, file STRING, line INT, value STRING", rows)
    valid_df, rejected_df = keys.enforce_primary_key(df, "id", ["file", "line"])
    assert_same_rows(valid_df, rows[1:3])
    duplicate_row = (*rows[0], "duplicate_key", ("a", 9))
    null_key_row = (*rows[3], "null_key", None)
    assert_same_rows(rejected_df, [duplicate_row, null_key_row])


def test_incoming_rows_with_existing_key_are_marked_duplicate(spark):
    incoming_df = create_dataframe(spark, "id INT, n INT", [(1, 1), (1, 2), (2, 3)])
    existing_df = create_dataframe(spark, "id INT", [(1,), (1,)])
    marked_df = keys.mark_key_violations(incoming_df, "id", ["n"], stored=existing_df)
    expected = [(1, "duplicate_key"), (2, "duplicate_key"), (3, None)]
    assert_same_rows(marked_df.select("n", "reason"), expected)


def test_split_by_existence_handles_null_keys_and_duplicate_parents(spark):
    df = create_dataframe(spark, "n INT, id INT", [(1, 7), (2, 8), (3, None)])
    parent_df = create_dataframe(spark, "id INT", [(7,), (7,), (None,)])
    matched_df, unmatched_df = keys.split_by_existence(df, parent_df, "id")
    assert_same_rows(matched_df, [(1, 7)])
    assert_same_rows(unmatched_df, [(2, 8), (3, None)])


@pytest.mark.parametrize(
    "batch, expected", [([5, None, 3], [3, 4, 5]), ([None], []), ([], [])]
)
def test_key_range_bounds_are_inclusive(spark, batch, expected):
    filtered_df = keys.filter_by_key_ranges(
        spark.range(9), create_dataframe(spark, "id BIGINT", zip(batch)), "id"
    )
    assert_same_rows(filtered_df, zip(expected))


def test_merging_key_ranges_preserves_all_keys(spark, monkeypatch):
    monkeypatch.setattr(keys, "MAX_RANGES", 4)
    monkeypatch.setattr(keys, "MAX_CELLS", 10)
    batch_keys = [-(2**63), *(3**power for power in range(39)), 2**63 - 1]
    batch_df = create_dataframe(spark, "id BIGINT", zip(batch_keys))
    existing_df = batch_df.union(spark.range(-(2**62), 1 - 2**62))
    assert_same_rows(
        keys.filter_by_key_ranges(existing_df, batch_df, "id"), zip(batch_keys)
    )


def test_upsert_uses_null_safe_key_matching(spark):
    existing_df = create_dataframe(
        spark, "id INT, value STRING", [(1, "old"), (2, "old"), (None, "old")]
    )
    updates_df = create_dataframe(
        spark, "id INT, value STRING", [(2, None), (3, "new"), (None, "new")]
    )
    expected = [(1, "old"), (2, None), (3, "new"), (None, "new")]
    assert_same_rows(keys.upsert(existing_df, updates_df, ["id"]), expected)


def test_row_numbers_are_consecutive_in_sort_order(spark):
    values = [-(2**63), 2**63 - 1, *Random(1).sample(range(10**12), 2000)]
    df = create_dataframe(spark, "value BIGINT", zip(values))
    numbered_df = numbering.number_rows(df, [desc("value")], "n").select("n", "value")
    assert_same_rows(numbered_df, enumerate(sorted(values, reverse=True), start=1))


@pytest.mark.parametrize(
    "stored, first", [([], 1), ([-9], -8), ([3, 2**40], 2**40 + 1)]
)
def test_new_ids_start_after_max_existing_id(spark, stored, first):
    df = create_dataframe(spark, "name STRING", [("b",), ("a",)])
    numbered_df = numbering.assign_ids(
        df, create_dataframe(spark, "id BIGINT", zip(stored)), "id", ["name"]
    )
    assert_same_rows(numbered_df, [("a", first), ("b", first + 1)])


def test_running_aggregates_propagate_across_all_null_partitions(spark):
    rng = Random(2)
    values = [
        None if n < 5 or 200 < n < 700 else rng.randint(-9, 9) for n in range(1000)
    ]
    df = create_dataframe(spark, "n INT, value INT", enumerate(values))

    prefix_sums = accumulate((value or 0 for value in values), initial=0)
    prefix_sum_df = numbering.with_prefix_sums(df, ["n"], {"before": col("value")})
    assert_same_rows(prefix_sum_df, zip(range(1000), values, prefix_sums))

    previous_values = [
        next((v for v in values[:n][::-1] if v is not None), None) for n in range(1000)
    ]
    lagged_df = numbering.with_previous_non_null(df, ["n"], col("value"), "previous")
    assert_same_rows(lagged_df, zip(range(1000), values, previous_values))

    prefix_maxima = [
        max((v for v in values[:n] if v is not None), default=None) for n in range(1000)
    ]
    prefix_max_df = numbering.with_prefix_max(df, ["n"], col("value"), "highest")
    assert_same_rows(prefix_max_df, zip(range(1000), values, prefix_maxima))


def test_null_group_counts_toward_top_k_but_its_rows_are_dropped(spark):
    rows = [("b", 5), ("a", 2), ("a", 3), (None, 9), ("c", None), ("d", -1)]
    df = create_dataframe(spark, "name STRING, quantity INT", rows)
    assert [row.name for row in reports.top_groups(df).collect()] == [
        None,
        "a",
        "b",
        "d",
        "c",
    ]
    assert_same_rows(reports.keep_top_groups(df, k=2), rows[1:3])


@pytest.mark.parametrize("block_bytes", [1, 2**20])
def test_cooccurrence_counts_are_exact_regardless_of_block_size(
    spark, settings, block_bytes
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    sets = [
        *random_sets(3, 400, items=30, largest=6),
        *random_sets(4, 2, items=200, largest=900),
    ]
    expected = Counter(pair for members in sets for pair in product(members, repeat=2))
    df = create_dataframe(spark, "members ARRAY<STRING>", zip([*sets, None]))
    counts_df = cooccurrence_counts(df, "members", block_bytes)
    assert_same_rows(counts_df, [(*pair, count) for pair, count in expected.items()])


def test_finds_frequent_itemsets_of_all_sizes(spark):
    sets = (
        random_sets(5, 300, items=12, largest=9)
        + [list("uvwxyz")] * 6
        + [list("uvwab")] * 5
    )
    counts = Counter(
        subset
        for members in sets
        for size in range(1, len(members) + 1)
        for subset in combinations(sorted(members), size)
    )
    itemsets_df = frequent_itemsets(
        create_dataframe(spark, "members ARRAY<STRING>", zip(sets)), "members", 6
    )
    assert_same_rows(
        itemsets_df,
        [(list(items), count) for items, count in counts.items() if count >= 6],
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 5), Fraction(3, 5), Fraction(1)])
def test_similarity_links_match_brute_force_jaccard(spark, threshold):
    sets = [frozenset(members) for members in random_sets(6, 250, items=16, largest=14)]
    canonical_ids = [
        n for n, members in enumerate(sets) if members and sets.index(members) == n
    ]
    duplicate_pairs = [
        (sets.index(s), n) for n, s in enumerate(sets) if s and n not in canonical_ids
    ]
    similar_pairs = [
        (a, b)
        for a, b in combinations(canonical_ids, 2)
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    df = create_dataframe(
        spark, "id INT, members ARRAY<STRING>", enumerate([*map(list, sets), None])
    )
    links_df = similarity_links(df, threshold).select(
        least("a", "b"), greatest("a", "b")
    )
    assert_same_rows(links_df, duplicate_pairs + similar_pairs)


def test_connected_components_handle_long_chains_stars_and_cycles(spark):
    nodes = Random(7).sample(range(1000), 260)
    chain = nodes[:150]
    star = nodes[150:250]
    cycle = nodes[250:]
    edges = [
        *pairwise(chain),
        *((max(star), n) for n in star),
        *pairwise(cycle * 2),
        (5000, 5000),
    ]
    components_df = connected_components(create_dataframe(spark, "a INT, b INT", edges))
    assert_same_rows(components_df, reference_components(edges).items())


def test_page_rank_matches_exact_solution_on_slowly_converging_graph(spark):
    weights = np.zeros((9, 9))
    forest_edges = [
        (0, 1, 9),
        (0, 2, 1),
        (0, 3, 1),
        (3, 4, 2),
        (4, 5, 50),
        (6, 7, 1),
        (7, 8, 3),
    ]
    for a, b, weight in forest_edges:
        weights[a, b] = weights[b, a] = weight
    exact_ranks = np.linalg.solve(
        np.eye(9) - 0.85 * weights / weights.sum(axis=0), np.full(9, 0.15 / 9)
    )
    edges = [(int(a), int(b), float(weights[a, b])) for a, b in np.argwhere(weights)]
    ranks_df = page_rank(
        create_dataframe(spark, "source INT, target INT, weight DOUBLE", edges),
        tolerance=1e-4,
    )
    nodes, degrees, ranks = zip(*sorted(ranks_df.collect()))
    assert (nodes, degrees) == (tuple(range(9)), tuple((weights > 0).sum(axis=0)))
    assert np.abs(ranks - exact_ranks).sum() <= 1e-4


def test_stratified_sample_selects_lowest_random_keys_per_stratum(spark):
    stratum = (
        when(col("id") < 1, "one").when(col("id") < 201, "even").otherwise("large")
    )
    df = spark.range(90_000).withColumn("stratum", stratum)
    random_key = shiftrightunsigned(random_bits("id", 42, "sample"), 1)
    ordered_rows = df.orderBy(random_key).collect()
    expected = []
    for name in ("one", "even", "large"):
        stratum_rows = [row for row in ordered_rows if row.stratum == name]
        sample_size = math.ceil(len(stratum_rows) / 100)
        expected += [
            (*row, len(stratum_rows) / sample_size)
            for row in stratum_rows[:sample_size]
        ]
    sample_df = stratified_sample(
        df.repartition(3), "stratum", "id", one_in=100, seed=42
    )
    assert_same_rows(sample_df, expected)
