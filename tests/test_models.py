"""Test holdout accuracy against independently computed baselines and check for data leakage."""

import datetime as dt
from collections import Counter, defaultdict
from itertools import permutations, product
from statistics import mean

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from tests.building import create_dataframe
from tests.comparison import assert_same_rows, run_duckdb_query, sorted_rows
from tillhouse.models import forecasts, propensity, segments, suggestions
from tillhouse.models.backtest import score_table
from tillhouse.plans import modelling
from tillhouse.plans.inputs import Inputs
from tillhouse.plans.modelling import FORECAST_FROM, PREDICT_FROM, SUGGEST_FROM
from tillhouse.plans.registry import load_expected_sql

SOLD, ORDERS = (f"({load_expected_sql(name)})" for name in ("_sold", "_orders"))
DAILY_SCHEMA = "series INT, order_date DATE, actual BIGINT"


@pytest.fixture(params=["sample_folder", "larger_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_reported_metrics(warehouse, name, num_cases, model_score, baseline_score):
    reported = warehouse.read(score_table(name)).first()
    assert reported[1:] == pytest.approx((num_cases, model_score, baseline_score))


def check_forecasts(warehouse, name, predictions, series_keys, actuals):
    days = [FORECAST_FROM + dt.timedelta(n) for n in range(31)]
    assert sorted(row[:2] for row in predictions) == sorted(product(series_keys, days))
    errors, baseline_errors = [], []
    for key, day, actual, forecast in predictions:
        assert actual == actuals[key, day] and 0 <= forecast < float("inf")
        lookback = (FORECAST_FROM - dt.timedelta(lag) for lag in range(1, 29))
        baseline = mean(
            actuals[key, date] for date in lookback if date.weekday() == day.weekday()
        )
        errors.append(abs(forecast - actual))
        baseline_errors.append(abs(max(baseline, 0) - actual))
    assert mean(errors) <= mean(baseline_errors)
    assert_reported_metrics(
        warehouse, name, len(errors), mean(errors), mean(baseline_errors)
    )


def test_category_forecasts_match_or_beat_baseline(spark, folder, warehouse):
    sql = f"""SELECT (category, order_date), coalesce(sum(quantity), 0) FROM {SOLD}
              WHERE category IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL"""
    actuals = Counter(dict(run_duckdb_query(folder, sql)))
    categories = {category for category, day in actuals if day < FORECAST_FROM}
    predictions = modelling.forecast_category_demand(spark, folder, warehouse).collect()
    check_forecasts(
        warehouse, "forecast_category_demand", predictions, categories, actuals
    )


def test_ingredient_forecasts_match_or_beat_baseline(spark, larger_folder, warehouse):
    sql = f"""SELECT (ingredient, order_date), coalesce(sum(quantity), 0)
              FROM {SOLD} JOIN ({load_expected_sql("_recipe_ingredients")}) USING (product_type_id)
              WHERE order_date IS NOT NULL GROUP BY ALL"""
    actuals = Counter(dict(run_duckdb_query(larger_folder, sql)))
    ingredients = {ingredient for ingredient, day in actuals if day < FORECAST_FROM}
    predictions = modelling.forecast_ingredient_demand(
        spark, larger_folder, warehouse
    ).collect()
    check_forecasts(
        warehouse, "forecast_ingredient_demand", predictions, ingredients, actuals
    )


def test_hourly_forecasts_match_or_beat_baseline(spark, folder, warehouse):
    sql = f"SELECT (order_hour, order_date), count(*) FROM {ORDERS} GROUP BY ALL"
    actuals = Counter(dict(run_duckdb_query(folder, sql)))
    result = modelling.forecast_hourly_orders(spark, folder, warehouse).collect()
    predictions = [(hour, day, *rest) for day, hour, *rest in result]
    check_forecasts(
        warehouse, "forecast_hourly_orders", predictions, range(24), actuals
    )


def test_forecast_follows_weekly_seasonality_ignoring_outliers_and_future_data(spark):
    def seasonal_demand(day):
        return 100 + 10 * day.weekday()

    history = {
        day: seasonal_demand(day)
        for day in (FORECAST_FROM - dt.timedelta(n) for n in range(1, 200))
    }
    history[dt.date(2015, 11, 20)] = 50_000
    del history[dt.date(2015, 11, 10)]
    daily_df = create_dataframe(
        spark,
        DAILY_SCHEMA,
        [(1, *entry) for entry in {**history, FORECAST_FROM: 10**9}.items()],
    )
    series_df = create_dataframe(spark, "series INT", [(1,), (2,)])
    predictions_df = forecasts.forecast_series(
        daily_df, series_df, FORECAST_FROM, days=10
    ).predictions
    for key, day, _, forecast in predictions_df.collect():
        assert forecast == pytest.approx(seasonal_demand(day) if key == 1 else 0)


def test_forecast_captures_yearly_seasonality(spark):
    days = (FORECAST_FROM - dt.timedelta(n) for n in range(1, 500))
    daily_df = create_dataframe(
        spark,
        DAILY_SCHEMA,
        [(1, day, 20_000 if day.month == 12 else 10_000) for day in days],
    )
    series_df = create_dataframe(spark, "series INT", [(1,)])
    backtest = forecasts.forecast_series(daily_df, series_df, FORECAST_FROM, days=28)
    assert backtest.predictions.agg(avg("forecast")).first()[0] == pytest.approx(
        20_000, rel=0.01
    )


def test_keyword_probabilities_match_or_beat_baseline(spark, folder, warehouse):
    orders = run_duckdb_query(
        folder,
        f"""SELECT order_id, order_date, (time_period, least(count(*), 4)), max(has_keyword)
            FROM {SOLD} WHERE order_date IS NOT NULL AND order_time IS NOT NULL
            GROUP BY order_id, order_date, time_period""",
    )
    training_labels = defaultdict(list)
    for _, day, group, label in orders:
        if day < PREDICT_FROM:
            training_labels[group].append(label)
    base_rates = {group: mean(labels) for group, labels in training_labels.items()}
    holdout = sorted(
        (key, label, group) for key, day, group, label in orders if day >= PREDICT_FROM
    )
    baseline_brier = mean(
        (base_rates.get(group, 0.5) - label) ** 2 for _, label, group in holdout
    )

    predictions = sorted_rows(
        modelling.predict_keyword_orders(spark, folder, warehouse)
    )
    assert [row[:2] for row in predictions] == [case[:2] for case in holdout]
    assert all(0 <= probability <= 1 for *_, probability in predictions)
    brier = mean((probability - label) ** 2 for _, label, probability in predictions)
    assert brier <= baseline_brier
    assert_reported_metrics(
        warehouse, "predict_keyword_orders", len(holdout), brier, baseline_brier
    )


def test_holdout_labels_do_not_leak_into_predictions(spark, messy_folder):
    orders_df = propensity.label_keyword_orders(*Inputs(spark, messy_folder).tables)
    is_holdout = (col("order_date") >= PREDICT_FROM).cast("int")
    flipped_df = orders_df.withColumn(
        "has_keyword", F.abs(col("has_keyword") - is_holdout)
    )
    results = (
        propensity.predict_keyword_orders(df, PREDICT_FROM)
        for df in (orders_df, flipped_df)
    )
    assert_same_rows(*(result.predictions.drop("has_keyword") for result in results))


@pytest.mark.parametrize("flagged", [0, 1])
def test_single_class_labels_are_predicted_with_certainty(spark, messy_folder, flagged):
    orders_df = propensity.label_keyword_orders(*Inputs(spark, messy_folder).tables)
    single_class_df = orders_df.withColumn("has_keyword", lit(flagged))
    predictions_df = propensity.predict_keyword_orders(
        single_class_df, PREDICT_FROM
    ).predictions
    assert {row.probability for row in predictions_df.collect()} == {flagged}


def test_segment_inertia_does_not_exceed_dominant_category_baseline(
    spark, folder, warehouse
):
    lines = run_duckdb_query(
        folder, f"SELECT order_id, category FROM {SOLD} WHERE category IS NOT NULL"
    )
    counts = pd.crosstab(*map(np.array, zip(*lines)))
    profiles = counts.div(counts.sum(axis=1), axis=0)
    dominant = profiles.idxmax(axis=1)
    top_categories = dominant.value_counts().sort_index().nlargest(7).index

    def compute_inertia(groups):
        return (
            ((profiles - profiles.groupby(groups).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    ids, line_counts, labels = zip(
        *sorted_rows(modelling.segment_orders(spark, folder, warehouse))
    )
    assert (ids, line_counts) == (tuple(counts.index), tuple(counts.sum(axis=1)))
    assert set(labels) == set(range(8))
    assert len(profiles.assign(segment=labels).drop_duplicates()) == len(
        profiles.drop_duplicates()
    )
    assert compute_inertia(np.array(labels)) <= compute_inertia(
        dominant.where(dominant.isin(top_categories), "the rest")
    )
    centroids = profiles.groupby(np.array(labels)).mean().to_numpy()
    min_sq_distances = (
        ((profiles.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
    )
    assert compute_inertia(np.array(labels)) == pytest.approx(
        min_sq_distances.sum()
    ), "a further step would gain"
    for segment, size, centroid in warehouse.read(segments.TASTE_SEGMENTS).collect():
        members = profiles[np.array(labels) == segment]
        assert size == len(members)
        assert centroid == pytest.approx(members.mean()[members.any()].to_dict())


def test_segments_are_independent_of_partitioning(spark, messy_folder, settings):
    profiles_df = segments.build_order_profiles(*Inputs(spark, messy_folder).tables)
    expected = sorted_rows(segments.segment_orders(profiles_df, segments=3).orders)
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "3"}
    )
    assert (
        sorted_rows(
            segments.segment_orders(profiles_df.repartition(5), segments=3).orders
        )
        == expected
    )


def test_recommendations_match_brute_force_top_k(spark, folder, warehouse):
    baskets = run_duckdb_query(
        folder,
        f"""SELECT order_id, order_date, list(product_type_id ORDER BY first_line)
            FROM (SELECT order_id, order_date, product_type_id, min(line_id) AS first_line
                  FROM {SOLD} WHERE product_type_id IS NOT NULL AND order_date IS NOT NULL
                  GROUP BY ALL)
            GROUP BY ALL""",
    )
    training = [recipes for _, day, recipes in baskets if day < SUGGEST_FROM]
    item_counts = Counter(recipe for recipes in training for recipe in recipes)
    pair_counts = Counter(
        pair for recipes in training for pair in permutations(recipes, 2)
    )

    def get_top_recipes(scores):
        return sorted(scores, key=lambda recipe: (-scores[recipe], recipe))[:5]

    def score_candidate(candidate, observed):
        confidences = (
            pair_counts[item, candidate]
            / (item_counts[item] + suggestions.PRIOR_BASKETS)
            for item in observed
        )
        return max(item_counts[candidate] / len(training), *confidences)

    expected, hits, baseline_hits = [], [], []
    for order_id, day, (*observed, held_out) in baskets:
        if day >= SUGGEST_FROM and observed:
            candidates = item_counts.keys() - set(observed)
            recommended = get_top_recipes(
                {recipe: score_candidate(recipe, observed) for recipe in candidates}
            )
            expected += [
                (order_id, rank, held_out, recipe)
                for rank, recipe in enumerate(recommended, start=1)
            ]
            hits.append(held_out in recommended)
            baseline_hits.append(
                held_out
                in get_top_recipes({c: pair_counts[observed[0], c] for c in candidates})
            )

    assert_same_rows(
        modelling.recommend_basket_additions(spark, folder, warehouse), expected
    )
    assert mean(hits) >= 0.95 * mean(baseline_hits)
    metrics = (len(hits), mean(hits), mean(baseline_hits))
    assert_reported_metrics(warehouse, "recommend_basket_additions", *metrics)


def test_recommendations_are_limited_to_candidates_and_ignore_held_out_recipe(spark):
    training_date = SUGGEST_FROM - dt.timedelta(1)
    baskets = [
        (1, training_date, ["a", "b"]),
        (2, training_date, ["b"]),
        (3, SUGGEST_FROM, ["new", "a"]),
        (4, SUGGEST_FROM, ["new", "b"]),
        (5, SUGGEST_FROM, ["a", "b", "new"]),
        (6, None, ["a", "c"]),
    ]
    baskets_df = create_dataframe(
        spark, "order_id INT, order_date DATE, recipes ARRAY<STRING>", baskets
    )
    assert_same_rows(
        suggestions.recommend_basket_additions(baskets_df, SUGGEST_FROM).predictions,
        [(3, 1, "a", "b"), (3, 2, "a", "a"), (4, 1, "b", "b"), (4, 2, "b", "a")],
    )
