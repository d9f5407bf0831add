"""Boundary and edge case tests for column functions."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.building import create_dataframe
from tillhouse.functions import amounts, clock, dates, draws, statistics, text


@pytest.fixture
def check(spark):
    def check_cases(column_fn, data_type, cases):
        df = create_dataframe(
            spark, f"value {data_type}", [(value,) for value in cases]
        )
        assert dict(df.select("value", column_fn("value")).collect()) == cases

    return check_cases


def test_parse_time_pads_valid_times(check):
    cases = {
        "09:05:07": "09:05:07",
        "9:5:7": "09:05:07",
        "0:0:0": "00:00:00",
        " 23:59:59\r": "23:59:59",
        "\t1:02:3\n\x0b\x0c": "01:02:03",
    }
    check(clock.parse_time, "STRING", cases)


def test_parse_time_returns_null_for_invalid_input(check):
    out_of_range = ["24:00:00", "12:60:00", "12:00:60", "012:00:00", "-1:00:00"]
    malformed = ["12:30", "12:00:00.5", "1 :2:3", "1:2:3 PM", "noon", "", None]
    non_ascii = ["١٢:00:00", "12:00:00 ", "12:00:00 "]
    check(
        clock.parse_time, "STRING", dict.fromkeys(out_of_range + malformed + non_ascii)
    )


def test_working_hours_bounds_are_inclusive(check):
    cases = {"09:59:59": 0, "10:00:00": 1, "23:00:00": 1, "23:00:01": 0, None: 0}
    check(clock.working_hours_flag, "STRING", cases)


def test_working_hours_are_configurable(check):
    cases = {"07:00:00": 1, "12:00:00": 0}
    check(
        lambda time: clock.working_hours_flag(time, "06:00:00", "11:00:00"),
        "STRING",
        cases,
    )


def test_day_part_includes_entire_last_hour(check):
    cases = {
        **dict.fromkeys(["12:00:00", "14:59:59"], "Lunch"),
        **dict.fromkeys(["18:00:00", "20:59:59"], "Dinner"),
        **dict.fromkeys(
            ["11:59:59", "15:00:00", "17:59:59", "21:00:00", None], "Other"
        ),
    }
    check(clock.day_part, "STRING", cases)


def test_every_second_of_day_round_trips_through_string(spark):
    time = clock.parse_time(clock.time_from_seconds("id"))
    assert (
        spark.range(86_400).filter(clock.second_of_day(time) == col("id")).count()
        == 86_400
    )


def test_time_of_day_truncates_fractional_seconds_and_ignores_dst(check):
    cases = {
        dt.datetime(2016, 1, 1, 23, 0, 0, 999_999): "23:00:00",
        dt.datetime(2016, 3, 13, 2, 30): "02:30:00",
    }
    check(clock.time_of_day, "TIMESTAMP_NTZ", cases)


def test_seasons_start_in_december_and_null_defaults_to_autumn(check):
    seasons = (
        ["winter"] * 2 + ["spring"] * 3 + ["summer"] * 3 + ["autumn"] * 3 + ["winter"]
    )
    cases = {
        dt.date(2015, month, 1): season for month, season in enumerate(seasons, start=1)
    }
    check(dates.season, "DATE", {**cases, None: "autumn"})


def test_week_starts_on_sunday(check):
    check(
        dates.day_of_week,
        "DATE",
        {dt.date(2015, 1, 4): 1, dt.date(2015, 1, 10): 7, None: None},
    )


def test_in_month_includes_leap_day_and_is_false_for_invalid_month(check):
    cases = {
        dt.date(2016, 1, 31): False,
        dt.date(2016, 2, 29): True,
        dt.date(2016, 3, 1): False,
    }
    check(lambda date: dates.in_month(date, 2, 2016), "DATE", cases)
    check(
        lambda date: dates.in_month(date, 13, 2015), "DATE", dict.fromkeys(cases, False)
    )


def test_keyword_flag_ignores_case_but_not_accents(check):
    cases = {
        **dict.fromkeys(["Green Olives", "OLIVES", "no-olives-please"], 1),
        **dict.fromkeys(["Olive Oil", "Olivés", "OLİVES", "", None], 0),
    }
    check(text.keyword_flag, "STRING", cases)


def test_keyword_flag_treats_wildcards_as_literals(check):
    check(
        lambda value: text.keyword_flag(value, "A%."), "STRING", {"xa%.": 1, "abc": 0}
    )


def test_ingredient_list_is_normalized_and_deduplicated(check):
    cases = {" Ham ,, HAM,Chèvre, ": ["ham", "chèvre"], "": [], None: None}
    check(text.ingredient_list, "STRING", cases)


def test_rounded_percent_rounds_half_away_from_zero(check):
    cases = {
        2_000_000: 0.0001,
        -2_000_000: -0.0001,
        2_000_001: 0.0,
        0: None,
        None: None,
    }
    check(
        lambda denominator: amounts.rounded_percent(lit(1), denominator),
        "BIGINT",
        cases,
    )


def test_pearson_is_null_for_constant_column_across_partitions(spark):
    points_df = spark.range(0, 1000, numPartitions=7).withColumn("constant", lit(0.1))
    result_df = points_df.agg(
        *(statistics.pearson("id", y) for y in ("constant", -col("id")))
    )
    assert tuple(result_df.first()) == (None, pytest.approx(-1))


def test_fingerprint_ignores_row_order_but_not_duplicates_or_nulls(spark):
    groups = {
        "plain": [(1, 2), (3, None)],
        "reordered": [(3, None), (1, 2)],
        "repeated": [(1, 2), (1, 2), (3, None)],
        "null moved": [(1, 2), (None, 3)],
        "values swapped": [(3, 2), (1, None)],
    }
    rows = [(name, *row) for name, group in groups.items() for row in group]
    grouped = create_dataframe(spark, "name STRING, a INT, b INT", rows).groupBy("name")
    fingerprints = dict(grouped.agg(statistics.content_fingerprint("a", "b")).collect())
    assert fingerprints["plain"] == fingerprints["reordered"]
    assert len(set(fingerprints.values())) == 4


def test_random_quantities_are_uniform_and_depend_only_on_seed_and_id(spark):
    def generate_quantities(num_partitions, seed):
        ids_df = spark.range(0, 10_000, numPartitions=num_partitions)
        return dict(ids_df.select("id", draws.random_quantity("id", seed)).collect())

    quantities = generate_quantities(1, seed=42)
    assert (
        quantities == generate_quantities(7, seed=42) != generate_quantities(1, seed=43)
    )
    assert Counter(quantities.values()) == pytest.approx(
        dict.fromkeys(range(1, 6), 2000), abs=160
    )
