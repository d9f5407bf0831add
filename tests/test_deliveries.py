"""Tests for reading and parsing CSV files. All malformed records are synthetic."""

import csv
import datetime as dt
import io
from decimal import Decimal
from random import Random

import pytest

from tests.building import build_delivery_rows, create_dataframe
from tests.comparison import assert_same_rows
from tillhouse.etl.loading import parse_delivery, sift_delivery
from tillhouse.schemas import ORDER_HEADERS, ORDER_LINES, PRODUCT_TYPES, PRODUCTS
from tillhouse.sources.deliveries import (
    delivery_table,
    load_csv,
    load_quoted_csv,
    read_delivery,
)


def parse(spark, table, lines):
    header = type(lines[0])()
    delivery_df = create_dataframe(
        spark,
        delivery_table(table),
        build_delivery_rows({"file.csv": [header, *lines]}),
    )
    parsed_df = (
        parse_delivery(table, delivery_df).orderBy("line_no").select(*table.columns)
    )
    return [tuple(row) for row in parsed_df.collect()]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_load_csv_handles_lf_and_crlf(spark, tmp_path, ending):
    lines = ["id,type,size,price", "a,t,S,1.5", "", r"b,\N,,2,extra", "c", ' d ,"t, S']
    (tmp_path / "products.csv").write_bytes(ending.join(lines).encode())
    assert_same_rows(
        load_csv(spark, str(tmp_path), PRODUCTS.schema),
        [
            ("a", "t", "S", Decimal("1.50")),
            ("b", None, None, Decimal("2.00")),
            ("c", None, None, None),
            (" d ", '"t', " S", None),
        ],
    )


def test_header_only_file_returns_empty_dataframe_with_schema(spark, tmp_path):
    (tmp_path / "products.csv").write_text("id,type,size,price\n")
    loaded_df = load_csv(spark, str(tmp_path), PRODUCTS.schema)
    assert (loaded_df.schema, loaded_df.count()) == (PRODUCTS.schema, 0)


def test_skips_headers_of_same_named_files_in_different_folders(spark, tmp_path):
    for month in ("jan", "feb"):
        (tmp_path / month).mkdir()
        (tmp_path / month / "products.csv").write_text(
            f"id,type,size,price\np,{month},S,\n"
        )
    path_glob = f"{tmp_path}/*/products.csv"
    loaded_df = load_csv(spark, path_glob, PRODUCTS.schema)
    assert_same_rows(loaded_df, [("p", "jan", "S", None), ("p", "feb", "S", None)])
    deduplicated_df = sift_delivery(PRODUCTS, read_delivery(spark, path_glob)).loaded
    assert_same_rows(deduplicated_df.select("line_no", "product_type_id"), [(2, "feb")])


def test_load_quoted_csv_decodes_cp1252(spark, tmp_path):
    content = b'id,name,category,list\r\nt1,"Cook\x92s ""Best""",\x80\x81,"Jalape\xf1o, Ham"\r\n'
    (tmp_path / "types.csv").write_bytes(content)
    assert_same_rows(
        load_quoted_csv(spark, str(tmp_path), PRODUCT_TYPES.schema),
        [("t1", 'Cook’s "Best"', "€\x81", "Jalapeño, Ham")],
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    files = {
        "a b+%.csv": [f"line {n}" for n in range(900)],
        "c.csv": ["x\r", "", "y\rz"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode())
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 8
    assert_same_rows(read_delivery(spark, str(tmp_path)), build_delivery_rows(files))


def test_integer_parsing_accepts_only_optional_sign_and_digits(spark):
    cases = {"+3": 3, "02": 2, "-2147483648": -(2**31), "0" * 40 + "7": 7}
    cases |= dict.fromkeys(["2147483648", "1.5", "1e3", " 4", "two", "٣", "-"])
    parsed = parse(spark, ORDER_LINES, [f"1,1,p,{text}" for text in cases])
    assert [row[3] for row in parsed] == list(cases.values())


def test_prices_round_to_nearest_cent_or_parse_as_null(spark):
    valid = {
        "11.345": "11.35",
        "-0.005": "-0.01",
        "+17": "17",
        "9999999999.994": "9999999999.99",
    }
    invalid = ["9999999999.995", "1.", ".5", "1e2", "$9", "1.2.3", "NaN"]
    parsed = parse(spark, PRODUCTS, [f"p,t,S,{text}" for text in [*valid, *invalid]])
    assert [row[3] for row in parsed] == [
        *map(Decimal, valid.values()),
        *[None] * len(invalid),
    ]


def test_date_parsing_requires_valid_full_iso_dates(spark):
    invalid = [
        "2015-02-29",
        "2015-1-5",
        "2015-01",
        "2015-01-05 ",
        "2015-01-05T1",
        "0000-01-01",
    ]
    parsed = parse(
        spark, ORDER_HEADERS, [f"1,{text}," for text in ["2016-02-29", *invalid]]
    )
    assert [row[1] for row in parsed] == [dt.date(2016, 2, 29), *[None] * len(invalid)]


def test_strips_only_one_trailing_carriage_return(spark):
    assert parse(spark, PRODUCTS, ["p,t\r\r"]) == [("p", "t\r", None, None)]


def test_csv_writer_output_round_trips(spark):
    rng = Random(5)
    chars = ["a", " ", '"', ",", "\\", "N", "#", "\t", "\0", "é", "’"]
    records = [
        ["".join(rng.choices(chars, k=rng.randrange(5))) for _ in range(4)]
        for _ in range(3000)
    ]
    records.append(["long", "", "", 'a "b", ' * 20_000])
    lines = []
    for record in records:
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(buffer, quoting=quoting, lineterminator="\r").writerow(record)
        lines.append(buffer.getvalue().encode("cp1252"))
    expected = [
        tuple(None if f in ("", r"\N") else f for f in record) for record in records
    ]
    assert parse(spark, PRODUCT_TYPES, lines) == expected


def test_unclosed_quote_does_not_affect_other_lines(spark):
    malformed_row, valid_row = parse(
        spark, PRODUCT_TYPES, [b't1,"never closed,a,b', b't2,"x, y",c,d']
    )
    assert (malformed_row[0], valid_row) == ("t1", ("t2", "x, y", "c", "d"))
