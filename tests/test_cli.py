"""Test the CLI end to end, from loading CSV files to producing a report."""

import pytest

from tests.comparison import sorted_rows
from tillhouse.cli import main
from tillhouse.plans.registry import discover_queries

CSV_FILES = {
    "products": b"id,type,size,price\r\np1,t1,S,2.50\r\n",
    "product-types": b'id,name,category,list\r\nt1,Cook\x92s Own,Field,"Ham, Olives"\r\n',
    "order-headers": b"id,date,time\n1,2015-03-02,12:0:0\n2,2015-03-02,3:00:00\n",
    "order-lines": b"id,order,product,quantity\n1,1,p1,4\n1,1,p1,99\n2,2,p1,1\n",
}


def test_load_files_creates_queryable_warehouse(spark, tmp_path, capsys):
    command = [
        "load_files",
        "--namespace",
        "from_files",
        "--location",
        str(tmp_path / "warehouse"),
    ]
    for option, content in CSV_FILES.items():
        (tmp_path / f"{option}.csv").write_bytes(content)
        command += [f"--{option}", str(tmp_path / f"{option}.csv")]
    main(command)

    output_path = str(tmp_path / "revenue")
    main(
        [
            "monthly_revenue",
            "--namespace",
            "from_files",
            "--month",
            "3",
            "--output",
            output_path,
        ]
    )
    assert sorted_rows(spark.read.parquet(output_path)) == [(10.0,)]
    main(["seasonal_top_products", "--namespace", "from_files"])
    assert "Cook’s Own" in capsys.readouterr().out


def test_query_on_folder_persists_rows_to_namespace(spark, small_folder):
    main(
        [
            "generate_orders",
            small_folder,
            "--namespace",
            "trial",
            "--now",
            "2020-05-06T18:00",
        ]
    )
    assert (
        spark.table("trial.order_headers").filter("order_date = '2020-05-06'").count()
        == 10
    )


def test_place_order_rejects_unknown_product_and_is_idempotent(small_warehouse, capsys):
    common_args = [
        f"--namespace={small_warehouse.namespace}",
        "--now=2016-01-02T12:00",
        "--ticket=1",
    ]
    with pytest.raises(SystemExit):
        main(["place_order", "ghost", "10", *common_args])
    assert "unknown_product" in capsys.readouterr().err
    for _ in range(2):
        main(["place_order", "t1_s", "2", *common_args])
    new_lines = small_warehouse.read_view("order_lines").filter("line_id > 13")
    assert sorted_rows(new_lines) == [(14, 11, "t1_s", 2)]


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_queries()) <= set(capsys.readouterr().out.split())


def test_query_requires_folder_or_namespace(capsys):
    with pytest.raises(SystemExit):
        main(["monthly_revenue"])
    assert "--namespace is required" in capsys.readouterr().err
