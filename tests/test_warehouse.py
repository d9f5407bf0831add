"""Tests for warehouse storage and read consistency before, during and after a write."""

import datetime as dt
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, date_add, lit, raise_error, when

from tests.building import create_dataframe
from tests.comparison import assert_same_rows
from tests.stopping import stopped_before, stopped_while_publishing
from tillhouse.schemas import Table
from tillhouse.sources import warehouse as warehouse_module
from tillhouse.sources.scratch import release, restage, scratch_path
from tillhouse.sources.warehouse import (
    Batch,
    ConcurrentWriteError,
    Warehouse,
    cluster_by_month,
    publish_session_view,
)

VISITS = Table("visits", "id BIGINT, day DATE", key=("id",), month_of="day")
NOTES = Table("notes", VISITS.ddl)
JANUARY = dt.date(2015, 1, 31)
FEBRUARY = dt.date(2015, 2, 1)
ROWS = [(1, JANUARY), (2, FEBRUARY), (3, None)]


@pytest.fixture
def visits(spark):
    return create_dataframe(spark, VISITS, ROWS)


def assert_table_rows(warehouse, table, expected):
    assert_same_rows(warehouse.read(table), expected)
    assert_same_rows(warehouse.read_view(table.name), expected)


def test_unwritten_table_is_empty(warehouse):
    assert not warehouse.holds(VISITS)
    assert (warehouse.read(VISITS).schema, warehouse.read(VISITS).count()) == (
        VISITS.schema,
        0,
    )


def test_replace_supports_self_referencing_query(warehouse, visits):
    warehouse.replace({VISITS: visits})
    snapshot_df = warehouse.read(VISITS)
    warehouse.replace({VISITS: snapshot_df.filter("id > 1")})
    assert_table_rows(warehouse, VISITS, ROWS[1:])
    assert_same_rows(snapshot_df, ROWS)


def test_replace_supports_empty_dataframe(warehouse, visits):
    warehouse.replace({VISITS: visits})
    warehouse.replace({VISITS: visits.limit(0)})
    assert warehouse.holds(VISITS)
    assert_table_rows(warehouse, VISITS, [])


def test_append_matches_columns_by_name(spark, warehouse, visits):
    warehouse.append({VISITS: visits})
    warehouse.append(
        {
            VISITS: create_dataframe(
                spark, "extra INT, day DATE, id INT", [(0, JANUARY, 4)]
            )
        }
    )
    assert_table_rows(warehouse, VISITS, [*ROWS, (4, JANUARY)])
    with pytest.raises(AnalysisException):
        warehouse.append({VISITS: visits.drop("day")})


def test_batch_append_is_idempotent_per_feed(warehouse, visits):
    for batch in (
        Batch("till"),
        Batch("till", 1),
        Batch("till"),
        Batch("till", 1),
        Batch("till2"),
    ):
        warehouse.append({NOTES: visits}, batch)
    assert_table_rows(warehouse, NOTES, ROWS * 3)
    assert_same_rows(warehouse.read_feed(NOTES, "till"), ROWS * 2)
    assert_same_rows(warehouse.read_feed(NOTES, "till", 1), ROWS)


def test_replace_month_preserves_other_partitions(spark, warehouse, visits):
    warehouse.replace({VISITS: visits})
    warehouse.append({VISITS: create_dataframe(spark, VISITS, [(4, JANUARY)])})
    february_files = warehouse.read(VISITS, [201502]).inputFiles()
    warehouse.replace(
        {VISITS: create_dataframe(spark, VISITS, [(5, JANUARY)])}, months=[201501]
    )
    assert_table_rows(warehouse, VISITS, [(5, JANUARY), *ROWS[1:]])
    assert warehouse.read(VISITS, [201502]).inputFiles() == february_files
    assert warehouse.months(VISITS) == [0, 201501, 201502]
    assert [part.load_month for part in warehouse.stale_partitions(VISITS)] == [
        201501,
        201501,
    ]


def test_failed_write_publishes_no_tables(warehouse, visits):
    warehouse.replace({NOTES: visits, VISITS: visits})
    failing_df = visits.withColumn(
        "id", when(col("id") < 3, 0).otherwise(raise_error("broken"))
    )
    with pytest.raises(Exception, match="broken"):
        warehouse.replace({NOTES: visits.limit(1), VISITS: failing_df})
    assert_table_rows(warehouse, NOTES, ROWS)
    assert_table_rows(warehouse, VISITS, ROWS)


def test_retry_completes_partially_committed_batch(warehouse, visits):
    changes = {NOTES: visits, VISITS: visits}
    with stopped_before(VISITS):
        warehouse.append(changes, Batch("till"))
    assert warehouse.read(VISITS).isEmpty()
    warehouse.append(changes, Batch("till"))
    assert_table_rows(warehouse, NOTES, ROWS)
    assert_table_rows(warehouse, VISITS, ROWS)


def test_journal_returns_first_result_without_recomputing(warehouse, visits):
    warehouse.journal(NOTES, Batch("till"), lambda: visits)
    assert_same_rows(warehouse.journal(NOTES, Batch("till"), pytest.fail), ROWS)


def test_small_feed_loads_are_compacted(spark, warehouse, visits, monkeypatch):
    monkeypatch.setattr(warehouse_module, "COMPACT_EVERY", 3)
    warehouse.replace({NOTES: visits})
    feed_rows = [(i, JANUARY) for i in range(7)]
    for batch_id, row in enumerate(feed_rows):
        warehouse.append(
            {NOTES: create_dataframe(spark, NOTES, [row])}, Batch("till", batch_id)
        )
    assert_table_rows(warehouse, NOTES, ROWS + feed_rows)
    assert_same_rows(warehouse.read_feed(NOTES, "till"), feed_rows)
    assert_same_rows(warehouse.read_feed(NOTES, "till", 6), feed_rows[6:])
    assert (
        len(
            {
                Path(file).parent
                for file in warehouse.read_feed(NOTES, "till").inputFiles()
            }
        )
        == 3
    )


def test_view_definition_stays_short_with_many_feeds(spark, warehouse, monkeypatch):
    monkeypatch.setattr(warehouse_module, "COMPACT_EVERY", 2)
    feed_rows = [(i, JANUARY) for i in range(9)]
    for row in feed_rows:
        warehouse.append(
            {VISITS: create_dataframe(spark, VISITS, [row])}, Batch(f"day{row[0]}")
        )
    assert_table_rows(warehouse, VISITS, feed_rows)
    assert_same_rows(warehouse.read_feed(VISITS, "day3", 0), feed_rows[3:4])
    (definition,) = spark.sql(
        f"SHOW CREATE TABLE {warehouse.qualified('visits')}"
    ).first()
    assert definition.count("load_id") == 2


def test_retry_recovers_from_interrupted_view_publish(warehouse, visits):
    with stopped_while_publishing(NOTES):
        warehouse.append({NOTES: visits}, Batch("till"))
    assert warehouse.holds(NOTES)
    warehouse.append({NOTES: visits}, Batch("till"))
    assert_table_rows(warehouse, NOTES, ROWS)


def test_reclaim_deletes_only_replaced_and_uncommitted_loads(spark, warehouse, visits):
    visits.write.partitionBy("id").saveAsTable(warehouse.qualified("lorry_loads"))
    warehouse.replace({VISITS: visits, NOTES: visits})
    warehouse.append({NOTES: visits}, Batch("till"))
    with stopped_before(NOTES):
        warehouse.append({NOTES: visits})
    with stopped_while_publishing(VISITS):
        warehouse.replace({VISITS: visits.filter("id = 1")})
    reclaimed = warehouse.reclaim()
    assert set(reclaimed) == {"visits", "notes"} and all(reclaimed.values())
    assert not any(warehouse.reclaim().values())
    for table, expected in ((VISITS, ROWS[:1]), (NOTES, ROWS * 2)):
        assert_table_rows(warehouse, table, expected)
        assert warehouse.rows_in_files(table) == len(expected)
    assert warehouse.read_view("lorry_loads").count() == 3


def test_files_from_another_run_are_listed_but_not_deleted(
    spark, warehouse, visits, monkeypatch
):
    warehouse.replace({NOTES: visits})
    monkeypatch.setattr(warehouse_module, "_THIS_RUN", "next")
    warehouse.replace({NOTES: visits})
    assert (warehouse.reclaim(), warehouse.rows_in_files(NOTES)) == ({"notes": 0}, 6)
    spark.sql(*warehouse.drop_statements())
    assert warehouse.rows_in_files(NOTES) == 3


def test_conflicting_concurrent_write_is_rejected(
    spark, warehouse, visits, monkeypatch
):
    other_writer = Warehouse(spark, warehouse.namespace)
    original_write = warehouse._write

    def write_with_conflict(*args):
        other_writer.append({NOTES: visits})
        return original_write(*args)

    monkeypatch.setattr(warehouse, "_write", write_with_conflict)
    with pytest.raises(ConcurrentWriteError):
        warehouse.append({NOTES: visits.limit(1)})
    assert_table_rows(other_writer, NOTES, ROWS)


def test_another_session_sees_tables_and_redefined_views(spark, warehouse, visits):
    reader = spark.newSession()
    warehouse.replace({VISITS: visits})
    for max_id in (1, 2):
        query = f"SELECT * FROM {warehouse.qualified('visits')} WHERE id <= {max_id}"
        warehouse.publish_view("early", query)
        assert_same_rows(reader.table(warehouse.qualified("early")), ROWS[:max_id])
    warehouse.append({VISITS: visits})
    assert_same_rows(reader.table(warehouse.qualified("early")), ROWS[:2] * 2)


def test_location_allows_special_characters_and_unrelated_files(
    spark, tmp_path, visits
):
    location = tmp_path / "it's here"
    location.mkdir()
    (location / "keep.txt").write_text("kept")
    warehouse = Warehouse(spark, "placed", str(location))
    warehouse.replace({VISITS: visits})
    warehouse.replace({VISITS: visits})
    assert {path.name for path in location.iterdir()} == {"keep.txt", "visits_loads"}


@pytest.mark.parametrize("name", ["", "a-b", "a`; DROP", "a.b"])
def test_invalid_identifiers_are_rejected(spark, name):
    with pytest.raises(ValueError):
        Warehouse(spark, name)
    with pytest.raises(ValueError):
        Batch(name)


def test_clustering_writes_one_file_per_small_month(spark, warehouse):
    day = date_add(lit(JANUARY), (col("id") % 2).cast("int"))
    df = spark.range(0, 100, numPartitions=5).withColumn("day", day)
    warehouse.replace({VISITS: cluster_by_month(df, VISITS)})
    assert len(warehouse.read(VISITS).inputFiles()) == 2


def test_session_view_replaces_existing_view(spark, visits):
    publish_session_view(visits, "latest")
    publish_session_view(visits.filter("id = 1"), "latest")
    assert_same_rows(spark.table("latest"), ROWS[:1])


def test_scratch_path_is_under_checkpoint_dir(spark, tmp_path):
    settings = {"spark.checkpoint.dir": str(tmp_path)}
    session = SimpleNamespace(sparkContext=spark.sparkContext, conf=settings)
    assert Path(urlparse(scratch_path(session, "stage")).path).is_relative_to(tmp_path)


def test_only_staged_files_are_released(spark, visits, tmp_path):
    visits.write.parquet(str(tmp_path / "input"))
    source_df = spark.read.parquet(str(tmp_path / "input"))
    staged_df = restage(source_df, source_df)
    staged_files = [Path(urlparse(file).path) for file in staged_df.inputFiles()]
    restaged_df = restage(staged_df, staged_df)
    release(staged_df, source_df)
    assert staged_files and not any(file.exists() for file in staged_files)
    assert_same_rows(restaged_df, source_df)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}), "stage")
