"""Warehouse tables in a Spark catalog namespace, updated with a write-then-publish protocol.

Every write inserts a new `load_id` partition into the Parquet table `<name>_loads`. Only after the
write completes is the load added to the manifest (a table property) and to the view `<name>`, which
selects the current loads. As a result, partial writes are never visible, a DataFrame reads a
consistent snapshot, and a table can be overwritten by a query over itself.

Replaced loads are retained until `Warehouse.reclaim` is called. Each table supports one writer at
a time.
"""

import json
import logging
import re
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from dataclasses import astuple, dataclass, field
from functools import cache
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType

from tillhouse.functions.dates import NULL_MONTH_KEY, month_key_from_date
from tillhouse.operators.ranges import repartition_into_ranges, cluster_by_key
from tillhouse.operators.skew import fits_broadcast
from tillhouse.schemas import Table
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import get_folder_size, scratch_path

logger = logging.getLogger(__name__)

# Once a tier has this many appended loads, they are compacted into one load in the next tier.
COMPACT_EVERY = 50

# Identify the batch that wrote each row; null for bulk loads.
LINEAGE_COLUMNS = ("load_feed", "load_batch")

_MANIFEST_PROPERTY = "tillhouse.published"
_EMPTY_MANIFEST_JSON = "[[], [], {}]"
_ALL_MONTHS = "all"

# Suffix of every load id written by this process.
_THIS_RUN = uuid4().hex[:12]


class ConcurrentWriteError(Exception):
    """Another job published a table while this one was writing it."""


class TableNotFoundError(LookupError):
    """A required table does not exist in the warehouse."""


class BatchConflictError(Exception):
    """New rows arrived under the feed name and number of an already committed batch."""


@dataclass(frozen=True)
class Batch:
    """A numbered batch of a named feed. A table commits each batch once, in ascending order.

    A feed is bound to the `stream` that numbers it, because another stream would restart from 0.
    """

    feed: str
    number: int = 0
    stream: str = field(default="", repr=False)

    def __post_init__(self):
        _validate_identifier(self.feed)


class Partition(NamedTuple):
    """One month of one load. A batch's load id is prefixed with its feed and number."""

    load_id: str
    load_month: int

    @property
    def tier(self) -> int | None:
        """The number of times these appended rows have been compacted; None for a bulk load."""
        tier_match = re.match(r"tier\.(\d+)-", self.load_id)
        return int(tier_match[1]) if tier_match else 0 if "-" in self.load_id else None


class _TableManifest(NamedTuple):
    """A table's current partitions, its last committed batch per feed, and for each month
    the last load that modified it other than by appending a batch."""

    partitions: list[Partition]
    feeds: dict[str, Batch]
    rewrites: dict[str, str]

    def has_taken(self, batch: Batch | None) -> bool:
        last_batch = batch and self.feeds.get(batch.feed)
        if last_batch and last_batch.stream != batch.stream:
            raise BatchConflictError(
                f"The feed {batch.feed} belongs to another checkpoint; name a new one."
            )
        return bool(last_batch) and batch.number <= last_batch.number


class Warehouse:
    """The tables and views of one namespace, which is created if it does not exist."""

    def __init__(
        self, spark: SparkSession, namespace: str, location: str | None = None
    ):
        self.spark = spark
        self.namespace = _validate_identifier(namespace)
        location_clause = f"LOCATION {_quote_sql_string(location)}" if location else ""
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` {location_clause}")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse whose files last as long as the application."""
        return cls(spark, f"scratch_{uuid4().hex}", scratch_path(spark, "warehouse"))

    def qualified(self, name: str) -> str:
        """Return the namespace-qualified SQL name of a table or view."""
        return f"`{self.namespace}`.`{_validate_identifier(name)}`"

    def holds(self, table: Table) -> bool:
        """Return whether the table has been published, even if it is empty."""
        view_exists = self.spark.catalog.tableExists(self.qualified(table.name))
        return view_exists or any(self._published(table))

    def require(self, *tables: Table) -> None:
        """Raise `TableNotFoundError` unless all tables have been published."""
        if missing := [table.name for table in tables if not self.holds(table)]:
            raise TableNotFoundError(
                f"{self.namespace} has no table {', '.join(missing)}."
            )

    def has_taken(self, table: Table, batch: Batch) -> bool:
        """Return whether the batch is already committed to the table."""
        return self._published(table).has_taken(batch)

    def latest_batches(self, table: Table) -> set[Batch]:
        """Return the table's last committed batch for each feed."""
        return set(self._published(table).feeds.values())

    def months(self, table: Table) -> list[int]:
        """Return the months, as `yyyyMM`, in which a month-partitioned table has rows."""
        return sorted({part.load_month for part in self._published(table).partitions})

    def read(
        self,
        table: Table,
        months: Collection[int] | None = None,
        with_origin: bool = False,
    ) -> DataFrame:
        """Read the current snapshot, optionally limited to `months`; empty if never written."""
        return self._select(
            table, lambda p: months is None or p.load_month in months, with_origin
        )

    def read_feed(
        self, table: Table, feed: str, number: int | None = None
    ) -> DataFrame:
        """Read the rows appended to the table by a feed, or by one of its batches."""
        prefix = f"{feed}-" if number is None else f"{feed}-{number}-"
        rows = self._select(
            table, lambda p: p.tier or p.load_id.startswith(prefix), True
        )
        in_batch = lit(True) if number is None else col("load_batch") == number
        return rows.filter((col("load_feed") == feed) & in_batch).drop(*LINEAGE_COLUMNS)

    def read_last_append(self, table: Table) -> DataFrame | None:
        """Read the table's latest load if it was appended to earlier ones; else return None."""
        partitions = self._published(table).partitions
        if not partitions or partitions[-1].load_id == partitions[0].load_id:
            return None
        return self._select(table, lambda part: part.load_id == partitions[-1].load_id)

    def read_view(self, name: str) -> DataFrame:
        """Read a published view."""
        return self.spark.table(self.qualified(name))

    def replace(
        self,
        changes: Mapping[Table, DataFrame],
        batch: Batch | None = None,
        months: Collection[int] | None = None,
        includes: Collection[Batch] = (),
    ) -> None:
        """Overwrite each table, or only the given months, unless it already committed the batch.

        Columns are matched by name. The tables are written concurrently and then published in
        the order given. `includes` lists earlier batches already contained in the new rows, so
        that a table rebuilt from another one does not apply them twice.
        """

        def is_replaced(part: Partition) -> bool:
            return months is None or part.load_month in months

        rewritten_months = [_ALL_MONTHS] if months is None else months
        self._change(changes, is_replaced, batch, includes, rewritten_months)

    def rewrite(
        self,
        table: Table,
        months: Collection[int],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Overwrite existing months with `transform(rows)`, which must preserve the rows' dates.

        Each month is written to a static partition, which avoids a sort or shuffle.
        All months are published together.
        """
        manifest = self._published(table)
        load_id = _new_load_id()
        self._create(table)
        for month in months:
            rows = _with_lineage_schema(table).conform(
                transform(self.read(table, [month], with_origin=True))
            )
            self._insert(
                table,
                rows,
                f"load_id = {_quote_sql_string(load_id)}, load_month = {month}",
            )
        self._require_unchanged(table, manifest)
        retained_partitions = [
            part for part in manifest.partitions if part.load_month not in months
        ]
        new_partitions = [Partition(load_id, month) for month in months]
        rewrites = manifest.rewrites | dict.fromkeys(map(str, months), load_id)
        self._publish(
            table,
            _TableManifest(
                retained_partitions + new_partitions, manifest.feeds, rewrites
            ),
        )
        logger.info("%s.%s took load %s", self.namespace, table.name, load_id)

    def append(
        self, changes: Mapping[Table, DataFrame], batch: Batch | None = None
    ) -> None:
        """Append rows to each table. Like `replace`, but retains all existing rows."""
        rewritten_months = [] if batch else [_ALL_MONTHS]
        manifests = self._change(
            changes, lambda part: False, batch, (), rewritten_months, label="tier.0-"
        )
        for table, manifest in manifests.items():
            self._compact(table, manifest)

    def clear(self, table: Table, mark: Batch | None = None) -> None:
        """Publish an empty table with `mark`, if given, as its only committed batch."""
        self._create(table)
        feeds = {mark.feed: mark} if mark else {}
        self._publish(table, _TableManifest([], feeds, {_ALL_MONTHS: _new_load_id()}))

    def forget_feeds(self, table: Table) -> None:
        """Reset the table's committed batches so they can be applied again, retaining its rows."""
        self._publish(table, self._published(table)._replace(feeds={}))

    def follow(
        self,
        target: Table,
        source: Table,
        update: Callable[[DataFrame, list[int] | None], DataFrame],
    ) -> None:
        """Refresh `target` if `source` has changed since the last refresh.

        `target` is overwritten with `update(rows, rewritten_months)`. `rewritten_months` lists the
        source months that were overwritten, or is None for all. `rows` contains those months and
        the batches appended to the others, with lineage columns.
        """
        source_manifest = self._published(source)
        target_manifest = self._published(target)
        if (source_manifest.feeds, source_manifest.rewrites) == (
            target_manifest.feeds,
            target_manifest.rewrites,
        ):
            return self._publish(target, target_manifest)
        changed_months = [
            month
            for month, _ in source_manifest.rewrites.items()
            - target_manifest.rewrites.items()
        ]
        rewritten_months = (
            None if _ALL_MONTHS in changed_months else list(map(int, changed_months))
        )
        rows = self.read(source, rewritten_months, with_origin=True)
        if rewritten_months is not None:
            rows = rows.union(
                self._appended_since(source, target_manifest.feeds, rewritten_months)
            )
        new_partitions = self._write(
            target, _add_lineage_columns(update(rows, rewritten_months)), _new_load_id()
        )
        self._publish(target, source_manifest._replace(partitions=new_partitions))

    def journal(
        self, table: Table, batch: Batch, build_rows: Callable[[], DataFrame]
    ) -> DataFrame:
        """Write the result of `build_rows` once per batch and return the stored rows.

        A job that derives all its other writes from the result is safe to retry: it reuses the
        first attempt's result instead of validating the batch against rows it already wrote.
        """
        if not self.has_taken(table, batch):
            self.append({table: build_rows()}, batch)
        return self.read_feed(table, batch.feed, batch.number)

    def publish_view(self, name: str, query: str) -> None:
        """Create a view, or alter it in place so that it stays available to readers."""
        view = self.qualified(name)
        command = "ALTER" if self.spark.catalog.tableExists(view) else "CREATE"
        self.spark.sql(f"{command} VIEW {view} AS {query}")

    def stale_partitions(self, table: Table) -> list[Partition]:
        """Return the partitions that were replaced or never published."""
        return sorted(set(self._list(table)) - set(self._published(table).partitions))

    def reclaim(self) -> dict[str, int]:
        """Drop the stale partitions written by this run; return the bytes freed by table name.

        Call only when no job is writing and no previously read DataFrame is still needed.
        Files from other runs are never deleted here; use `drop_statements` to clean those up.
        """
        bytes_freed = {}
        for table in self._tables():
            run_partitions = [
                p
                for p in self._unread_partitions(table)
                if p.load_id.endswith(_THIS_RUN)
            ]
            bytes_freed[table.name] = 0
            if run_partitions:
                folder = self._folder(table)
                size_before = get_folder_size(self.spark, folder)
                self.spark.sql(self._drop_statement(table, run_partitions))
                bytes_freed[table.name] = size_before - get_folder_size(
                    self.spark, folder
                )
        return bytes_freed

    def drop_statements(self) -> list[str]:
        """Return SQL that drops all stale partitions. Run it only when they have no readers."""
        stale = {table: self._unread_partitions(table) for table in self._tables()}
        return [
            self._drop_statement(table, parts)
            for table, parts in stale.items()
            if parts
        ]

    def rows_in_files(self, table: Table) -> int:
        """Count the rows in all files under the table's folder, including stale partitions."""
        reader = self.spark.read.schema(table.ddl).option("recursiveFileLookup", True)
        return reader.parquet(self._folder(table)).count()

    def _change(
        self,
        changes: Mapping[Table, DataFrame],
        is_replaced: Callable[[Partition], bool],
        batch: Batch | None = None,
        includes: Collection[Batch] = (),
        rewritten_months: Collection[int | str] = (),
        label: str = "",
    ) -> dict[Table, _TableManifest]:
        load_id = _new_load_id(f"{batch.feed}-{batch.number}-" if batch else label)
        manifests = {table: self._published(table) for table in changes}
        pending_changes = {
            table: rows
            for table, rows in changes.items()
            if not manifests[table].has_taken(batch)
        }
        new_partitions = run_concurrently(
            lambda table, rows: self._write(
                table, _add_lineage_columns(rows, batch), load_id
            ),
            pending_changes,
        )
        for table, manifest in manifests.items():
            self._require_unchanged(table, manifest)
            if table in new_partitions:
                manifests[table] = _TableManifest(
                    [part for part in manifest.partitions if not is_replaced(part)]
                    + new_partitions[table],
                    manifest.feeds | {b.feed: b for b in (*includes, batch) if b},
                    manifest.rewrites
                    | dict.fromkeys(map(str, rewritten_months), load_id),
                )
            self._publish(table, manifests[table])
            outcome = (
                f"took load {load_id}"
                if table in new_partitions
                else f"had {batch} already"
            )
            logger.info("%s.%s %s", self.namespace, table.name, outcome)
        return manifests

    def _require_unchanged(self, table: Table, manifest: _TableManifest) -> None:
        if self._published(table) != manifest:
            raise ConcurrentWriteError(
                f"{self.namespace}.{table.name} was changed by another job."
            )

    def _compact(self, table: Table, manifest: _TableManifest) -> None:
        """Compact full tiers so that the load count grows logarithmically with the batch count."""
        loads_by_tier = defaultdict(set)
        for part in manifest.partitions:
            loads_by_tier[part.tier].add(part.load_id)
        full_tiers = [
            t
            for t, ids in loads_by_tier.items()
            if t is not None and len(ids) >= COMPACT_EVERY
        ]
        if not full_tiers:
            return

        def should_compact(part: Partition) -> bool:
            return part.tier == full_tiers[0]

        rows = self._select(table, should_compact, with_origin=True)
        rows = cluster_by_month(rows, table) if table.month_of else rows
        new_manifests = self._change(
            {table: rows}, should_compact, label=f"tier.{full_tiers[0] + 1}-"
        )
        self._compact(table, new_manifests[table])

    def _appended_since(
        self,
        table: Table,
        processed: Mapping[str, Batch],
        excluded_months: Collection[int],
    ) -> DataFrame:
        new_batches = self.latest_batches(table) - set(processed.values())
        feed_offsets = {
            b.feed: processed[b.feed].number if b.feed in processed else -1
            for b in new_batches
        }

        def may_contain_new_rows(part: Partition) -> bool:
            is_candidate = part.tier or part.load_id.split("-")[0] in feed_offsets
            return is_candidate and part.load_month not in excluded_months

        predicates = (
            f"load_feed = '{feed}' AND load_batch > {offset}"
            for feed, offset in feed_offsets.items()
        )
        return self._select(table, may_contain_new_rows, True).filter(
            " OR ".join(predicates) or "false"
        )

    def _storage(self, table: Table) -> str:
        return self.qualified(f"{table.name}_loads")

    def _folder(self, table: Table) -> str:
        details = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self._storage(table)}"
        ).collect()
        return {row.col_name: row.data_type for row in details}["Location"]

    def _tables(self) -> list[Table]:
        """List the warehouse-managed tables in the namespace, with their stored schemas."""
        table_rows = self.spark.sql(
            f"SHOW TABLES IN `{self.namespace}` LIKE '*_loads'"
        ).collect()
        tables = []
        for name in (row.tableName for row in table_rows if not row.isTemporary):
            if _MANIFEST_PROPERTY in self._properties(self.qualified(name)):
                rows = self.spark.table(self.qualified(name)).drop(
                    *LINEAGE_COLUMNS, *Partition._fields
                )
                tables.append(Table(name.removesuffix("_loads"), rows.schema.toDDL()))
        return tables

    def _unread_partitions(self, table: Table) -> list[Partition]:
        """Return stale partitions, republishing the view in case a failure left it reading them."""
        stale = self.stale_partitions(table)
        manifest = self._published(table)
        if stale and any(manifest):
            self._publish(table, manifest)
        return stale

    def _drop_statement(self, table: Table, partitions: list[Partition]) -> str:
        specs = ", ".join(
            f"PARTITION (load_id = {_quote_sql_string(load_id)}, load_month = {month})"
            for load_id, month in partitions
        )
        return f"ALTER TABLE {self._storage(table)} DROP IF EXISTS {specs}"

    def _select(
        self,
        table: Table,
        partition_filter: Callable[[Partition], bool],
        with_origin: bool = False,
    ) -> DataFrame:
        if with_origin:
            table = _with_lineage_schema(table)
        partitions = list(filter(partition_filter, self._published(table).partitions))
        if partitions:
            return self.spark.sql(self._query(table, partitions))
        null_columns = ", ".join(f"NULL AS `{name}`" for name in table.columns)
        return table.conform(self.spark.sql(f"SELECT {null_columns} LIMIT 0"))

    def _query(self, table: Table, partitions: list[Partition]) -> str:
        months_by_load: dict[str, list[str]] = {}
        for load_id, month in partitions:
            months_by_load.setdefault(load_id, []).append(str(month))
        predicate = " OR ".join(
            f"load_id = {_quote_sql_string(load_id)} AND load_month IN ({', '.join(months)})"
            for load_id, months in months_by_load.items()
        )
        columns = ", ".join(f"`{name}`" for name in table.columns)
        return (
            f"SELECT {columns} FROM {self._storage(table)} WHERE {predicate or 'false'}"
        )

    def _create(self, table: Table) -> None:
        # BIGINT columns tend to have high cardinality, so dictionary encoding only slows the write.
        options = ", ".join(
            f"'parquet.enable.dictionary#{column.name}' = '{column.dataType != LongType()}'"
            for column in table.schema
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._storage(table)} "
            f"({_with_lineage_schema(table).ddl}, load_id STRING, load_month INT) "
            f"USING parquet OPTIONS ('compression' = 'zstd', {options}) "
            "PARTITIONED BY (load_id, load_month) "
            f"TBLPROPERTIES ('{_MANIFEST_PROPERTY}' = '{_EMPTY_MANIFEST_JSON}')"
        )

    def _write(self, table: Table, rows: DataFrame, load_id: str) -> list[Partition]:
        self._create(table)
        load_spec = f"load_id = {_quote_sql_string(load_id)}"
        # Spark sorts the rows by every dynamic partition column, so prefer static values.
        rows = _with_lineage_schema(table).conform(rows)
        month_spec = f"load_month = {NULL_MONTH_KEY}"
        if table.month_of:
            rows = rows.withColumn("month", month_key_from_date(table.month_of))
            month_spec = "load_month"
        elif table.sorted_by and fits_broadcast(rows):
            rows = rows.sortWithinPartitions(table.sorted_by)
        elif table.sorted_by:
            rows = cluster_by_key(rows, table.sorted_by)
        self._insert(table, rows, f"{load_spec}, {month_spec}")
        return self._list(table, f"PARTITION ({load_spec})")

    def _insert(self, table: Table, rows: DataFrame, partition_spec: str) -> None:
        insert_clause = (
            f"INSERT INTO {self._storage(table)} PARTITION ({partition_spec})"
        )
        rows.sparkSession.sql(insert_clause + " SELECT * FROM {rows}", rows=rows)

    def _list(self, table: Table, spec: str = "") -> list[Partition]:
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self._storage(table)} {spec}"
        ).collect()
        matches = (
            re.fullmatch(r"load_id=(.+)/load_month=(.+)", row.partition)
            for row in partition_rows
        )
        return [Partition(match[1], int(match[2])) for match in matches]

    def _properties(self, storage_table: str) -> dict[str, str]:
        if not self.spark.catalog.tableExists(storage_table):
            return {}
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {storage_table}").collect())

    def _published(self, table: Table) -> _TableManifest:
        manifest_json = self._properties(self._storage(table)).get(
            _MANIFEST_PROPERTY, _EMPTY_MANIFEST_JSON
        )
        partitions, batches, rewrites = json.loads(manifest_json)
        feeds = {batch[0]: Batch(*batch) for batch in batches}
        return _TableManifest(
            [Partition(*part) for part in partitions], feeds, rewrites
        )

    def _publish(self, table: Table, manifest: _TableManifest) -> None:
        payload = [
            manifest.partitions,
            list(map(astuple, manifest.feeds.values())),
            manifest.rewrites,
        ]
        storage_table = self._storage(table)
        value = _quote_sql_string(json.dumps(payload))
        self.spark.sql(
            f"ALTER TABLE {storage_table} SET TBLPROPERTIES ('{_MANIFEST_PROPERTY}' = {value})"
        )
        self.publish_view(table.name, self._query(table, manifest.partitions))


def cluster_by_month(
    rows: DataFrame, table: Table, probe: DataFrame | None = None
) -> DataFrame:
    """Range-partition a table's rows evenly by its date column and then its key.

    This writes few files per month while still spreading a skewed day across many tasks.

    The writer sorts each range including any columns joined on later. In that case pass `probe`,
    a cheap-to-count DataFrame with a similar row count, so that the sort fits in memory.
    """
    estimated_rows = probe.count() if probe and not fits_broadcast(probe) else 0
    return repartition_into_ranges(
        rows, list(dict.fromkeys([table.month_of, *table.key])), estimated_rows
    )


def publish_session_view(rows: DataFrame, name: str) -> DataFrame:
    """Create or replace a session-scoped temporary view and return a DataFrame that reads it."""
    rows.createOrReplaceTempView(name)
    return rows.sparkSession.table(name)


def _new_load_id(label: str = "") -> str:
    return f"{label}{uuid4().hex[:8]}{_THIS_RUN}"


@cache
def _with_lineage_schema(table: Table) -> Table:
    return Table(table.name, f"{table.ddl}, load_feed STRING, load_batch BIGINT")


def _add_lineage_columns(rows: DataFrame, batch: Batch | None = None) -> DataFrame:
    """Add the batch's lineage columns, unless the rows already have them."""
    if "load_feed" in rows.columns:
        return rows
    lineage = (batch.feed, batch.number) if batch else (None, None)
    return rows.withColumns(dict(zip(LINEAGE_COLUMNS, map(lit, lineage))))


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(f"{name!r} must consist of letters, digits and underscores.")
    return name


def _quote_sql_string(text: str) -> str:
    escaped = str(text).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
