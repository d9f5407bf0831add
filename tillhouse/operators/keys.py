"""Primary and foreign key constraints, which Parquet tables do not enforce natively."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    shiftright,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from tillhouse.operators.bitmaps import (
    build_bitmap,
    subtract_bitmap,
    in_bitmap,
    is_broadcastable,
    prefilter_by_bitmap,
)
from tillhouse.operators.ranges import join_in_ranges
from tillhouse.operators.skew import (
    fits_broadcast,
    select_hot_keys,
    join_parent,
    join_salted,
)
from tillhouse.sources.scratch import stage

NULL_KEY = "null_key"
DUPLICATE_KEY = "duplicate_key"
INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"

# A batch's keys are covered by at most `MAX_RANGES` ranges, split between cells (buckets of
# adjacent keys). Cells start `2**CELL_BITS` wide and widen until there are at most `MAX_CELLS`.
MAX_RANGES = 64
CELL_BITS = 8
MAX_CELLS = 4096


class BatchKeys:
    """A batch's key values and their counts, computed once and reused for lookups and joins."""

    def __init__(self, batch: DataFrame, key: str, identity: str):
        self._key, self._identity = key, identity
        self._values = batch
        self._counts = batch.groupBy(key).count()
        self._hot = []
        self._is_large = not fits_broadcast(batch)
        if self._is_large:
            self._values = self._counts = stage(self._counts)
            self._hot = select_hot_keys(self._counts, key)

    def repeated(self) -> DataFrame:
        """Return the keys that are duplicated within the batch."""
        return self._counts.filter(col("count") > 1).select(self._key)

    def look_up(self, stored: DataFrame) -> DataFrame:
        """Return the rows of a large table whose key occurs in the batch."""
        return semi_join_batch(stored, self._values, self._key)

    def measured(self, parent: DataFrame) -> DataFrame:
        """Stage `parent` if the batch is large, so Spark can size it and broadcast it if small."""
        return stage(parent) if self._is_large else parent

    def attach(self, rows: DataFrame, parent: DataFrame) -> DataFrame:
        """Left join batch rows to `parent`, whose columns are null for unmatched rows."""
        return join_salted(rows, parent, self._key, self._hot, self._identity)

    def attach_flag(
        self, rows: DataFrame, parent: DataFrame, flag_col: str
    ) -> DataFrame:
        """Like `attach`, for a parent with a single boolean per integer key.

        A parent too large to broadcast is encoded as one bitmap per flag value, provided the
        bitmaps are small enough to broadcast instead.
        """
        parent = self.measured(parent)
        if self._is_large and not fits_broadcast(parent):
            bitmaps = stage(build_bitmap(parent, self._key, flag_col))
            if is_broadcastable(bitmaps):
                flagged = rows.join(broadcast(bitmaps), in_bitmap(self._key), "left")
                return flagged.select(*rows.columns, flag_col)
        return self.attach(rows, parent)


def first_per_key(rows: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Deduplicate to the first row per non-null key. `order_by` must be unique within each key.

    Uses an aggregation rather than a window, so duplicates are reduced before the shuffle.
    """
    other_cols = [name for name in rows.columns if name != key and name not in order_by]
    return (
        rows.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(struct(*order_by, *other_cols)).alias("_first"))
        .select(key, "_first.*")
        .select(*rows.columns)
    )


def mark_key_violations(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    carry: Sequence[str] = (),
    stored: DataFrame | None = None,
) -> DataFrame:
    """Add a `reason` column with each row's primary key violation, or null for a valid row.

    A row is a duplicate if its key exists in `stored` or in an earlier row. In the latter case the
    `kept` struct holds the `order_by` and `carry` columns of the first row with that key.

    Only conflicting keys are staged and joined back. They are usually few enough to broadcast, in
    which case the rows are not shuffled and retain their input order. Otherwise, for an integer
    key, only the rows that pass `prefilter_by_bitmap` are shuffled.
    """
    row_struct = struct(*order_by, *carry)
    key_stats = rows.groupBy(key).agg(
        F.min(row_struct).alias("kept"), count("*").alias("_rows")
    )
    if stored is None:
        key_stats = key_stats.withColumn("_taken", lit(False))
    else:
        key_stats = with_exists_flag(
            key_stats, stored.select(key).distinct(), key, "_taken"
        )
    conflicts = stage(
        key_stats.filter(col("_taken") | (col("_rows") > 1)).drop("_rows")
    )

    not_first = col("kept") != row_struct
    reason = when(col(key).isNull(), NULL_KEY).when(
        col("_taken") | not_first, DUPLICATE_KEY
    )
    return _join_sparse_parent(rows, conflicts, key).select(
        *rows.columns,
        reason.alias("reason"),
        when(not_first, col("kept")).alias("kept"),
    )


def enforce_primary_key(
    rows: DataFrame, key: str, order_by: Sequence[str], carry: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Split rows into the first row per key and the rejected rows, with `reason` and `kept`."""
    flagged = mark_key_violations(rows, key, order_by, carry)
    is_valid = col("reason").isNull()
    return flagged.filter(is_valid).select(*rows.columns), flagged.filter(~is_valid)


def with_exists_flag(
    rows: DataFrame, parent: DataFrame, key: str, name: str
) -> DataFrame:
    """Add a boolean column `name`, true if the row's key exists in `parent` (unique on `key`)."""
    lookup = parent.select(key, lit(True).alias(name))
    return rows.join(lookup, key, "left").select(
        *rows.columns, col(name).isNotNull().alias(name)
    )


def split_by_existence(
    rows: DataFrame, parent: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with and without a matching key in `parent`; null keys never match."""
    keys = parent.select(key).distinct().withColumn("_found", lit(True))
    joined = join_parent(rows, keys, key, "left")
    exists = col("_found").isNotNull()
    return joined.filter(exists).select(*rows.columns), joined.filter(~exists).select(
        *rows.columns
    )


def semi_join_batch(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows of a large table whose key occurs in a batch.

    Spark cannot broadcast the batch in an outer or anti join from the batch to the table, but it
    can here, so a small batch costs a scan of its key ranges and no shuffle. Pass the batch as it
    was read or staged: after a join, Spark no longer estimates it as small.

    A larger batch is broadcast as a bitmap. If its keys are too sparse for that, only the rows
    that pass `prefilter_by_bitmap` are shuffled.
    """
    candidates, is_exact = _find_candidate_rows(stored, batch, key)
    return (
        candidates
        if is_exact
        else candidates.join(batch.select(key).distinct(), key, "semi")
    )


def prefilter_by_batch(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return a superset of the `semi_join_batch` result without shuffling the table."""
    return _find_candidate_rows(stored, batch, key)[0]


def join_batch(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Left join a large table to a batch on an integer key.

    If the batch's bitmap can be broadcast, unmatched rows are not shuffled. Otherwise, only the
    rows that pass `prefilter_by_bitmap` are shuffled.
    """
    bitmap = stage(build_bitmap(batch, key))
    modes = ("semi", "anti")
    if fits_broadcast(bitmap) or is_broadcastable(bitmap):
        matched, unmatched = (
            stored.join(broadcast(bitmap), in_bitmap(key), how) for how in modes
        )
        joined = matched.join(batch, key)
    else:
        candidates, unmatched = (
            prefilter_by_bitmap(stored, batch, key, how) for how in modes
        )
        joined = join_in_ranges(candidates, batch, key, "left")
    return joined.unionByName(unmatched, allowMissingColumns=True)


def find_unmatched_rows(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows of a large table whose integer key is null or not in another large table.

    The tables are compared as bitmaps, so no rows are shuffled as long as the difference is small.
    """
    missing_keys = stage(
        subtract_bitmap(build_bitmap(rows, key), build_bitmap(other, key))
    )
    joined = rows.join(missing_keys, in_bitmap(key), "left")
    return joined.filter(isnull(key) | isnotnull("_word")).select(*rows.columns)


def filter_by_key_ranges(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter a large table to a few key ranges that cover all of the batch's keys.

    No matching rows are lost. Ids mostly increase over time and files are sorted by id, so Parquet
    predicate pushdown skips most of the table, even if the batch contains some very old ids.
    """
    ranges = (
        f"`{key}` BETWEEN {low}L AND {high}L"
        for low, high in _covering_ranges(batch, key)
    )
    return stored.filter(" OR ".join(ranges) or "false")


def find_new_rows(batch: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Return the batch rows whose key is not in a large table. Batch keys must be unique."""
    return batch.join(semi_join_batch(stored, batch, key), key, "anti").select(
        *batch.columns
    )


def upsert(stored: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return `stored` merged with `updates`, replacing rows on matching keys and adding the rest."""
    update_keys = updates.select(struct(*key).alias("_changed_key"))
    unchanged = stored.join(update_keys, struct(*key) == col("_changed_key"), "anti")
    return unchanged.unionByName(updates)


def _join_sparse_parent(rows: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Left join to a staged parent that matches only a small fraction of the rows."""
    if fits_broadcast(parent) or not isinstance(
        rows.schema[key].dataType, IntegralType
    ):
        return join_parent(rows, parent, key, "left")
    candidates, unmatched = (
        prefilter_by_bitmap(rows, parent, key, how) for how in ("semi", "anti")
    )
    joined = join_parent(candidates, parent, key, "left", probe=rows)
    return joined.unionByName(unmatched, allowMissingColumns=True)


def _find_candidate_rows(
    stored: DataFrame, batch: DataFrame, key: str
) -> tuple[DataFrame, bool]:
    """Prefilter `stored` without shuffling it; return the candidates and whether they are exact."""
    is_int = all(
        isinstance(rows.schema[key].dataType, IntegralType) for rows in (stored, batch)
    )
    should_prune = is_int and not fits_broadcast(stored)
    pruned = filter_by_key_ranges(stored, batch, key) if should_prune else stored
    if fits_broadcast(batch):
        return pruned.join(batch.select(key), key, "semi"), True
    if not should_prune:
        return pruned, False
    bitmap = stage(build_bitmap(batch, key))
    if fits_broadcast(bitmap) or is_broadcastable(bitmap):
        other_cols = [name for name in stored.columns if name != key]
        return (
            pruned.join(broadcast(bitmap), in_bitmap(key), "semi").select(
                key, *other_cols
            ),
            True,
        )
    return prefilter_by_bitmap(pruned, batch, key), False


def _covering_ranges(batch: DataFrame, key: str) -> list[tuple[int, int]]:
    """Return ranges that cover every value of an integer key, excluding the widest gaps."""
    keys = batch.select(col(key).cast("bigint")).dropna()
    for bits in range(CELL_BITS, 64, 6):
        cell_bounds = keys.groupBy(shiftright(key, bits)).agg(F.min(key), F.max(key))
        cells = sorted(row[1:] for row in cell_bounds.limit(MAX_CELLS + 1).collect())
        if len(cells) <= MAX_CELLS:
            break
    gaps = sorted((cells[i][0] - cells[i - 1][1], i) for i in range(1, len(cells)))
    splits = sorted(
        i for width, i in gaps[::-1][: MAX_RANGES - 1] if width > 2**CELL_BITS
    )
    spans = zip([0, *splits], [*splits, len(cells)]) if cells else ()
    return [(cells[start][0], cells[stop - 1][1]) for start, stop in spans]
