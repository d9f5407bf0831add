"""Link tool calls in chat logs to their results and dependencies.

Messages are sorted by `position`, a path that initially holds only the message's own turn. A call
logged before one of its dependencies takes that dependency's path with its own step appended, so it
sorts directly after it. Iterating to a fixed point gives a topological order that leaves a valid
log unchanged. The number of passes equals the number of calls in the longest out-of-order chain.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from tillhouse.sources.scratch import release, restage, stage

_LAST_TURN = 2**63 - 1


def logged_position() -> Column:
    """Return the sort key for the original log order: turn (nulls last), then call id."""
    turn = coalesce("turn", lit(_LAST_TURN))
    return array(struct(turn.alias("turn"), "call_id"))


def call_key(call_id: Column) -> Column:
    """Build a call's join key. Using a struct lets it match even when `conv_id` is null."""
    return struct("conv_id", call_id.alias("call_id"))


def link_calls(messages: DataFrame) -> DataFrame:
    """Aggregate messages with `call_id`, `is_call` and `is_result` into one row per call `key`.

    Each row has `n_calls`, `n_results`, `called_tool` and the `position` of its messages, which is
    null if there is no call. `cyclic` flags calls in or downstream of a dependency cycle; these keep
    their logged position. `dangling` flags calls that depend on an id that was never called.
    """
    key = call_key(col("call_id")).alias("key")
    is_call = col("is_call")
    links = stage(
        messages.groupBy(key).agg(
            count_if(is_call).alias("n_calls"),
            count_if("is_result").alias("n_results"),
            F.min(when(is_call, col("tool"))).alias("called_tool"),
            F.min(when(is_call, logged_position())).alias("logged"),
        )
    )
    calls = links.filter("n_calls > 0").select("key", "logged")
    dependencies = messages.filter(is_call).select(
        key, "conv_id", explode("depends_on").alias("id")
    )
    edges = stage(
        dependencies.select("key", call_key(col("id")).alias("needed"))
        .distinct()
        .join(calls.toDF("needed", "needed_at"), "needed", "left")
        .join(calls, "key")
    )
    dangling = edges.filter(isnull("needed_at")).select(
        "key", lit(True).alias("dangling")
    )
    return (
        links.join(_find_reordered_calls(edges), "key", "left")
        .join(dangling.distinct(), "key", "left")
        .withColumn(
            "position", coalesce(when(~col("cyclic"), col("position")), "logged")
        )
        .drop("logged")
    )


def _find_reordered_calls(edges: DataFrame) -> DataFrame:
    """Return `key`, `cyclic` and `position` for calls whose logged order violates a dependency."""
    state = struct("cyclic", "position")
    reordered = updates = stage(
        _resolve_dependency_positions(edges.withColumn("behind_cycle", lit(False)))
    )
    while not updates.isEmpty():
        updated_deps = updates.toDF("needed", "behind_cycle", "needed_at")
        propagated = _resolve_dependency_positions(
            edges.drop("needed_at").join(updated_deps, "needed")
        )
        candidates = propagated.join(
            reordered.select("key", state.alias("known")), "key", "left"
        )
        needs_update = isnull("known") | (~col("known.cyclic") & (state > col("known")))
        previous_updates = updates
        updates = stage(candidates.filter(needs_update).drop("known"))
        if previous_updates is not reordered:
            release(previous_updates)
        if not updates.isEmpty():
            reordered = restage(
                reordered.join(updates, "key", "anti").union(updates), reordered
            )
    return reordered


def _resolve_dependency_positions(edges: DataFrame) -> DataFrame:
    """Move each out-of-order call after its last dependency. A path through itself is a cycle."""
    is_cyclic = col("behind_cycle") | arrays_overlap("needed_at", "logged")
    state = struct(
        is_cyclic.alias("cyclic"), concat("needed_at", "logged").alias("position")
    )
    violations = edges.filter(col("behind_cycle") | (col("needed_at") >= col("logged")))
    return (
        violations.groupBy("key")
        .agg(F.max(state).alias("state"))
        .select("key", "state.*")
    )
