"""Repair conversations so that user and assistant turns alternate after an optional system turn.

``turn_alignment`` finds the minimum-cost edits. Long conversations are split into runs of turns,
which are aligned in parallel for every possible start and end state. A tree aggregation of the
results then resolves each run's boundary states, giving the same edits as a single-task alignment.
"""

import hashlib
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    get,
    ifnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_extract_all,
    right,
    rpad,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_subtract,
    upper,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tablegate.functions.columns import map_lookup, once
from tablegate.llm import turn_alignment, workers
from tablegate.llm.frames import to_record_batch
from tablegate.llm.turn_alignment import (
    COSTS,
    DOOMED,
    END,
    OTHER_ROLE,
    START,
    TRUNCATION_COST,
)
from tablegate.operators.ordering import (
    total,
    with_window_aggregates,
    with_range_bucket,
)
from tablegate.operators.skew import skew_join, adaptive_join
from tablegate.sources.workspace import materialize, stage

FAULT_TYPES = ("blank", "duplicate", "truncated")

# Alignment is worst-case cubic in the number of turns, and each run is aligned many times.
WHOLE_TURNS = 128
RUN_TURNS = 32
RUNS_PER_NODE = 256

_TURN_SORT_COLUMNS = ["turn", "role", "opening", "digest"]
_PREFIX_CHARS = 200
_ROUTES_TYPE = "array<struct<states: string, cost: bigint>>"
_COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")
_MAX_COUNT = 2**63 - 1
_VALID_TRANSITION_PATTERN = "[sa](?=u)|u(?=a)"


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Compute the minimum-cost edits for turns (conv_id, turn, role, text), dropping other columns.

    Returns one (conv_id, run, was_cut, steps) row per conversation, shuffling its texts once, or
    one row per run if the conversation was split. Each step holds the turn, role and text, their
    ``fault``, the ``edit``, its ``cost`` and the ``new_role``, which is null for a deletion.

    Faults are checked in order: blank (no words), duplicate (same role and text as an earlier
    turn), then truncated (does not end in . ! or ?). Blank and duplicate turns are deleted. Roles
    are compared by first letter. Inserted turns have a null turn number and empty text.

    Turns are sorted by number, nulls first, with ties broken by role, text prefix and digest. A
    null role or text is treated as empty, and a null conv_id as an ordinary key. Repeated rows
    count as duplicates. Texts and conversations may be of any length. Empty input returns no rows.
    """
    workers.prepare(turns.sparkSession)
    filled_cols = (ifnull(name, lit("")).alias(name) for name in ("role", "text"))
    # Wrap the key in a struct so that joins are null-safe, consistent with groupBy.
    rows = turns.select(
        struct("conv_id").alias("key"), col("turn").cast("bigint"), *filled_cols
    )
    long_convs = materialize(
        rows.groupBy("key").count().where(col("count") > WHOLE_TURNS)
    )
    if long_convs.isEmpty():
        return _steps(_as_single_runs(rows), was_cut=False)
    rows = adaptive_join(rows, long_convs, ["key"], "count", keep_unmatched=True)
    unsplit = _as_single_runs(rows.where("count IS NULL"))
    split = _split_into_runs(rows.where("count IS NOT NULL"))
    return _steps(unsplit, was_cut=False).union(_steps(split, was_cut=True))


def repaired_turns(repairs: DataFrame) -> DataFrame:
    """Return the repaired turns (conv_id, role, text), with ``run`` and ``step`` as sort keys."""
    steps = repairs.select("conv_id", "run", posexplode("steps")).where(
        "col.edit != 'D'"
    )
    return steps.selectExpr(
        "conv_id", "run", "pos AS step", "col.new_role AS role", "col.text"
    )


def repair_report(repairs: DataFrame) -> DataFrame:
    """Report the faults, repair cost and repair outcome of each conversation.

    ``gaps`` counts missing turn numbers and ``illegal`` counts invalid role transitions between
    adjacent turns. ``audit`` lists the edits in order, and ``repaired_sha256`` is the digest of the
    repaired "role:text" lines. Runs are summarized without a shuffle. Hashing is sequential, so the
    summaries of a split conversation then stream through one task, which buffers only the audit.
    """
    runs = _summarize_runs(repairs)
    digest = sha2("lines", 256).alias("repaired_sha256")
    unsplit = runs.where("NOT was_cut").select(
        "conv_id", *_COUNT_COLUMNS, "audit", digest
    )
    schema = to_arrow_schema(unsplit.schema)

    def build_reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, summaries in groupby(rows, itemgetter("conv_id")):
            yield to_record_batch([(conv_id, *_combine_summaries(summaries))], schema)

    workers.prepare(repairs.sparkSession)
    split = (
        runs.where("was_cut")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "run")
    )
    return unsplit.union(split.mapInArrow(build_reports, unsplit.schema))


def _summarize_runs(repairs: DataFrame) -> DataFrame:
    """Compute each run's counts, audit string, repaired lines and boundary turns."""
    first = array_min("steps.turn")
    last = array_max("steps.turn")
    n_distinct_turns = size(array_distinct(array_compact("steps.turn")))
    n_missing = ifnull(
        try_subtract(last - (n_distinct_turns - 1), first), lit(_MAX_COUNT)
    )
    # array_join skips nulls, which excludes the roles of inserted turns and lines of deleted turns.
    initials = array_join(
        transform("steps.role", lambda role: rpad(role, 1, OTHER_ROLE)), ""
    )
    lines = transform(
        "steps", lambda step: concat(step["new_role"], lit(":"), step["text"])
    )
    faults = array_join("steps.fault", " ")
    counts = {
        "gaps": when(first.isNull(), 0).otherwise(n_missing),
        **{name: regexp_count(faults, lit(name)) for name in FAULT_TYPES},
        "illegal": length("initials")
        - 1
        - regexp_count("initials", lit(_VALID_TRANSITION_PATTERN)),
        "cost": aggregate("steps.cost", lit(0), lambda acc, cost: acc + cost),
    }
    return repairs.withColumn("initials", initials).select(
        "conv_id",
        "run",
        "was_cut",
        "initials",
        first.alias("first_turn"),
        last.alias("last_turn"),
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
        array_join("steps.edit", "").alias("audit"),
        array_join(lines, "\n").cast("binary").alias("lines"),
    )


def _combine_summaries(summaries: Iterable[dict]) -> tuple:
    """Combine consecutive run summaries into overall counts, an audit string and a digest."""
    counts = Counter()
    audit = bytearray()
    digest = hashlib.sha256()
    last_turn = None
    last_initial = None
    separator = b""
    for run in summaries:
        counts.update({name: run[name] for name in _COUNT_COLUMNS})
        if last_turn is not None:
            counts["gaps"] += max(run["first_turn"] - last_turn - 1, 0)
        if last_initial is not None:
            counts["illegal"] += not re.match(
                _VALID_TRANSITION_PATTERN, last_initial + run["initials"]
            )
        last_turn = run["last_turn"]
        last_initial = run["initials"][-1]
        audit += run["audit"].encode()
        if run["lines"]:
            digest.update(separator + run["lines"])
            separator = b"\n"
    return (
        *(min(counts[name], _MAX_COUNT) for name in _COUNT_COLUMNS),
        audit.decode(),
        digest.hexdigest(),
    )


def _with_tie_breakers(rows: DataFrame) -> DataFrame:
    digest = sha2(concat_ws(":", length("role"), "role", "text"), 256)
    return rows.withColumns(
        {"opening": substring("text", 1, _PREFIX_CHARS), "digest": digest}
    )


def _as_single_runs(rows: DataFrame) -> DataFrame:
    """Collect each conversation into a single run from the start state to the end state."""
    digests = col("turns.digest")

    def flag_duplicate(turn: Column, index: Column) -> Column:
        return turn.withField(
            "is_repeat", array_position(digests, turn["digest"]) <= index
        )

    # Repartition first, since map-side aggregation would not reduce the shuffle size.
    partitioned = rows.withColumn("conv_id", col("key.conv_id")).repartition("conv_id")
    sorted_turns = sort_array(collect_list(struct(*_TURN_SORT_COLUMNS, "text")))
    runs = (
        _with_tie_breakers(partitioned)
        .groupBy("conv_id")
        .agg(sorted_turns.alias("turns"))
    )
    run_cols = {"run": lit(0).cast("bigint"), "states": lit(START + END)}
    return _with_faults_and_shapes(
        runs.withColumn("turns", transform("turns", flag_duplicate))
    ).withColumns(run_cols)


def _split_into_runs(rows: DataFrame) -> DataFrame:
    """Split long conversations into runs and resolve their boundary states.

    Only narrow rows, without the full text, are shuffled to compute positions and states.
    """
    rows = stage(
        _with_tie_breakers(rows).withColumn("copy", monotonically_increasing_id())
    )
    narrow = rows.drop("text")
    sort_cols = [*_TURN_SORT_COLUMNS, "copy"]
    row_key = struct("turn", "copy")
    first_seen = narrow.groupBy("key", "digest").agg(
        F.min(row_key).alias("first"), F.count("*").alias("n")
    )
    flagged = skew_join(narrow, first_seen, ["key", "digest"], "n")
    flagged = materialize(
        flagged.withColumn("is_repeat", col("copy") != col("first.copy"))
    )
    bucketed = with_range_bucket(flagged, ["key", *sort_cols])
    position_agg = {"place": total(lit(1))}
    positions = with_window_aggregates(
        bucketed, ["key"], sort_cols, before=position_agg
    ).select("copy", "place", "is_repeat")

    turn = struct("place", "turn", "role", "text", "is_repeat")
    runs = (
        rows.join(positions, "copy")
        .groupBy("key", expr(f"place DIV {RUN_TURNS} AS run"))
        .agg(
            sort_array(collect_list(turn)).alias("turns"),
            bool_or(col("place") == col("count") - 1).alias("is_last"),
        )
    )
    runs = stage(_with_faults_and_shapes(runs))
    routes = _each(turn_alignment.routes, _ROUTES_TYPE)("shape", "is_last").alias(
        "routes"
    )
    states = _resolve_boundary_states(
        materialize(runs.select("key", "run", "is_last", routes))
    )
    return runs.join(states, ["key", "run"]).withColumn("conv_id", col("key.conv_id"))


def _resolve_boundary_states(runs: DataFrame) -> DataFrame:
    """Resolve each run's start and end ``states`` from the ``routes`` of all runs.

    Consecutive runs are recursively merged into parent nodes until each conversation has one root.
    """

    def merge_routes(tables: list[list[dict]]) -> list[turn_alignment.Route]:
        return turn_alignment.chain_routes(
            [[turn_alignment.Route(**r) for r in table] for table in tables]
        )

    sorted_routes = sort_array(collect_list(struct("run", "routes")))["routes"]
    nodes = materialize(
        runs.groupBy("key", expr(f"run DIV {RUNS_PER_NODE} AS run"))
        .agg(sorted_routes.alias("routes"), bool_or("is_last").alias("is_last"))
        .withColumn("routes", _each(merge_routes, _ROUTES_TYPE)("routes"))
    )
    is_root = (col("run") == 0) & col("is_last")
    resolved = nodes.where(is_root).withColumn("states", lit(START + END))
    if not nodes.where(~is_root).isEmpty():
        resolved = resolved.unionByName(
            nodes.join(_resolve_boundary_states(nodes.where(~is_root)), ["key", "run"])
        )
    route_sql = "filter(routes, r -> concat(left(r.states, 1), right(r.states, 1)) = states)[0].states"
    state_pairs = posexplode(regexp_extract_all(expr(route_sql), lit("(?=(..))."), 1))
    return resolved.select("key", "run", state_pairs).selectExpr(
        "key", f"run * {RUNS_PER_NODE} + pos AS run", "col AS states"
    )


def _with_faults_and_shapes(runs: DataFrame) -> DataFrame:
    """Add each turn's ``fault`` and each run's ``shape``, the compact encoding used to align it."""

    def with_fault(turn: Column) -> Column:
        last_char = right(rtrim(turn["text"], lit(" \t\n\x0b\x0c\r")), lit(1))
        conditions = last_char == "", turn["is_repeat"], ~last_char.isin(".", "!", "?")
        fault = coalesce(*map(when, conditions, FAULT_TYPES)).alias("fault")
        return struct(
            *(turn[name].alias(name) for name in ("turn", "role", "text")), fault
        )

    def encode_turn(turn: Column) -> Column:
        initial = left(turn["role"], lit(1))
        initial = when(initial.isin("s", "u", "a"), initial).otherwise(OTHER_ROLE)
        when_valid = when(turn["fault"].isNull(), initial)
        return when_valid.when(turn["fault"] == "truncated", upper(initial)).otherwise(
            DOOMED
        )

    classified = runs.withColumn("turns", once(transform("turns", with_fault)))
    return classified.withColumn(
        "shape", array_join(transform("turns", encode_turn), "")
    )


def _steps(runs: DataFrame, was_cut: bool) -> DataFrame:
    align_udf = _each(
        lambda shape, states: turn_alignment.edits(shape, *states),
        "array<struct<place: int, edit: string, initial: string>>",
    )

    def build_step(aligned: Column) -> Column:
        turn = get("turns", aligned["place"])
        edit = aligned["edit"]
        assigned_role = map_lookup({"u": "user", "a": "assistant"}, aligned["initial"])
        penalty = when((edit != "D") & (turn["fault"] == "truncated"), TRUNCATION_COST)
        return struct(
            turn["turn"].alias("turn"),
            turn["role"].alias("role"),
            ifnull(turn["text"], lit("")).alias("text"),
            turn["fault"].alias("fault"),
            edit.alias("edit"),
            (map_lookup(COSTS, edit, "int") + penalty.otherwise(0)).alias("cost"),
            when(edit == "K", turn["role"]).otherwise(assigned_role).alias("new_role"),
        )

    steps = transform(align_udf("shape", "states"), build_step).alias("steps")
    return runs.select("conv_id", "run", lit(was_cut).alias("was_cut"), steps)


def _each(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap a row-wise Python function as an Arrow UDF."""
    spark_type = DataType.fromDDL(return_type)

    def apply(*columns: pa.Array) -> pa.Array:
        values = map(func, *(column.to_pylist() for column in columns))
        return pa.array(values, to_arrow_type(spark_type))

    return arrow_udf(apply, spark_type)
