"""User-defined keyed reduces and aggregates, run in parallel on Arrow batches.

Both follow the usual shape of a streaming engine's user functions:

* a keyed reduce folds a key's rows in arrival order and emits the running value
  after every row;
* an aggregate function has create, add, merge and result, and runs per key and
  (optionally) per tumbling window.

Neither gathers a key's rows in one task.  The aggregate adds rows into partial
accumulators inside each input task and merges at most one partial per task and key.
The reduce range-partitions rows on (key, order), so a busy key spans many tasks;
each task folds its share, and ``combine`` continues a task's running values from
the value the earlier tasks reached.

User functions see rows as dicts of plain Python values: NULL is None, and whole numbers
keep all their digits.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_PID = "_reduce_part"


def _batch(rows: list[dict], schema: StructType) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=to_arrow_schema(schema))


def keyed_reduce(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    reduce: Callable[[dict, dict], dict],
    combine: Callable[[dict, dict], dict],
    value_schema: StructType | str,
    lift: Callable[[dict], dict] | None = None,
    carry_columns: list[str] | None = None,
    before: DataFrame | None = None,
) -> DataFrame:
    """Per row, the running value of ``reduce`` over its key's rows up to it.

    ``before`` holds values that keys have reached already (``keys`` and the value fields,
    a row per key); their rows continue from there.

    ``lift(row)`` makes the value of a key's first row (default: the row itself, as
    a dict of the value fields); ``reduce(value, row)`` applies the next row.
    ``combine(before, local)`` turns ``local`` -- a running value computed from a
    later stretch of the key's rows alone -- into the running value over all rows;
    it must hold that combine(a, fold(rows)) equals fold over a followed by rows.
    ``value_schema`` names the value fields.  The output keeps ``keys``, ``order``
    and ``carry_columns`` of each row, followed by the value fields.

    Rows are range-partitioned on (keys, order) and checkpointed.  A first pass folds
    each task's stretch of every key and keeps only its last value; ``combine`` turns
    those into the value each task starts from (one small row per task and key); a
    second pass folds again from that start and emits every row.
    """
    schema = StructType.fromDDL(value_schema) if isinstance(value_schema, str) else value_schema
    fields = [f.name for f in schema.fields]
    carry_columns = carry_columns or []
    row_cols = list(dict.fromkeys([*keys, *order, *carry_columns, *[c for c in df.columns if c not in keys]]))
    lift = lift or (lambda row: {f: row.get(f) for f in fields})
    out_keep = [*keys, *order, *carry_columns]

    # Range partitioning splits a busy key over tasks; the checkpoint fixes the split.
    ranged = df.select(*row_cols).orderBy(*keys, *order).withColumn(_PID, F.spark_partition_id()).checkpoint(eager=True)
    finals_schema = StructType([ranged.schema[c] for c in [_PID, *keys]] + list(schema.fields))

    def fold_finals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: Any = None
        value: dict | None = None
        out = []
        for batch in batches:
            for row in batch.to_pylist():
                group = (row[_PID], *[row[k] for k in keys])
                if group != current:
                    if current is not None:
                        out.append({**dict(zip([_PID, *keys], current)), **value})
                    current, value = group, lift(row)
                else:
                    value = reduce(value, row)
        if current is not None:
            out.append({**dict(zip([_PID, *keys], current)), **value})
        yield _batch(out, finals_schema)

    finals = ranged.mapInArrow(fold_finals, finals_schema)

    def carries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each row holds one key's last values, one per task; a task starts from the
        # combination of all earlier tasks' values.
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                before = row["_before"]
                for part in sorted(row["_parts"], key=lambda p: p[_PID]):
                    if before is not None:
                        out.append({**{k: row[k] for k in keys}, _PID: part[_PID], **before})
                    local_last = {f: part[f] for f in fields}
                    before = local_last if before is None else combine(before, local_last)
            yield _batch(out, finals_schema)

    # At most one row per task for each key, so each list stays small.
    per_key = finals.groupBy(*keys).agg(F.collect_list(F.struct(_PID, *fields)).alias("_parts"))
    # Small (one row per task and key) and read twice: by the size check and the join.
    if before is None:
        per_key = per_key.withColumn("_before", F.lit(None).cast(schema))
    else:
        reached = before.select(*[F.col(k).alias(f"_b_{k}") for k in keys], F.struct(*fields).alias("_before"))
        same_key = [F.col(k).eqNullSafe(F.col(f"_b_{k}")) for k in keys]
        per_key = per_key.join(reached, same_key, "left").select(*keys, "_parts", "_before")
    starts = per_key.mapInArrow(carries, finals_schema).select(
        F.col(_PID).alias("_c_pid"), *[F.col(k).alias(f"_c_{i}") for i, k in enumerate(keys)],
        F.struct(*fields).alias("_start"),
    ).checkpoint(eager=True)
    from flowtally.operators.enrich import fits_broadcast

    if fits_broadcast(starts):
        starts = F.broadcast(starts)
    cond = [F.col(_PID) == F.col("_c_pid")] + [F.col(k).eqNullSafe(F.col(f"_c_{i}")) for i, k in enumerate(keys)]
    joined = ranged.join(starts, cond, "left").select(*row_cols, _PID, "_start").sortWithinPartitions(
        _PID, *keys, *order
    )
    result_schema = StructType([ranged.schema[c] for c in out_keep] + list(schema.fields))

    def fold_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: Any = None
        value: dict | None = None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                group = (row[_PID], *[row[k] for k in keys])
                if group != current:
                    start = row["_start"]
                    current = group
                    value = lift(row) if start is None else reduce(start, row)
                else:
                    value = reduce(value, row)
                out.append({**{c: row[c] for c in out_keep}, **value})
            yield _batch(out, result_schema)

    return joined.mapInArrow(fold_rows, result_schema)


def custom_aggregate(
    df: DataFrame,
    keys: list[str],
    create: Callable[[], Any],
    add: Callable[[Any, dict], Any],
    merge: Callable[[Any, Any], Any],
    result: Callable[[Any], dict],
    result_schema: StructType | str,
    time_column: str | None = None,
    window: str | None = None,
) -> DataFrame:
    """``result`` of the accumulator per key (and per tumbling ``window`` of
    ``time_column``, giving window_start).

    Rows are added into one accumulator per (key, window) inside each input task;
    accumulators travel pickled and are merged per group, so a group costs at most
    one accumulator per task.
    """
    schema = StructType.fromDDL(result_schema) if isinstance(result_schema, str) else result_schema
    rows = df
    group = list(keys)
    if window:
        rows = rows.withColumn("window_start", F.window(time_column, window).start)
        group.append("window_start")
    partial_schema = StructType([rows.schema[c] for c in group]).add("_acc", "binary")

    def partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accs: dict = {}
        for batch in batches:
            for row in batch.to_pylist():
                key = tuple(row[c] for c in group)
                accs[key] = add(accs[key] if key in accs else create(), row)
        if accs:
            yield _batch([{**dict(zip(group, k)), "_acc": pickle.dumps(a)} for k, a in accs.items()], partial_schema)

    out_schema = StructType([rows.schema[c] for c in group] + list(schema.fields))

    def finals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                acc = None
                for blob in row["_accs"]:
                    part = pickle.loads(blob)
                    acc = part if acc is None else merge(acc, part)
                out.append({**{c: row[c] for c in group}, **result(acc)})
            yield _batch(out, out_schema)

    # At most one partial per input task and group, so each list stays small.
    merged = rows.mapInArrow(partials, partial_schema).groupBy(*group).agg(F.collect_list("_acc").alias("_accs"))
    return merged.mapInArrow(finals, out_schema)


# --- The shop jobs' user functions ---------------------------------------------------

def first_buy_counter() -> dict:
    """The category counter as reduce and combine: keep the first event's user and
    count the events after it (0 for the first)."""

    def lift(row: dict) -> dict:
        return {"first_user_id": row.get("user_id"), "total_agg": 0}

    def reduce(value: dict, row: dict) -> dict:
        return {"first_user_id": value["first_user_id"], "total_agg": value["total_agg"] + 1}

    def combine(before: dict, local: dict) -> dict:
        return {"first_user_id": before["first_user_id"], "total_agg": before["total_agg"] + local["total_agg"] + 1}

    return {"lift": lift, "reduce": reduce, "combine": combine,
            "value_schema": "first_user_id long, total_agg long"}


def weighted_sum_reduce(weight: int = 2) -> dict:
    """The word counter's reduce a + weight * b over (word, 1) pairs: 1, 1 + w, ..."""

    def lift(row: dict) -> dict:
        return {"cnt": 1}

    def reduce(value: dict, row: dict) -> dict:
        return {"cnt": value["cnt"] + weight}

    def combine(before: dict, local: dict) -> dict:
        return {"cnt": before["cnt"] + local["cnt"] - 1 + weight}

    return {"lift": lift, "reduce": reduce, "combine": combine, "value_schema": "cnt long"}


def count_aggregate(label: str = "category_sum") -> dict:
    """The window job's counting aggregate: create 0, add 1, merge by sum, and a
    result labelled with a constant."""
    return {
        "create": lambda: 0,
        "add": lambda acc, row: acc + 1,
        "merge": lambda a, b: a + b,
        "result": lambda acc: {"label": label, "cnt": acc},
        "result_schema": "label string, cnt long",
    }
