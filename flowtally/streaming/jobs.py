"""The streaming jobs.  Each takes a stream of topic messages (from Kafka or from a
folder of landed topic files), applies the same operators as the batch queries and
writes to its sink with a checkpoint, so that a stopped job resumes where it left off.

A job returns its :class:`~pyspark.sql.streaming.StreamingQuery` (or several).
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowtally import schemas
from flowtally.functions import records
from flowtally.operators import clickstream as cs
from flowtally.operators import enrich
from flowtally.operators import messages as msg
from flowtally.operators import text as tx
from flowtally.operators import visits
from flowtally.operators.aggregate import keyed_reduce
from flowtally.operators.scan import Running, ordered_scan
from flowtally.streaming import sinks, state
from flowtally.streaming.sinks import BATCH_COLUMN


@dataclass
class StreamSettings:
    """Where a job checkpoints and how often it runs.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (``{"availableNow": True}``
    processes what is there and stops).  ``dedup`` "exact" drops re-delivered copies of a
    (partition, offset) and keeps every id in state for that; None trusts the source (a
    Kafka source with checkpointed offsets never re-delivers).
    """

    checkpoint: str
    trigger: dict = field(default_factory=lambda: {"processingTime": "1 second"})
    dedup: str | None = "exact"
    query_name: str | None = None


def _dedup(rows: DataFrame, settings: StreamSettings) -> DataFrame:
    if settings.dedup is None:
        return rows
    if settings.dedup != "exact":
        raise ValueError(f"dedup must be 'exact' or None, not {settings.dedup!r}")
    return rows.dropDuplicates(["partition", "offset"])


def decode_behavior_stream(messages: DataFrame, settings: StreamSettings) -> DataFrame:
    return _dedup(msg.decode_behavior(messages, dedup=False), settings)


def decode_pageview_stream(messages: DataFrame, settings: StreamSettings) -> DataFrame:
    return _dedup(msg.decode_pageviews(messages, dedup=False), settings)


def _start(df: DataFrame, settings: StreamSettings, mode: str, batch_writer=None, fmt: str | None = None,
           path: str | None = None, partition_by: str | None = None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", settings.checkpoint).trigger(**settings.trigger)
    if settings.query_name:
        writer = writer.queryName(settings.query_name)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if batch_writer is not None:
        return writer.foreachBatch(batch_writer).start()
    if fmt:
        writer = writer.format(fmt)
    return writer.start(path) if path else writer.start()


# --- Clickstream jobs ----------------------------------------------------------------

def buy_cnt_per_second_job(messages: DataFrame, index: sinks.IndexSink, settings: StreamSettings,
                           watermark: str = "5 seconds") -> StreamingQuery:
    """Buys per 1 s event-time window; each window is appended to the index once, after
    the watermark passes its end."""
    counts = cs.buy_cnt_per_second(decode_behavior_stream(messages, settings), watermark=watermark)
    return _start(counts, settings, "append", index)


def buy_cnt_per_second_topic_job(messages: DataFrame, topic: sinks.TopicSink, settings: StreamSettings,
                                 watermark: str = "5 seconds") -> StreamingQuery:
    """The per-second buy count as JSON messages {"second_of_minute", "buy_cnt"}."""
    counts = cs.buy_cnt_per_second(decode_behavior_stream(messages, settings), watermark=watermark)

    def write(batch: DataFrame, batch_id: int) -> None:
        topic.write_batch(sinks.json_messages(batch, ["second_of_minute", "buy_cnt"]), batch_id)

    return _start(counts, settings, "append", write)


def buy_cnt_per_hour_job(messages: DataFrame, topic: sinks.TopicSink, settings: StreamSettings,
                         watermark: str = "5 seconds") -> StreamingQuery:
    """Buys per hour of event time as JSON messages {"hour_of_day", "buy_cnt"}; each hour is
    sent once, after the watermark passes its end."""
    counts = cs.buy_cnt_per_hour(decode_behavior_stream(messages, settings), watermark=watermark)

    def write(batch: DataFrame, batch_id: int) -> None:
        topic.write_batch(sinks.json_messages(batch, ["hour_of_day", "buy_cnt"]), batch_id)

    return _start(counts, settings, "append", write)


def buy_cnt_per_item_job(messages: DataFrame, topic: sinks.TopicSink, settings: StreamSettings) -> StreamingQuery:
    """Running buys per item; every changed (item, buy_cnt) goes out as a JSON message
    keyed by item, so the last message per item carries its count."""
    counts = cs.buy_cnt_per_item(decode_behavior_stream(messages, settings))

    def write(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.select(
            F.to_json(F.array(F.col("item").cast("string"))).alias("key"),
            F.to_json(F.struct("item", "buy_cnt"), {"ignoreNullFields": "false"}).alias("value"),
        )
        topic.write_batch(keyed, batch_id)

    return _start(counts, settings, "update", write)


def top_category_job(messages: DataFrame, index: sinks.IndexSink, settings: StreamSettings) -> StreamingQuery:
    """Buys per raw category id, kept current in an index keyed by category_name."""
    return _start(cs.top_category(decode_behavior_stream(messages, settings)), settings, "update", index)


def user_behavior_count_job(messages: DataFrame, sink, settings: StreamSettings) -> StreamingQuery:
    """Events per user, emitted as they change (update mode) to ``sink``, a batch writer."""
    return _start(cs.user_behavior_count(decode_behavior_stream(messages, settings)), settings, "update", sink)


def category_buy_counter_job(messages: DataFrame, topic: sinks.TopicSink, settings: StreamSettings) -> StreamingQuery:
    """For every buy, the text 'category count' (earlier buys of its category) to a topic."""
    buys = cs.buys(decode_behavior_stream(messages, settings)).where(F.col("category_id").isNotNull())
    counted = state.running_counts(buys.select(F.col("category_id").alias("word")), first=0)

    def write(batch: DataFrame, batch_id: int) -> None:
        topic.write_batch(batch.select(F.concat_ws(" ", "word", "cnt").alias("value")), batch_id)

    return _start(counted, settings, "append", write)


def user_sessions_job(messages: DataFrame, table: str, settings: StreamSettings, gap_seconds: int = visits.SESSION_GAP_SECONDS,
                      watermark: str = "5 seconds") -> StreamingQuery:
    """Each user's sessions, appended to the Parquet folder ``table`` once they are closed.  Open ones survive a restart."""
    sessions = visits.closed_sessions(decode_behavior_stream(messages, settings), gap_seconds, watermark)
    return _start(sessions, settings, "append", fmt="parquet", path=table)


def region_window_views_job(messages: DataFrame, table: str, settings: StreamSettings, watermark: str = "2 seconds") -> StreamingQuery:
    """Page views and exact distinct users per region and minute, appended to ``table`` once the minute is over."""
    windows = cs.region_window_views(decode_pageview_stream(messages, settings), watermark)
    return _start(windows, settings, "append", fmt="parquet", path=table)


def hourly_top_items_job(messages: DataFrame, sink, settings: StreamSettings, n: int = 10, watermark: str = "5 seconds") -> StreamingQuery:
    """The ``n`` items with most buys of each hour of event time, published once, after the hour is over.

    All items of a closed hour leave the stream's state in one batch, where they are ranked.
    """
    counts = cs.hourly_item_buys(decode_behavior_stream(messages, settings), watermark)
    return _start(counts, settings, "append", lambda batch, batch_id: sink(cs.ranked_items(batch, n), batch_id))


def category_window_count_job(messages: DataFrame, topic: sinks.TopicSink, settings: StreamSettings) -> StreamingQuery:
    """Buys per category and 1 s window of message time (zero-delay watermark), sent
    as 'category_id cnt' text."""
    counts = cs.category_window_count(decode_behavior_stream(messages, settings), watermark="0 seconds")

    def write(batch: DataFrame, batch_id: int) -> None:
        topic.write_batch(batch.select(F.concat_ws(" ", "category_id", F.col("cnt").cast("string")).alias("value")), batch_id)

    return _start(counts, settings, "append", write)


def _latest_version(spark: SparkSession, folder: str, batch_id: int, schema: str) -> DataFrame:
    """The newest snapshot written by a batch before ``batch_id`` (empty if none)."""
    from pyspark.sql.types import StructType

    struct = StructType.fromDDL(schema)
    found = sinks.CommittedFolder(folder).latest_before(spark, batch_id, struct)
    return found if found is not None else spark.createDataFrame([], struct)


def pageviews_per_region_job(messages: DataFrame, topic: sinks.TopicSink, settings: StreamSettings,
                             totals_folder: str, watermark: str = "2 seconds") -> StreamingQuery:
    """Page views and exact distinct users per region, as keyed JSON updates.

    A (region, user) state marks users already counted; each batch adds its views and
    new users to the region totals (a small table versioned per batch) and sends the
    changed regions' totals, keyed by region, so the last message per key wins.
    """
    views = decode_pageview_stream(messages, settings).withWatermark("viewtime", watermark)
    deltas = state.region_visitor_deltas(views)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        change = batch.groupBy("user_region").agg(F.sum("views").alias("d_pv"), F.sum("new_users").alias("d_uv"))
        before = _latest_version(spark, totals_folder, batch_id, "user_region string, pv long, uv long")
        merged = before.join(change, before["user_region"].eqNullSafe(change["user_region"]), "full_outer").select(
            F.coalesce(before["user_region"], change["user_region"]).alias("user_region"),
            (F.coalesce(before["pv"], F.lit(0)) + F.coalesce(change["d_pv"], F.lit(0))).alias("pv"),
            (F.coalesce(before["uv"], F.lit(0)) + F.coalesce(change["d_uv"], F.lit(0))).alias("uv"),
            change["d_pv"].isNotNull().alias("_changed"),
        ).persist()
        try:
            sinks.CommittedFolder(totals_folder).write(merged.drop("_changed"), batch_id)
            changed = merged.where("_changed")
            topic.write_batch(
                changed.select(
                    F.to_json(F.array("user_region")).alias("key"),
                    F.to_json(F.struct("user_region", "pv", "uv"), {"ignoreNullFields": "false"}).alias("value"),
                ),
                batch_id,
            )
        finally:
            merged.unpersist()

    return _start(deltas, settings, "append", write)


def total_uv_job(messages: DataFrame, index: sinks.IndexSink, settings: StreamSettings,
                 deltas_folder: str, expire_after_seconds: int | None = None) -> StreamingQuery:
    """Distinct users since midnight at each occupied 10 s bucket, upserted by
    (date_str, time_str).  A user arriving late moves to the bucket of their ts.

    A (day, user) state remembers the user's earliest bucket; the moves land in a
    per-day log of bucket deltas, from which each batch recomputes its days.  With
    ``expire_after_seconds``, a watermark on ts of that delay drops a day's state once
    the day is that long over (opt-in: later events are then not counted).
    """
    decoded = decode_behavior_stream(messages, settings).where(F.col("ts").isNotNull())
    if expire_after_seconds is not None:
        decoded = decoded.withWatermark("ts", f"{expire_after_seconds} seconds")
    visits = cs.with_visit_labels(decoded)
    changes = state.first_bucket_changes(visits, expire_after_seconds)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        deltas = sinks.CommittedFolder(deltas_folder)
        deltas.write(batch, batch_id, ["date_str"])
        days = [r[0] for r in batch.select("date_str").distinct().collect()]
        if not days:
            return
        log = deltas.read(spark).where(F.col(BATCH_COLUMN) <= batch_id).where(F.col("date_str").isin(days))
        per_bucket = log.groupBy("date_str", "time_str").agg(F.sum("delta").alias("new_users"))
        day = Window.partitionBy("date_str").orderBy("time_str").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        uv = per_bucket.select("date_str", "time_str", F.sum("new_users").over(day).cast("bigint").alias("uv"))
        index.write_batch(uv, batch_id)

    return _start(changes, settings, "append", write)


def cumulative_uv_job(messages: DataFrame, index: sinks.IndexSink, settings: StreamSettings,
                      days_folder: str) -> StreamingQuery:
    """Every change of a day's (latest bucket, distinct users so far), appended to an
    index without a key, in arrival order.

    A (day, user) state flags first visits; each batch continues from the days'
    states of the previous batch (a small table versioned per batch).  Arrival order
    is the order of micro-batches, then (msg_time, partition, offset) within one.  A
    busy day of a batch is split over many tasks (:func:`ordered_scan`).
    """
    visits = cs.with_visit_labels(decode_behavior_stream(messages, settings))
    flagged = state.new_visitors(visits, ["date_str"])

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = _latest_version(spark, days_folder, batch_id, "date_str string, time_str string, uv long")
        running = ordered_scan(batch.select("date_str", "time_str", "_new", *state.ARRIVAL), ["date_str"], state.ARRIVAL,
                               [Running("_t", "max", "time_str"), Running("_n", "sum", "_new")])
        carry = before.select(F.col("date_str").alias("_d"), F.col("time_str").alias("_ct"), F.col("uv").alias("_cu"))
        states = running.join(carry, running["date_str"].eqNullSafe(carry["_d"]), "left").select(
            "date_str",
            F.greatest("_ct", "_t").alias("time_str"),
            (F.coalesce("_cu", F.lit(0)) + F.col("_n")).cast("bigint").alias("uv"),
            "_ct", "_cu", "_d",
        )
        fresh = states.where(
            F.col("_d").isNull() & F.col("_cu").isNull()
            | ~(F.col("time_str").eqNullSafe(F.col("_ct")) & F.col("uv").eqNullSafe(F.col("_cu")))
        ).select("date_str", "time_str", "uv").distinct().persist()
        try:
            index.write_batch(fresh, batch_id)
            last = fresh.groupBy("date_str").agg(F.max("time_str").alias("time_str"), F.max("uv").alias("uv"))
            merged = before.join(last, before["date_str"].eqNullSafe(last["date_str"]), "full_outer").select(
                F.coalesce(last["date_str"], before["date_str"]).alias("date_str"),
                F.coalesce(last["time_str"], before["time_str"]).alias("time_str"),
                F.coalesce(last["uv"], before["uv"]).alias("uv"),
            )
            sinks.CommittedFolder(days_folder).write(merged, batch_id)
        finally:
            fresh.unpersist()

    return _start(flagged, settings, "append", write)


def ingest_behavior_topic_job(messages: DataFrame, table: sinks.UpsertTableSink, quarantine: sinks.UpsertTableSink,
                              settings: StreamSettings) -> StreamingQuery:
    """Land the behavior topic: typed rows partitioned by event_date, one per
    (partition, offset) across runs; undecodable messages go to quarantine."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            table.write_batch(msg.with_event_date(msg.decode_behavior(batch, dedup=False)), batch_id)
            quarantine.write_batch(msg.json_message_errors(batch, dedup=False), batch_id)
        finally:
            batch.unpersist()

    return _start(messages, settings, "append", write)


def ingest_pageview_topic_job(messages: DataFrame, table: sinks.UpsertTableSink, quarantine: sinks.UpsertTableSink,
                              settings: StreamSettings) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            table.write_batch(msg.decode_pageviews(batch, dedup=False), batch_id)
            quarantine.write_batch(msg.json_message_errors(batch, dedup=False), batch_id)
        finally:
            batch.unpersist()

    return _start(messages, settings, "append", write)


def enrich_behavior_job(messages: DataFrame, dim: DataFrame, sink, settings: StreamSettings) -> StreamingQuery:
    """Each event with its parent category, joined to a dimension snapshot."""
    enriched = enrich.enrich_behavior(decode_behavior_stream(messages, settings), dim)
    return _start(enriched, settings, "append", sink)


# --- Text jobs ------------------------------------------------------------------------

def _rolling(lines: DataFrame, file_bytes: int) -> DataFrame:
    """``lines`` (value) and ``roll``, which goes up by one each time a task's lines pass ``file_bytes``.

    A sink partitioned by ``roll`` so starts a new file there; a line that begins before the limit stays whole.
    """
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = 0
        for batch in batches:
            sizes = pc.add(pc.binary_length(batch.column(0)), 1).to_numpy(zero_copy_only=False)  # with the line end
            ends = written + np.cumsum(sizes, dtype=np.int64)
            if len(ends):
                written = int(ends[-1])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array((ends - sizes) // file_bytes)], ["value", "roll"])

    return lines.select("value").mapInArrow(number, "value string, roll long")


def file_word_count_job(spark: SparkSession, folder: str, output: str, settings: StreamSettings,
                        file_bytes: int = 1 << 20, max_files: int = 1000) -> StreamingQuery:
    """Watch ``folder`` for text files; for each word occurrence write '(word,cnt)' with
    the word's running count to rolling text files in ``output``.

    A trigger starts new files, and a file of more than ``file_bytes`` bytes is followed by another one, in
    the folder ``roll=1`` and so on.  A micro-batch reads at most ``max_files`` files."""
    lines = spark.readStream.option("maxFilesPerTrigger", str(max_files)).text(folder)
    words = tx.tokenize(lines, keep=())
    counted = state.running_counts(words).select(records.pair_line().alias("value"))
    return _start(_rolling(counted, file_bytes), settings, "append", fmt="text", path=output, partition_by="roll")


def kafka_word_count_job(messages: DataFrame, topic: sinks.TopicSink, settings: StreamSettings,
                         weight: int = 2) -> StreamingQuery:
    """Per word occurrence in text messages, 'word====cnt' with the weighted running
    count 1, 1 + weight, ... sent to a topic."""
    words = tx.message_words(_dedup(messages, settings), dedup=False)
    counted = state.running_counts(words, first=1, step=weight)

    def write(batch: DataFrame, batch_id: int) -> None:
        topic.write_batch(batch.select(records.weighted_message().alias("value")), batch_id)

    return _start(counted, settings, "append", write)


def word_window_count_job(messages: DataFrame, sink, settings: StreamSettings) -> StreamingQuery:
    """Plain and weighted word counts per 1 s window of message time, zero-delay
    watermark."""
    words = tx.message_words(_dedup(messages, settings), dedup=False)
    return _start(tx.word_window_count(words, watermark="0 seconds"), settings, "append", sink)


def run_until_done(query: StreamingQuery | list[StreamingQuery], timeout: float | None = None) -> None:
    """Wait for queries started with ``availableNow`` to finish, raising their errors."""
    for q in query if isinstance(query, list) else [query]:
        q.awaitTermination(timeout)
        if q.exception() is not None:
            raise q.exception()


def lookup_join_ttl_job(messages: DataFrame, snapshot: enrich.TtlSnapshot, sink, settings: StreamSettings) -> StreamingQuery:
    """Enrich each micro-batch from a dimension snapshot at most the snapshot's TTL old.

    The snapshot is checked once per batch, so all rows of a batch see one version of
    the dimension; rows already written are never revised.
    """
    decoded = decode_behavior_stream(messages, settings)

    def write(batch: DataFrame, batch_id: int) -> None:
        sink(enrich.enrich_with_snapshot(batch, snapshot), batch_id)

    return _start(decoded, settings, "append", write)


def read_csv_behavior_job(messages: DataFrame, table: sinks.UpsertTableSink, quarantine: sinks.UpsertTableSink,
                          settings: StreamSettings) -> StreamingQuery:
    """Land the CSV behavior topic (start it from the earliest offset): valid rows with
    the message time as ts, one per (partition, offset); invalid bodies to quarantine.
    Deletion markers (NULL bodies) are neither."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            table.write_batch(msg.decode_csv_behavior(batch, dedup=False), batch_id)
            quarantine.write_batch(msg.csv_message_errors(batch, dedup=False), batch_id)
        finally:
            batch.unpersist()

    return _start(messages, settings, "append", write)


# --- Batch jobs ---------------------------------------------------------------------------

def _next_batch(sink: sinks.TopicSink | sinks.IndexSink, rows: DataFrame) -> int:
    """A batch number of its own for a write outside of a stream."""
    return sinks.CommittedFolder(sink.folder).next_number(rows.sparkSession) if sink.folder else time.time_ns()


def publish_text_files(lines: DataFrame, topic: sinks.TopicSink, batch_id: int | None = None) -> None:
    """Send each file of a text-lines table whole, as one message without key.

    Every call sends them again, unless it repeats an earlier call's ``batch_id``.
    """
    from flowtally.sources.files import whole_files

    topic.write_batch(whole_files(lines).select("value"), _next_batch(topic, lines) if batch_id is None else batch_id)


def write_index(rows: DataFrame, index: sinks.IndexSink, batch_id: int | None = None) -> None:
    """Write result rows to an index in one bulk pass; keyed indexes overwrite by id."""
    index.write_batch(rows, _next_batch(index, rows) if batch_id is None else batch_id)


def category_history_job(changes: DataFrame, folder: str) -> DataFrame:
    """Fold a run's changes of the category table into the history in ``folder``, and return the whole history.

    Changes may come late and more than once; their order makes no difference.
    """
    from flowtally.operators import history
    from flowtally.sources import jdbc

    spark = changes.sparkSession
    columns = [c.split()[0] for c in schemas.CATEGORY_CHANGES_DDL.split(", ")]
    try:
        changes = jdbc.read_snapshot(spark, folder, schemas.CATEGORY_CHANGES_DDL).unionByName(changes.select(*columns))
    except FileNotFoundError:
        pass  # the first run
    jdbc.write_snapshot(history.versions(changes).drop("valid_to"), folder)
    return history.category_history(jdbc.read_snapshot(spark, folder, schemas.CATEGORY_CHANGES_DDL))


def load_category_dim(spark: SparkSession, url: str, table: str, snapshot_path: str,
                      properties: dict[str, str] | None = None) -> DataFrame:
    """Read the category table over JDBC (both columns as text) and replace the
    snapshot at ``snapshot_path`` as a whole; returns the snapshot."""
    from flowtally.sources import jdbc

    jdbc.write_snapshot(jdbc.read_jdbc_table(spark, url, table, properties), snapshot_path)
    return jdbc.read_snapshot(spark, snapshot_path)


def custom_aggregate_job(messages: DataFrame, functions: dict, sink, settings: StreamSettings,
                         window_seconds: int = 1) -> StreamingQuery:
    """A user's create/add/merge/result functions per category and window of message
    time over the buys of the behavior topic, each window emitted once it closes."""
    # The watermark is declared on the raw messages: filters on decoded fields stay
    # above the decoding step, so every message advances it, buy or not.
    events = decode_behavior_stream(messages.withWatermark("timestamp", "0 seconds"), settings)
    buys = cs.buys(events).where(F.col("category_id").isNotNull())
    results = state.windowed_aggregate(
        buys.select("category_id", "msg_time"), ["category_id"], "msg_time", window_seconds, functions["create"],
        functions["add"], functions["merge"], functions["result"], functions["result_schema"], watermark=None,
    )
    return _start(results, settings, "append", sink)


def keyed_reduce_job(messages: DataFrame, functions: dict, sink, settings: StreamSettings, values_folder: str) -> StreamingQuery:
    """A user's reduce per category over the buys of the behavior topic, in arrival
    order, emitting the running value after every buy.

    Each batch continues from the categories' last values, a small table versioned per
    batch, and splits a busy category over many tasks, as the batch form does.
    """
    buys = cs.buys(decode_behavior_stream(messages, settings)).where(F.col("category_id").isNotNull())
    values = f"category_id string, {functions['value_schema']}"

    def write(batch: DataFrame, batch_id: int) -> None:
        before = _latest_version(batch.sparkSession, values_folder, batch_id, values)
        fields = before.columns[1:]
        reduced = keyed_reduce(batch, ["category_id"], state.ARRIVAL, functions["reduce"], functions["combine"], functions["value_schema"],
                               lift=functions.get("lift"), before=before).persist()
        try:
            sink(reduced.select("partition", "offset", "category_id", *fields), batch_id)
            last = reduced.groupBy("category_id").agg(F.max_by(F.struct(*fields), F.struct(*state.ARRIVAL)).alias("value"))
            kept = before.join(last, "category_id", "left_anti").unionByName(last.select("category_id", "value.*"))
            sinks.CommittedFolder(values_folder).write(kept, batch_id)
        finally:
            reduced.unpersist()

    return _start(buys.select("category_id", "user_id", *state.ARRIVAL), settings, "append", write)


def top_parent_category_job(messages: DataFrame, dim: DataFrame, index: sinks.IndexSink,
                            settings: StreamSettings) -> StreamingQuery:
    """Buys per parent category, kept current in an index keyed by category_name (NULL,
    for buys without a match, has its own document).  The dimension is a snapshot
    joined to each micro-batch."""
    enriched = enrich.enrich_behavior(decode_behavior_stream(messages, settings), dim)
    return _start(enrich.parent_category_buys(enriched), settings, "update", index)
