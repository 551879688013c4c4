"""Command line for the streaming jobs.

    python -m flowtally.streaming.cli BROKER JOB [options]

The broker address (``host:port``) comes first.  Jobs read their input topic from
that broker and write to its topics, or to a search cluster given by ``--es-hosts``.
Checkpoints go below ``spark.checkpoint.dir`` unless ``--checkpoint`` names a folder;
restarting a job with the same checkpoint resumes it.
"""

from __future__ import annotations

import argparse

from pyspark.sql import functions as F

from flowtally import session as sess
from flowtally.operators.enrich import TtlSnapshot
from flowtally.sources import jdbc
from flowtally.sources.topics import read_kafka
from flowtally.streaming import jobs, sinks

# Job name: (input topic, starting offsets, output topic or index).
JOBS = {
    "kafka-word-count": ("text_input", "latest", "text_output"),
    "category-buy-counter": ("user_behavior", "latest", "category_output"),
    "category-window-count": ("user_behavior", "latest", "category_output"),
    "buy-cnt-per-second": ("user_behavior", "latest", "buy_cnt_per_second"),
    "buy-cnt-per-second-topic": ("user_behavior", "latest", "buy_cnt_per_second"),
    "buy-cnt-per-hour": ("user_behavior", "latest", "buy_cnt_per_hour"),
    "buy-cnt-per-item": ("user_behavior", "latest", "buy_cnt_per_item"),
    "top-category": ("user_behavior", "latest", "top_category"),
    "user-behavior-count": ("user_behavior", "latest", "user_behavior_count"),
    "total-uv": ("user_behavior", "latest", "total_uv_10sec"),
    "cumulative-uv": ("user_behavior", "latest", "cumulative_uv_10sec"),
    "user-sessions": ("user_behavior", "latest", "user_sessions"),
    "hourly-top-items": ("user_behavior", "latest", "hourly_top_items"),
    "region-window-views": ("pageviews", "latest", "region_window_views"),
    "pageviews-per-region": ("pageviews", "earliest", "pageviews_per_region"),
    "enrich-behavior": ("user_behavior", "latest", "user_behavior_enriched"),
    "ingest-behavior": ("user_behavior", "earliest", "user_behavior"),
    "ingest-pageviews": ("pageviews", "earliest", "pageviews"),
    "read-csv-behavior": ("user_behavior_csv", "earliest", "user_behavior_csv"),
    "top-parent-category": ("user_behavior", "latest", "top_parent_category"),
    "word-window-count": ("text_input", "latest", "word_window_count"),
    "category-counter-reduce": ("user_behavior", "latest", "category_counter"),
    "category-count-aggregate": ("user_behavior", "latest", "category_window_sum"),
}
# Batch jobs: they run once and need no input topic.
BATCH_JOBS = {"publish-text-files": "text_input", "load-category-dim": "category_dim"}


def _option(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not name or not equals:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="flowtally.streaming.cli", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("broker", help="Kafka bootstrap servers, host:port[,host:port]")
    parser.add_argument("job", choices=sorted([*JOBS, *BATCH_JOBS]))
    parser.add_argument("--input-topic")
    parser.add_argument("--output")
    parser.add_argument("--group-id", default=None, help="consumer group of the input")
    parser.add_argument("--starting-offsets", choices=["latest", "earliest"])
    parser.add_argument("--es-hosts", default=None, help="search cluster for index outputs, http://host:9200")
    parser.add_argument("--checkpoint", default=None)
    parser.add_argument("--state-folder", default=None, help="folder for a job's versioned totals")
    parser.add_argument("--jdbc-url", default=None, help="dimension database for enrich-behavior")
    parser.add_argument("--jdbc-table", default="category")
    parser.add_argument("--jdbc-option", action="append", default=[], type=_option, metavar="NAME=VALUE",
                        help="option of the database connection, such as user, password or driver; may be repeated")
    parser.add_argument("--trigger", default="1 second")
    parser.add_argument("--max-offsets-per-trigger", type=int, default=None, help="messages per micro-batch at most")
    parser.add_argument("--table-folder", default=None, help="landed tables for the ingest jobs")
    parser.add_argument("--input-folder", default=None, help="text folder for publish-text-files")
    parser.add_argument("--snapshot-folder", default=None, help="dimension snapshot for load-category-dim")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    args = parse_args(argv)
    spark = sess.build_session(f"flowtally-{args.job}")
    if args.job in BATCH_JOBS:
        run_batch_job(spark, args)
        return
    topic_in, start, out = JOBS[args.job]
    topic_in = args.input_topic or topic_in
    out = args.output or out
    checkpoint = args.checkpoint or sess.job_path(spark, "checkpoints", args.job)
    state_folder = args.state_folder or sess.job_path(spark, "state", args.job)
    settings = jobs.StreamSettings(checkpoint=checkpoint, trigger={"processingTime": args.trigger}, dedup=None)
    messages = read_kafka(spark, args.broker, topic_in, args.starting_offsets or start, args.group_id,
                          max_offsets_per_trigger=args.max_offsets_per_trigger)
    topic = sinks.TopicSink(out, servers=args.broker)

    def index(keys=None, fields=None):
        if args.es_hosts:
            return sinks.IndexSink(out, keys=keys, fields=fields, hosts=args.es_hosts)
        return sinks.IndexSink(out, keys=keys, fields=fields, folder=sess.job_path(spark, "indexes", out))

    job = args.job
    if job == "kafka-word-count":
        query = jobs.kafka_word_count_job(messages, topic, settings)
    elif job == "category-buy-counter":
        query = jobs.category_buy_counter_job(messages, topic, settings)
    elif job == "category-window-count":
        query = jobs.category_window_count_job(messages, topic, settings)
    elif job == "buy-cnt-per-second":
        query = jobs.buy_cnt_per_second_job(messages, index(fields=["second_of_minute", "buy_cnt"]), settings)
    elif job == "buy-cnt-per-second-topic":
        query = jobs.buy_cnt_per_second_topic_job(messages, topic, settings)
    elif job == "buy-cnt-per-hour":
        query = jobs.buy_cnt_per_hour_job(messages, topic, settings)
    elif job == "buy-cnt-per-item":
        query = jobs.buy_cnt_per_item_job(messages, topic, settings)
    elif job == "top-category":
        query = jobs.top_category_job(messages, index(keys=["category_name"]), settings)
    elif job == "user-behavior-count":
        query = jobs.user_behavior_count_job(messages, index(keys=["user_id"]), settings)
    elif job == "total-uv":
        query = jobs.total_uv_job(messages, index(keys=["date_str", "time_str"]), settings, state_folder)
    elif job == "cumulative-uv":
        query = jobs.cumulative_uv_job(messages, index(), settings, state_folder)
    elif job == "user-sessions":
        query = jobs.user_sessions_job(messages, args.table_folder or sess.job_path(spark, "tables", out), settings)
    elif job == "region-window-views":
        query = jobs.region_window_views_job(messages, args.table_folder or sess.job_path(spark, "tables", out), settings)
    elif job == "hourly-top-items":
        query = jobs.hourly_top_items_job(messages, index(keys=["window_start", "rank"]), settings)
    elif job == "pageviews-per-region":
        query = jobs.pageviews_per_region_job(messages, topic, settings, state_folder)
    elif job in ("ingest-behavior", "ingest-pageviews", "read-csv-behavior"):
        folder = args.table_folder or sess.job_path(spark, "tables", out)
        keys = ["partition", "offset"]
        quarantine = sinks.UpsertTableSink(f"{folder}/quarantine", keys)
        if job == "ingest-behavior":
            table = sinks.UpsertTableSink(f"{folder}/rows", keys, ["event_date"])
            query = jobs.ingest_behavior_topic_job(messages, table, quarantine, settings)
        elif job == "ingest-pageviews":
            query = jobs.ingest_pageview_topic_job(messages, sinks.UpsertTableSink(f"{folder}/rows", keys), quarantine,
                                                   settings)
        else:
            query = jobs.read_csv_behavior_job(messages, sinks.UpsertTableSink(f"{folder}/rows", keys), quarantine,
                                               settings)
    elif job == "word-window-count":

        def write_words(rows, batch_id):
            fields = ["window_start", "word", "cnt", "weighted"]
            topic.write_batch(sinks.json_messages(rows, fields, timestamp_fields=("window_start",)), batch_id)

        query = jobs.word_window_count_job(messages, write_words, settings)
    elif job in ("category-counter-reduce", "category-count-aggregate"):
        from flowtally.operators.aggregate import count_aggregate, first_buy_counter

        def write_rows(rows, batch_id):
            topic.write_batch(rows.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("value")),
                              batch_id)

        if job == "category-counter-reduce":
            query = jobs.keyed_reduce_job(messages, first_buy_counter(), write_rows, settings, state_folder)
        else:
            query = jobs.custom_aggregate_job(messages, count_aggregate(), write_rows, settings)
    elif job == "top-parent-category":
        if not args.jdbc_url:
            raise SystemExit("top-parent-category needs --jdbc-url")
        dim = jdbc.read_jdbc_table(spark, args.jdbc_url, args.jdbc_table, dict(args.jdbc_option)).persist()
        query = jobs.top_parent_category_job(messages, dim, index(keys=["category_name"]), settings)
    else:
        if not args.jdbc_url:
            raise SystemExit("enrich-behavior needs --jdbc-url")
        url, table, properties = args.jdbc_url, args.jdbc_table, dict(args.jdbc_option)
        snapshot = TtlSnapshot(lambda s: jdbc.read_jdbc_table(s, url, table, properties), ttl_seconds=10.0)

        def write(rows, batch_id):
            fields = ["user_id", "item_id", "behavior", "category_name"]
            topic.write_batch(sinks.json_messages(rows, fields), batch_id)

        query = jobs.lookup_join_ttl_job(messages, snapshot, write, settings)
    query.awaitTermination()


def run_batch_job(spark, args: argparse.Namespace) -> None:
    """Publish a text folder's files as whole messages, or load the dimension snapshot."""
    from flowtally.sources.files import read_whole_text_files

    if args.job == "publish-text-files":
        if not args.input_folder:
            raise SystemExit("publish-text-files needs --input-folder")
        topic = sinks.TopicSink(args.output or BATCH_JOBS[args.job], servers=args.broker)
        topic.write_batch(read_whole_text_files(spark, args.input_folder).select("value"), 0)
    else:
        if not args.jdbc_url:
            raise SystemExit("load-category-dim needs --jdbc-url")
        folder = args.snapshot_folder or sess.job_path(spark, "snapshots", BATCH_JOBS[args.job])
        jobs.load_category_dim(spark, args.jdbc_url, args.jdbc_table, folder, dict(args.jdbc_option))


if __name__ == "__main__":
    main()
