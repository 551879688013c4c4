"""Streaming jobs against the batch queries, over topic files replayed in batches."""

from __future__ import annotations

import os

import pytest
from flowtally.plans import tables as t
from flowtally.sources.topics import read_topic_stream, read_topic_table
from flowtally.streaming import jobs
from tests.compare import diff, rows_of_spark
from tests.streaming_util import split_by_time, stage

PARTS = 3


@pytest.fixture(scope="module")
def behavior_files(spark, tmp_path_factory):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    messages = read_topic_table(spark, t.table_path(src, t.BEHAVIOR_TOPIC))
    folder = str(tmp_path_factory.mktemp("behavior-files"))
    return messages, split_by_time(messages, folder, PARTS)


def _settings(tmp, name, dedup="exact"):
    return jobs.StreamSettings(
        checkpoint=os.path.join(tmp, name, "checkpoint"), trigger={"availableNow": True}, dedup=dedup
    )


def _stream(spark, paths, tmp, upto=PARTS):
    folder = os.path.join(tmp, "in")
    stage(paths, folder, upto)
    return read_topic_stream(spark, folder, max_files_per_trigger=1)


def _same(actual, expected):
    extra, missing = diff(rows_of_spark(actual), rows_of_spark(expected))
    assert not extra and not missing, f"extra {list(extra.items())[:5]} missing {list(missing.items())[:5]}"


# --- Lateness and small streams -------------------------------------------------------------

def _write_batches(spark, folder, batches):
    """Made-up behavior messages, one file per micro-batch; each batch is a list of
    (seconds after 2025-06-02 00:00, behavior)."""
    import datetime as dt
    import json

    from flowtally import schemas

    base = dt.datetime(2025, 6, 2)
    offset = 0
    for i, batch in enumerate(batches):
        rows = []
        for secs, behavior in batch:
            ts = base + dt.timedelta(seconds=secs)
            body = json.dumps({"user_id": 1, "item_id": 1, "category_id": "c", "behavior": behavior,
                               "ts": ts.strftime("%Y-%m-%d %H:%M:%S.%f")[:-3]})
            rows.append((None, body.encode(), "user_behavior", 0, offset, base + dt.timedelta(minutes=i), 0))
            offset += 1
        spark.createDataFrame(rows, schemas.TOPIC).coalesce(1).write.parquet(os.path.join(folder, f"batch-{i:03d}"))
    return [os.path.join(folder, f"batch-{i:03d}") for i in range(len(batches))]


def test_file_word_count_job_resumes(spark, workdir):
    folder, output = os.path.join(workdir, "watched"), os.path.join(workdir, "out")
    os.makedirs(folder)
    with open(os.path.join(folder, "one.txt"), "w") as f:
        f.write("green tea\noolong tea with milk\nmilk tea")
    settings = _settings(workdir, "fwc")
    jobs.run_until_done(jobs.file_word_count_job(spark, folder, output, settings))
    with open(os.path.join(folder, "two.txt"), "w") as f:
        f.write("tea2go milk")
    jobs.run_until_done(jobs.file_word_count_job(spark, folder, output, settings))
    lines = sorted(r[0] for r in spark.read.text(output).collect())
    expected = sorted(f"({w},{k})" for w, n in [("green", 1), ("tea", 3), ("oolong", 1), ("with", 1), ("milk", 3), ("tea2go", 1)]
                      for k in range(1, n + 1))
    assert lines == expected


def _flush_file(spark, folder, topic, body, name="flush", offset=1 << 40):
    """A made-up message long after the data, so that every window closes."""
    import datetime as dt

    from flowtally import schemas

    path = os.path.join(folder, name)
    row = (None, body.encode(), topic, 0, offset, dt.datetime(2030, 1, 1), 0)
    spark.createDataFrame([row], schemas.TOPIC).coalesce(1).write.parquet(path)
    return path


def _staged(paths, folder):
    stage(paths, folder, len(paths))
    return folder


def test_text_files_roll_by_bytes(spark, workdir):
    """Made-up words of very different lengths; no file passes the limit by more than its last line."""
    folder, output = os.path.join(workdir, "watched"), os.path.join(workdir, "out")
    os.makedirs(folder)
    words = ["tea"] * 3000 + ["ä" * 700 + str(i) for i in range(40)]
    with open(os.path.join(folder, "one.txt"), "w") as f:
        f.write("\n".join(words))
    jobs.run_until_done(jobs.file_word_count_job(spark, folder, output, _settings(workdir, "roll"), file_bytes=4096))
    files = [os.path.join(at, name) for at, _, names in os.walk(output) for name in names if name.endswith(".txt")]
    assert len(files) > 5
    for path in files:
        with open(path, "rb") as f:
            lines = f.readlines()
        assert sum(map(len, lines[:-1])) < 4096
    assert spark.read.text(output).count() == len(words)
