"""Sessions, windows, regions and history on small made-up rows, and their streaming jobs over a restart."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import os
import random
from collections import Counter

import pytest

from flowtally import schemas
from flowtally.operators import history
from flowtally.operators import clickstream as cs
from flowtally.sources.topics import read_topic_stream
from flowtally.streaming import jobs

START = dt.datetime(2025, 6, 2)
EVENT = "partition int, offset long, msg_time timestamp, user_id long, item_id long, category_id string, behavior string, ts timestamp"


def at(seconds: float | None) -> dt.datetime | None:
    return None if seconds is None else START + dt.timedelta(seconds=seconds)


def made_up_events(n: int, seed: int) -> list[tuple]:
    """Half of the events are one user's; times repeat and may be missing."""
    rng = random.Random(seed)
    return [(0, i, at(i), rng.choice([1, 1, 1, 2, 3, None]), rng.randint(1, 3), "c", rng.choice(["click", "buy", "like", None]),
             at(rng.choice([None, *[rng.randint(0, 400) * 900] * 20]))) for i in range(n)]


def test_region_of_a_busy_buyer(spark):
    rng = random.Random(5)
    buys = spark.createDataFrame([(0, i, rng.choice([1, 1, 1, 2, None]), at(rng.choice([None, *range(0, 90, 3)]))) for i in range(900)],
                                 "partition int, offset long, user_id long, ts timestamp")
    views = spark.createDataFrame([(0, i, rng.choice([1, 1, 2, None]), at(rng.choice([None, *range(30, 90, 2)])), rng.choice(["north", "South", None]))
                                   for i in range(700)], "partition int, offset long, user_id long, viewtime timestamp, user_region string")
    seen = [v for v in views.collect() if v["user_id"] is not None and v["viewtime"] is not None]

    def region(buy) -> str | None:
        before = [v for v in seen if buy["ts"] and v["user_id"] == buy["user_id"] and v["viewtime"] <= buy["ts"]]
        return max(before, key=lambda v: (v["viewtime"], v["partition"], v["offset"]))["user_region"] if before else None

    found = history.buys_with_region(buys, views).collect()
    assert {r["offset"]: r["user_region"] for r in found} == {b["offset"]: region(b) for b in buys.collect()} and len(found) == 900


def test_changes_fold_into_the_history_in_any_order(spark, workdir):
    # Two changes at one moment, a late one, a deletion that is taken back, and a repeated change.
    log = [(1, 7, "a", "A", False, at(10)), (2, 7, "a", "B", False, at(10)), (3, 7, None, None, True, at(30)), (4, 7, "a", "C", False, at(20)),
           (5, 7, "a", "D", False, at(40)), (6, 8, "a", None, False, at(5))]
    want = {(7, "a", "B", at(10), at(20)), (7, "a", "C", at(20), at(30)), (7, "a", "D", at(40), None), (8, "a", None, at(5), None)}
    for i, order in enumerate([(0, 1, 2, 3, 4, 5), (4, 2, 0, 5, 3, 1)]):
        for part in itertools.batched(order, 2):
            changes = spark.createDataFrame([log[k] for k in part] + [log[order[0]]], schemas.CATEGORY_CHANGES_DDL)
            whole = jobs.category_history_job(changes, os.path.join(workdir, f"history-{i}"))
        assert sorted(map(tuple, whole.collect()), key=str) == sorted(want, key=str)


@pytest.mark.parametrize("broadcast", [True, False])
def test_categories_held_when_a_message_arrived(spark, broadcast):
    versions = spark.createDataFrame([(1, "c", "old", at(0), at(100)), (2, "c", "other", at(50), None), (3, None, "none", at(0), None)],
                                     "row_id long, sub_category_id string, parent_category_name string, valid_from timestamp, valid_to timestamp")
    events = spark.createDataFrame([(0, i, at(i), 1, 1, None if i == 3 else "c", "buy", None) for i in range(200)], EVENT)
    found = history.enrich_behavior_then(events, versions, broadcast).collect()
    want = Counter((i, "old") for i in range(100) if i != 3) + Counter((i, "other") for i in range(50, 200)) + Counter([(3, None)])
    assert Counter((r["offset"], r["category_name"]) for r in found) == want


# --- Streams ----------------------------------------------------------------------------

def write_messages(spark, folder: str, batches: list[list[dict]], topic: str = "user_behavior") -> None:
    """One file of made-up messages per batch; all ids go on from file to file."""
    offset = len(os.listdir(folder)) * 1000 if os.path.exists(folder) else 0
    os.makedirs(folder, exist_ok=True)
    for i, batch in enumerate(batches):
        rows = []
        for fields in batch:
            body = json.dumps({k: v.strftime("%Y-%m-%d %H:%M:%S.%f")[:-3] if isinstance(v, dt.datetime) else v for k, v in fields.items()})
            rows.append((None, body.encode(), topic, 0, offset, at(offset), 0))
            offset += 1
        part = f"{folder}-{offset}"
        spark.createDataFrame(rows, schemas.TOPIC).coalesce(1).write.parquet(part)
        name = next(n for n in os.listdir(part) if n.endswith(".parquet"))
        os.symlink(os.path.join(part, name), os.path.join(folder, f"{offset:09d}.parquet"))


def settings(workdir: str, name: str = "job") -> jobs.StreamSettings:
    return jobs.StreamSettings(os.path.join(workdir, f"{name}-checkpoint"), {"availableNow": True})


def event(user: int | None, seconds: float, behavior: str = "click", item: int = 1, category: str = "c") -> dict:
    return {"user_id": user, "item_id": item, "category_id": category, "behavior": behavior, "ts": at(seconds)}


def test_open_sessions_survive_a_restart(spark, workdir):
    source, table = os.path.join(workdir, "in"), os.path.join(workdir, "sessions")
    run = lambda: jobs.run_until_done(jobs.user_sessions_job(read_topic_stream(spark, source, max_files_per_trigger=1), table, settings(workdir)))
    write_messages(spark, source, [[event(1, 0, "buy"), event(2, 10)], [event(1, 1800)]])
    run()
    write_messages(spark, source, [[event(1, 3600), event(2, 1810.001)], [event(None, 4000)], [event(9, 20_000)], [event(9, 20_001)]])
    run()
    found = sorted(map(tuple, spark.read.parquet(table).select("user_id", "session_start", "session_end", "events", "buys").collect()))
    assert found == [(1, at(0), at(3600), 3, 1), (2, at(10), at(10), 1, 0), (2, at(1810.001), at(1810.001), 1, 0)]


def test_region_windows_count_users_once(spark, workdir):
    source, table = os.path.join(workdir, "in"), os.path.join(workdir, "windows")
    view = lambda user, seconds, region: {"user_id": user, "page_id": 1, "viewtime": at(seconds), "user_region": region}
    write_messages(spark, source, [[view(1, 1, "north"), view(1, 2, "north"), view(None, 3, "north"), view(2, 4, None)],
                                   [view(1, 59, "north"), view(3, 60, "north")], [view(1, 500, "north")], [view(1, 501, "north")]], "pageviews")
    jobs.run_until_done(jobs.region_window_views_job(read_topic_stream(spark, source, max_files_per_trigger=1), table, settings(workdir)))
    found = sorted(map(tuple, spark.read.parquet(table).select("window_start", "user_region", "pv", "uv").collect()), key=str)
    assert found == [(at(0), "north", 4, 1), (at(0), None, 1, 1), (at(60), "north", 1, 1)]
