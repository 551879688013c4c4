"""Batch jobs and helpers: publishing files, index writes, SQL over views."""

from __future__ import annotations

import os

from flowtally.operators import relational
from flowtally.operators import clickstream as cs
from flowtally.plans import tables as t
from flowtally.sources import jdbc
from flowtally.streaming import jobs
from tests.compare import diff, rows_of_spark


def same(a, b):
    extra, missing = diff(rows_of_spark(a), rows_of_spark(b))
    assert not extra and not missing, f"extra {dict(extra)} missing {dict(missing)}"


def test_snapshot_replaced_as_a_whole(spark, odd, workdir):
    path = os.path.join(workdir, "snapshot")
    dim = t.category_dim(spark, odd)
    jdbc.write_snapshot(dim.limit(3), path)
    jdbc.write_snapshot(dim, path)
    same(jdbc.read_snapshot(spark, path), dim)
    jdbc.write_snapshot(dim.limit(0), path)
    assert jdbc.read_snapshot(spark, path).count() == 0


def test_sql_over_views_and_insert_by_position(spark, sf001):
    decoded = t.behavior(spark, sf001, ["category_id", "behavior"])
    out = relational.sql_over_views(
        spark, {"user_behavior": decoded},
        "SELECT category_id, count(*) FROM user_behavior WHERE behavior = 'buy' GROUP BY category_id",
    )
    fitted = relational.insert_by_position(out, "category_name string, buy_cnt long")
    assert fitted.columns == ["category_name", "buy_cnt"]
    same(fitted, cs.top_category(decoded))


def test_text_folder_readers(spark, workdir):
    from flowtally.sources import files

    folder = os.path.join(workdir, "texts")
    os.makedirs(folder)
    for name, body in [("a.txt", "one two\nthree"), ("b.txt", "four")]:
        with open(os.path.join(folder, name), "w") as f:
            f.write(body)
    lines = sorted((os.path.basename(p), v) for p, v in files.read_text_folder(spark, folder).collect())
    assert lines == [("a.txt", "one two"), ("a.txt", "three"), ("b.txt", "four")]
    whole = sorted((os.path.basename(p), v) for p, v in files.read_whole_text_files(spark, folder).collect())
    assert whole == [("a.txt", "one two\nthree"), ("b.txt", "four")]
