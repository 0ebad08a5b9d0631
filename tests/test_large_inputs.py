"""Cases that only show with many rows, long values or tables stored as folders."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chanscope.operators.sampling import ordered_index
from chanscope.quality.rules import email
from chanscope.sources.api_bodies import json_records
from chanscope.sources.tables import read_table, stream_table


def test_ordered_index_is_dense_when_ranges_are_sampled(spark):
    n = 300_000
    df = spark.range(n).select(F.xxhash64("id").alias("k"))
    got = ordered_index(df, ["k"]).agg(F.countDistinct("idx"), F.min("idx"), F.max("idx")).first()
    assert tuple(got) == (n, 0, n - 1)


@pytest.mark.parametrize("address, good", [
    ("a.b@c.de", True), ('"a b\\""@c.de', True), ("é@ö.com.", True), ("a@b", False), ("a..b@c.de", False),
    ("@c.de", False), ("a@b@c.de", False), ("a@c.d3", False), ("a@-c.de", False), ("", False),
    ('"' + "x" * 100_000 + '"@c.de', True), ("a." * 50_000 + "a@c.de", True), ("a" * 100_000, False),
    ("a@" + "b." * 50_000, True), ("a@" + "b." * 50_000 + ".", False)])
def test_email_of_any_length(spark, address, good):
    row = spark.createDataFrame([(address,)], "c string").select(email()(F.col("c"), None, None).alias("ok")).first()
    assert row.ok is good


def test_text_after_json_is_a_reject(spark):
    # Made-up response bodies.
    bodies = ['[{"a":"1"}]', '[{"a":"1"}] <html>', '[{"a":"1"}],[', ' [ ] ', '[{"a":"1"}', "", '[{"a":"1"}],"w":[1]']
    df = spark.createDataFrame(list(enumerate(bodies)), "id int, body string")
    rows, rejects = json_records(df, "body", ["a"], keep=("id",))
    assert [r.id for r in rows.collect()] == [0]
    assert sorted(r.id for r in rejects.collect()) == [1, 2, 4, 5, 6]


def test_streams_read_folders_and_single_files(spark, small_root, tmp_path):
    table = read_table(spark, small_root, "game_payments")
    table.repartition(3).write.parquet(str(tmp_path / "in" / "game_payments.parquet"))
    for root in (small_root, str(tmp_path / "in")):
        name = f"seen_{len(root)}"
        query = (stream_table(spark, root, "game_payments").writeStream.format("memory").queryName(name)
                 .option("checkpointLocation", str(tmp_path / name)).trigger(availableNow=True).start())
        query.awaitTermination(60)
        assert spark.table(name).count() == table.count()
