"""Topic records: parsing, redeliveries, running means in batch and as a restartable stream."""

from __future__ import annotations

import datetime
import time

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir
from tessera.operators import pairs as ops
from tessera.plans import topic as plans
from tessera.session import work_dir
from tessera.sources.topic import RECORD_SCHEMA, header_sequence, read_records
from tessera.streaming import averages
from tessera.streaming.runner import run_in_two_stages

T0 = datetime.datetime(2026, 1, 5)


def records(spark, payloads, start=0, copies=()):
    """Records with seq = position; partition = seq % 2 and offset = seq // 2."""
    rows = [(start + i, "avg", (start + i) % 2, (start + i) // 2, T0, None, p) for i, p in enumerate(payloads)]
    rows += [r for r in rows if r[0] in copies]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def parsed(spark, payloads):
    return {r.seq: (r.key, r.value) for r in ops.parse_pairs(records(spark, payloads)).collect()}


def test_payload_rules(spark):
    got = parsed(spark, ["p,15,x", "p, 15 ", ",3", "P,3", "p ,3", "p,-3", "p,3e1", "p,\t2.5\t", "p,+4"])
    assert got == {0: ("p", 15.0), 1: ("p", 15.0), 2: ("", 3.0), 3: ("P", 3.0), 4: ("p ", 3.0),
                   5: ("p", -3.0), 6: ("p", 30.0), 7: ("p", 2.5), 8: ("p", 4.0)}


def test_streams_parse_each_payload_once(spark):
    rows = averages.prepared(records(spark, ["a,1.5", ",2", "b,", "c", None, "d,1e30,x"]))
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 1
    got = [(r.pkey, r.number, r.whole, r.rest, r.payload) for r in rows.orderBy("seq").collect()]
    none = "0.000000000000"
    assert got == [("a", 1.5, "1.500000000000", 0.0, None), ("", 2.0, "2.000000000000", 0.0, None), (None, None, none, None, "b,"),
                   (None, None, none, None, "c"), (None, None, none, None, None), ("d", 1e30, none, 1e30, None)]


def test_malformed_payloads(spark):
    bad = ["p", "p,", "p,x", None, "p;3", "p,NaN", "p,0x1A", "p,1e400", "p,1.5.2", "p,12\n", ""]
    df = records(spark, bad)
    assert ops.parse_pairs(df).count() == 0
    rej = ops.payload_rejects(df).collect()
    assert sorted(r.seq for r in rej) == list(range(len(bad)))
    assert [r.payload for r in rej if r.seq == 3] == [None]


def test_redeliveries_count_once(spark):
    df = records(spark, ["p,1", "p,2", "q,3"], copies=(1,))
    assert df.count() == 4
    assert ops.distinct_records(df).count() == 3
    assert sorted(r.seq for r in ops.parse_pairs(df).collect()) == [0, 1, 2]


FIXTURE = ["p,15", "a,4", "p,5", "p,25", "a,0", "z,7"]
MEANS = {0: 15.0, 1: 4.0, 2: 10.0, 3: 15.0, 4: 2.0, 5: 7.0}


def test_running_average_fixture(spark):
    r = ops.running_average(ops.parse_pairs(records(spark, FIXTURE)))
    assert {x.seq: x.mean for x in r.collect()} == MEANS
    assert {x.seq: x.n for x in r.collect()} == {0: 1, 1: 1, 2: 2, 3: 3, 4: 2, 5: 1}


def test_running_average_buckets_agree(spark):
    pairs = ops.parse_pairs(read_records(spark, data_dir("sf0.01"), glob="topic_records.parquet"))
    one = {r.seq: (r.n, r.mean) for r in ops.running_average(pairs).collect()}
    many = {r.seq: (r.n, r.mean) for r in ops.running_average(pairs, bucket_width=997).collect()}
    assert one == many


ARROW_SCHEMA = pa.schema([("seq", pa.int64()), ("topic", pa.string()), ("partition", pa.int32()),
                          ("offset", pa.int64()), ("ts", pa.timestamp("us", tz="UTC")), ("key", pa.string()),
                          ("value", pa.string())])


def _write_file(df, path):
    """Write a small record DataFrame as one Parquet file (the stream reads whole files)."""
    pq.write_table(pa.Table.from_pandas(df.toPandas(), schema=ARROW_SCHEMA, preserve_index=False), path)


def test_stream_equals_batch_across_restart(spark, tmp_path):
    src = tmp_path / "topic"
    src.mkdir()
    batch1 = records(spark, FIXTURE[:3]).orderBy("seq", ascending=False)
    batch2 = records(spark, FIXTURE, copies=(2,)).where("seq >= 3 OR seq = 2")
    out = work_dir(spark, "test-stream")

    def run():
        stream = read_records(spark, str(src), stream=True, max_files_per_trigger=1, glob="b*.parquet")
        run_in_two_stages(averages.new_records(stream), averages.RECORD, averages.running_means, out, "means", "available_now")

    _write_file(batch1, str(src / "b1.parquet"))
    run()
    time.sleep(1.1)
    _write_file(batch2, str(src / "b2.parquet"))
    run()
    got = {r.seq: r.mean for r in plans.read_means(spark, out).collect()}
    assert got == MEANS


def test_sink_holds_means_and_checkpoint_holds_sums(spark, tmp_path):
    (tmp_path / "topic_records.parquet").mkdir()
    out = work_dir(spark, "test-live")
    for name, part in (("a", records(spark, FIXTURE[:3])), ("b", records(spark, [*FIXTURE[3:], "p"], start=3))):
        _write_file(part, str(tmp_path / f"topic_records.parquet/{name}.parquet"))
        plans.running_average_stream_job(spark, str(tmp_path), out=out)
    rows = spark.read.parquet(f"{out}/means").collect()
    assert {r.seq: r.mean for r in rows} == {**MEANS, 6: None} and not any(r.late for r in rows)
    state = spark.read.format("statestore").load(f"{out}/checkpoint/means").select("key.key", "value.groupState.*")
    assert {r.key: (r.n, float(r.total), r.newest) for r in state.collect()} == {"p": (3, 45, 3), "a": (2, 4, 4), "z": (1, 7, 5)}


def test_means_of_a_frequent_key_come_in_slices():
    class State:
        exists, get = True, (2, "5.5", 0.0, 7)

        def update(self, values):
            self.get = values

    n, state = 2 * averages.SLICE + 5, State()
    seq = np.random.RandomState(5).permutation(n)
    rows = pd.DataFrame({"seq": seq, "key": "p", "value": seq / 4, "whole": [str(s / 4) for s in seq], "rest": 0.0, "topic": "avg",
                         "partition": np.int32(0), "offset": seq, "payload": None})
    parts = list(averages.emit_means(("p", 0), (rows[i : i + 999] for i in range(0, n, 999)), state))
    assert max(map(len, parts)) <= averages.SLICE
    got, at = pd.concat(parts), np.arange(n)
    assert (got.seq == at).all() and (got.offset == at).all() and (got.n == at + 3).all() and (got.late == (at < 7)).all()
    assert np.allclose(got["mean"], (5.5 + (at / 4).cumsum()) / (at + 3), rtol=1e-12)
    assert state.get[0] == n + 2 and float(state.get[1]) == 5.5 + n * (n - 1) / 8 and state.get[2:] == (0.0, n - 1)


def test_means_of_small_groups_keep_every_column():
    class State:
        exists = False

        def update(self, values):
            self.exists, self.get = True, values

    def emitted(key, state, **columns):
        rows = pd.DataFrame({"seq": [4, 2], "key": key, "value": [3.0, 1.0], "whole": ["3.0", "1.0"], "rest": 0.0, "topic": ["avg", None],
                             "partition": np.int32(1), "offset": [9, 8], "payload": None} | columns)
        (part,) = averages.emit_means((key, 0), iter([rows]), state)
        assert list(part.columns) == [field.split()[0] for field in averages.MEAN_OUTPUT.split(", ")]
        return part.astype(object).where(part.notna(), None).values.tolist()

    state = State()
    assert emitted("", state) == [[2, "", 1.0, 1, 1.0, False, None, 1, 8, None], [4, "", 3.0, 2, 2.0, False, "avg", 1, 9, None]]
    assert emitted("", state, seq=[3, 5])[0] == [3, "", 3.0, 3, 7 / 3, True, "avg", 1, 9, None]
    # Two payloads made up for this test that are no key,number pairs.
    bad = emitted(None, State(), value=None, payload=["x", "y,"])
    assert bad == [[4, None, None, None, None, False, "avg", 1, 9, "x"], [2, None, None, None, None, False, None, 1, 8, "y,"]]


def test_key_snapshots_fixture(spark, tmp_path):
    src = tmp_path / "topic"
    src.mkdir()
    _write_file(records(spark, FIXTURE, copies=(0, 4)), str(src / "b1.parquet"))
    out = work_dir(spark, "test-current")
    stream = read_records(spark, str(src), stream=True, glob="b*.parquet")
    run_in_two_stages(averages.new_increments(stream), averages.INCREMENT, averages.current_means, out, "snapshots",
                      "available_now", updates=True)
    got = {r.key: (r.n, r.mean) for r in plans.read_current(spark, out).collect()}
    assert got == {"a": (2, 2.0), "p": (3, 15.0), "z": (1, 7.0)}


def test_hourly_sums_are_left_to_the_aggregate(spark, tmp_path):
    # Payloads made up for this test: an empty key, a repeated record, three malformed ones and a very large number.
    df = records(spark, ["a,1", ",2", "a,0.1", "a,0.2", "b", None, "b,x", "c,1e30", "a,4"], copies=(0, 3))
    hour = F.timestamp_seconds(F.lit(T0.replace(tzinfo=datetime.timezone.utc).timestamp()) + F.floor(F.col("seq") / 8) * 3600 + 59)
    (tmp_path / "topic_records.parquet").mkdir()
    _write_file(df.withColumn("ts", hour), str(tmp_path / "topic_records.parquet/a.parquet"))
    out = work_dir(spark, "test-hourly")
    got = {(r.hour, r.key): (r.n, r.mean) for r in plans.hourly_average_stream(spark, str(tmp_path), out=out).collect()}
    later = T0 + datetime.timedelta(hours=1)
    assert got == {(T0, "a"): (3, 1.3 / 3), (T0, ""): (1, 2.0), (T0, "c"): (1, 1e30), (later, "a"): (1, 4.0)}
    passed = spark.read.schema(averages.INCREMENT).parquet(f"{out}/snapshots-source").collect()
    assert sorted((r.key, r.n) for r in passed) == [("", 1), *[("a", 1)] * 4, ("c", 1)]


def test_generated_pairs_are_seeded_and_uniform(spark):
    ids = spark.range(20000).withColumnRenamed("id", "seq")
    a = ops.generate_pairs(ids, 42)
    b = ops.generate_pairs(ids.repartition(7), 42)
    assert sorted(a.collect()) == sorted(b.collect())
    freq = {r.key: r["count"] for r in a.groupBy("key").count().collect()}
    assert len(freq) == 26 and all(0.03 <= n / 20000 <= 0.05 for n in freq.values())
    vals = {r.value for r in a.select("value").distinct().collect()}
    assert vals == set(range(26))


def test_published_payloads_parse_back(spark):
    pairs = ops.parse_pairs(records(spark, ["p,15", "a,9.9", "q,-3", "b,23e1", "c,0.1", ",7"]))
    pub = ops.publish_payloads(pairs).orderBy("seq").collect()
    assert {r.record_key for r in pub} == {None}
    again = records(spark, [r.payload for r in pub])
    assert sorted(ops.parse_pairs(again).collect()) == sorted(pairs.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", [
    ("distinct_records", plans.DISTINCT_RECORDS_SQL),
    ("parse_pairs", plans.PARSE_PAIRS_SQL),
    ("payload_rejects", plans.PAYLOAD_REJECTS_SQL),
    ("running_average", plans.RUNNING_AVERAGE_SQL),
    ("preview_records", plans.PREVIEW_RECORDS_SQL),
    ("generate_pairs", plans.GENERATE_PAIRS_SQL),
    ("publish_pairs", plans.PUBLISH_PAIRS_SQL),
    ("running_average_stream_job", plans.RUNNING_AVERAGE_STREAM_SQL),
    ("current_average_stream", plans.CURRENT_AVERAGE_SQL),
    ("hourly_average_stream", plans.HOURLY_AVERAGE_SQL),
])
def test_matches_duckdb(spark, folder, name, sql):
    d = data_dir(folder)
    assert_same_rows(getattr(plans, name)(spark, d), d, sql)


def test_strict_parsing_fails_on_malformed(spark):
    assert ops.parse_pairs(records(spark, ["p,1", "q,2"]), on_error="fail").count() == 2
    with pytest.raises(Exception):
        ops.parse_pairs(records(spark, ["p,1", "p,x"]), on_error="fail").collect()


def test_stream_reads_a_table_stored_as_a_folder(spark):
    folder = work_dir(spark, "test-topic-folder")
    spark.read.parquet(f"{data_dir('odd')}/topic_records.parquet").repartition(3) \
        .write.parquet(f"{folder}/topic_records.parquet")
    streamed = sorted(plans.running_average_stream_job(spark, folder).collect())
    batch = sorted(plans.running_average(spark, data_dir("odd")).select("seq", "key", "mean").collect())
    assert streamed == batch


def test_streams_do_not_depend_on_batch_order(spark, tmp_path):
    # The topic in three shuffled files, one per batch, with a stop after the first.
    folder = tmp_path / "shuffled"
    (folder / "topic_records.parquet").mkdir(parents=True)
    parts = spark.read.parquet(f"{data_dir('odd')}/topic_records.parquet").randomSplit([1.0, 1.0, 1.0], seed=3)
    means, current, hourly = (work_dir(spark, f"test-{name}") for name in ("means", "current", "hourly"))
    for take in (parts[:1], parts[1:]):
        for part in take:
            _write_file(part, str(folder / f"topic_records.parquet/p{time.time_ns()}.parquet"))
        got = plans.running_average_stream_job(spark, str(folder), out=means, max_files_per_trigger=1)
        latest = plans.current_average_stream(spark, str(folder), out=current, max_files_per_trigger=1)
        hours = plans.hourly_average_stream(spark, str(folder), out=hourly, max_files_per_trigger=1)
    assert_same_rows(got, data_dir("odd"), plans.RUNNING_AVERAGE_STREAM_SQL)
    assert_same_rows(latest, data_dir("odd"), plans.CURRENT_AVERAGE_SQL)
    assert_same_rows(hours, data_dir("odd"), plans.HOURLY_AVERAGE_SQL)
    rejects = plans.read_stream_rejects(spark, means).select("seq", "partition", "offset", "payload")
    assert_same_rows(rejects, data_dir("odd"), plans.PAYLOAD_REJECTS_SQL)


def test_very_large_and_very_small_numbers(spark, tmp_path):
    payloads = ["p,1e30", "p,3e30", "q,1e-13", "q,3.5e-12", "r,0.1", "r,0.2"]
    want = {0: 1e30, 1: 2e30, 2: 1e-13, 3: 1.8e-12, 4: 0.1, 5: 0.15}
    df = records(spark, payloads)
    batch = {r.seq: r.mean for r in ops.running_average(ops.parse_pairs(df)).collect()}
    assert batch == pytest.approx(want, rel=1e-12, abs=0)
    (tmp_path / "topic_records.parquet").mkdir()
    _write_file(df, str(tmp_path / "topic_records.parquet/a.parquet"))
    stream = {r.seq: r.mean for r in plans.running_average_stream_job(spark, str(tmp_path)).collect()}
    assert stream == pytest.approx(want, rel=1e-12, abs=0)
    current = {r.key: (r.n, r.mean) for r in plans.current_average_stream(spark, str(tmp_path)).collect()}
    assert current["p"] == (2, 2e30) and current["q"] == (2, pytest.approx(1.8e-12, rel=1e-12, abs=0))


def test_sequence_header(spark):
    rows = [([("other", b"x"), ("seq", bytes([0] * 7 + [9]))], 5), ([("other", b"x")], 6), ([], 7), (None, 8)]
    df = spark.createDataFrame(rows, "headers array<struct<key:string,value:binary>>, offset long")
    assert [r[0] for r in df.select(header_sequence()).collect()] == [9, 6, 7, 8]
