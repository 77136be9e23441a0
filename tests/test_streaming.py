"""Streams over landing folders: restarts from the checkpoint neither lose nor repeat
rows, and the final result equals the batch job's."""

import glob
import json
import os
import shutil

from pyspark.sql import functions as F

from shopscope.operators import actives as A
from shopscope.operators import changes as C
from shopscope.operators import logs as L
from shopscope.operators import orders as O
from shopscope.plans.logs import LogCollectionPaths, read_archive
from shopscope.sources.served import read_served
from shopscope.sources.tables import stream_table
from shopscope.streaming import actives as SA
from shopscope.streaming import alerts as SW
from shopscope.streaming import logs as SL
from shopscope.streaming import orders as SO
from shopscope.streaming.runner import LateRows, await_all
from tests.rows import app_logs, db_changes, image, order_msgs


def land(df, landing, index):
    """Write one landing file (the unit a micro-batch picks up)."""
    tmp = f"{landing}_tmp{index}"
    df.coalesce(1).write.parquet(tmp)
    os.makedirs(landing, exist_ok=True)
    (part,) = glob.glob(f"{tmp}/part-*.parquet")
    shutil.copy(part, f"{landing}/{index:04d}.parquet")


def startup(mid, **kw):
    return json.dumps({"type": "startup", "mid": mid, **kw})


def test_log_collection_survives_restart_and_drops_copies(spark, scratch):
    rows = [(i, f"2024-03-0{1 + i // 10} {i % 24:02d}:00:00",
             startup(f"m{i % 3}") if i % 4 == 0 else ('{"type":"event"}' if i % 7 else "{broken"))
            for i in range(30)]
    # Record 30 lands last but arrived at the collector days before the others.
    rows.append((30, "2024-02-20 00:00:00", '{"type":"event","mid":"late"}'))
    df = app_logs(spark, rows)
    landing = f"{scratch}/landing"
    # Record 9 is delivered twice, its copies in different files.
    chunks = [df.where("log_seq < 10"), df.where("log_seq = 9 OR (log_seq >= 10 AND log_seq < 20)"),
              df.where("log_seq >= 20")]
    paths = LogCollectionPaths.under(f"{scratch}/out")
    ckpt = f"{scratch}/ckpt"
    land(chunks[0], landing, 0)
    land(chunks[1], landing, 1)
    await_all([SL.start_log_collection(stream_table(spark, landing, "app_logs", max_files_per_trigger=1), paths, ckpt)])
    land(chunks[2], landing, 2)
    await_all([SL.start_log_collection(stream_table(spark, landing, "app_logs", max_files_per_trigger=1), paths, ckpt)])
    got = sorted(tuple(r) for r in SL.read_collected(spark, paths).collect())
    want = sorted(tuple(r) for r in L.collect_logs(df).collect())
    assert got == want
    assert read_archive(spark, paths.archive).count() == len(want)
    assert spark.read.parquet(paths.rejects).count() == df.where(F.col("body") == "{broken").count()


def test_stream_dau_bounded_state_and_restart(spark, scratch):
    landing, dau, ckpt = f"{scratch}/landing", f"{scratch}/dau", f"{scratch}/ckpt"
    first = app_logs(spark, [(1, "2024-03-01 10:00:00", startup("a")), (2, "2024-03-01 11:00:00", startup("a")),
                             (3, "2024-03-02 01:00:00", startup("b"))])
    later = app_logs(spark, [(4, "2024-03-02 05:00:00", startup("a")), (5, "2024-03-01 12:00:00", startup("b")),
                             (6, "2024-03-03 00:00:00", startup("a"))])
    after = app_logs(spark, [(7, "2024-03-01 13:00:00", startup("c")), (8, "2024-03-02 13:00:00", startup("c"))])
    much_later = app_logs(spark, [(9, "2024-03-01 14:00:00", startup("d")), (10, "2024-03-01 15:00:00", startup("a"))])
    land(first, landing, 0)
    await_all([SA.start_dau(stream_table(spark, landing, "app_logs", 1), dau, ckpt)])
    for i, df in enumerate([later, after, much_later], start=1):
        land(df, landing, i)
    late_rows = LateRows()
    spark.streams.addListener(late_rows)
    q = SA.start_dau(stream_table(spark, landing, "app_logs", 1), dau, ckpt)
    await_all([q])
    got = [(str(r["log_date"]), r["mid"]) for r in read_served(spark, dau, "dau").collect()]
    everything = first.unionByName(later).unionByName(after).unionByName(much_later)
    exact = {(str(r["log_date"]), r["mid"]) for r in A.daily_active_devices(everything).collect()}
    # At most one row per pair, and no pair outside the exact answer.
    assert len(got) == len(set(got)) and set(got) <= exact
    # Pairs whose startups all came before any later-dated batch are kept.
    assert {("2024-03-01", "a"), ("2024-03-01", "b"), ("2024-03-02", "a"), ("2024-03-02", "b"),
            ("2024-03-02", "c"), ("2024-03-03", "a")} <= set(got)
    # Day 03-01 is closed by the time the last file is read: its new device is dropped and reported.
    assert ("2024-03-01", "d") not in got
    assert late_rows.of_ended(q) >= 1
    assert late_rows.of_ended(q) == sum(op.numRowsDroppedByWatermark for p in q.recentProgress for op in p.stateOperators)
    spark.streams.removeListener(late_rows)
    snapshot = f"{scratch}/counts"
    await_all([SA.start_dau_counts(spark, dau, snapshot, f"{scratch}/ckpt_counts")])
    await_all([SA.start_dau_counts(spark, dau, snapshot, f"{scratch}/ckpt_counts")])
    totals = {str(r["log_date"]): r["dau"] for r in spark.read.parquet(snapshot).collect()}
    expected = {}
    for day, _ in got:
        expected[day] = expected.get(day, 0) + 1
    assert totals == expected


def test_stream_dau_pairs_equal_batch_when_nothing_is_late(spark, scratch):
    rows = [(i, f"2024-03-0{1 + i // 20} {i % 24:02d}:{i % 60:02d}:00", startup(f"m{i % 5}")) for i in range(60)]
    df = app_logs(spark, rows)
    landing = f"{scratch}/landing"
    for k in range(3):
        land(df.where(f"log_seq >= {k * 20} AND log_seq < {(k + 1) * 20}"), landing, k)
    await_all([SA.start_dau(stream_table(spark, landing, "app_logs", 1), f"{scratch}/dau", f"{scratch}/ckpt")])
    got = sorted((str(r["log_date"]), r["mid"]) for r in read_served(spark, f"{scratch}/dau", "dau").collect())
    want = sorted((str(r["log_date"]), r["mid"]) for r in A.daily_active_devices(df).collect())
    assert got == want


def test_order_stream_restart_and_sums(spark, scratch):
    values = [json.dumps({"id": str(i), "createTime": f"2024-03-0{1 + i % 2} 0{i % 3}:00:00",
                          "totalAmount": f"{i}.25", "consigneeTel": "13800000000"}) for i in range(12)]
    values[5] = "{bad"
    df = order_msgs(spark, values)
    landing = f"{scratch}/landing"
    land(df.where("msg_offset < 6"), landing, 0)
    await_all(SO.start_order_cleansing(stream_table(spark, landing, "order_msgs", 1), f"{scratch}/orders",
                                       f"{scratch}/rejects", f"{scratch}/ckpt"))
    await_all([SO.start_order_amount_by_hour(stream_table(spark, landing, "order_msgs", 1), f"{scratch}/sums",
                                             f"{scratch}/ckpt_sums")])
    land(df.where("msg_offset >= 6"), landing, 1)
    await_all(SO.start_order_cleansing(stream_table(spark, landing, "order_msgs", 1), f"{scratch}/orders",
                                       f"{scratch}/rejects", f"{scratch}/ckpt"))
    await_all([SO.start_order_amount_by_hour(stream_table(spark, landing, "order_msgs", 1), f"{scratch}/sums",
                                             f"{scratch}/ckpt_sums")])
    got = sorted(tuple(r) for r in read_served(spark, f"{scratch}/orders", "order").collect())
    want = sorted(tuple(r) for r in O.cleanse_orders(df).select(*read_served(spark, f"{scratch}/orders", "order").columns).collect())
    assert got == want and len(got) == 11
    assert spark.read.parquet(f"{scratch}/rejects").count() == 1
    sums = {(str(r["create_date"]), r["create_hour"]): r["order_amount"] for r in spark.read.parquet(f"{scratch}/sums").collect()}
    expected = {}
    for r in O.cleanse_orders(df).collect():
        k = (str(r["create_date"]), r["create_hour"])
        expected[k] = expected.get(k, 0) + r["total_amount"]
    assert sums == expected


def test_change_capture_stream_entry_read_twice_across_batches(spark, scratch):
    ins = [([], image(id="1", create_time="2024-03-01 08:00:00"))]
    e1 = db_changes(spark, [(1, "ROWDATA", "shopdb", "order_info", "INSERT", ins),
                            (2, "ROWDATA", "shopdb", "order_info", "INSERT", ins + ins)])
    e2 = db_changes(spark, [(2, "ROWDATA", "shopdb", "order_info", "INSERT", ins + ins),
                            (3, "HEARTBEAT", None, None, None, None)])
    landing = f"{scratch}/landing"
    land(e1, landing, 0)
    land(e2, landing, 1)
    for _ in range(2):
        await_all([SO.start_change_capture(stream_table(spark, landing, "db_changes", 1), f"{scratch}/msgs", f"{scratch}/topic",
                                           f"{scratch}/ckpt")])
    got = sorted((r["entry_seq"], r["row_no"]) for r in spark.read.parquet(f"{scratch}/msgs").collect())
    assert got == [(1, 0), (2, 0), (2, 1)]
    lines = [json.loads(r["value"]) for r in spark.read.text(f"{scratch}/topic").collect()]
    assert len(lines) == 3 and all(m["id"] == "1" for m in lines)
    want = C.change_capture(e1.unionByName(e2)).count()
    assert want == 3


def test_stream_source_reads_table_folders_and_single_files(spark, scratch, data_dir):
    from shopscope.sources.tables import read_table, stream_table_file
    tables = f"{data_dir}/sf0.001"
    single = read_table(spark, tables, "order_msgs")
    folder_root = f"{scratch}/tables"
    single.repartition(3).write.parquet(f"{folder_root}/order_msgs.parquet")
    for root in (tables, folder_root):
        q = stream_table_file(spark, root, "order_msgs").writeStream.format("parquet") \
            .option("checkpointLocation", f"{scratch}/ckpt_{len(root)}").trigger(availableNow=True) \
            .start(f"{scratch}/out_{len(root)}")
        await_all([q])
        assert spark.read.parquet(f"{scratch}/out_{len(root)}").count() == single.count()


def test_folder_topic_sink_publishes_each_message_once(spark, scratch):
    from shopscope.sinks.topics import folder_topic_sink
    df = app_logs(spark, [(1, "2024-03-01 00:00:00", startup("a")), (2, "2024-03-01 00:00:01", '{"type":"event"}'),
                          (3, "2024-03-01 00:00:02", "[1]")])
    land(df, f"{scratch}/landing", 0)
    routed = L.classify(stream_table(spark, f"{scratch}/landing", "app_logs")).where("accepted")
    for _ in range(2):
        await_all([folder_topic_sink(routed.select("topic", "value"), f"{scratch}/topics", f"{scratch}/ckpt")])
    got = sorted((r["topic"], json.loads(r["value"])["ts"]) for r in spark.read.text(f"{scratch}/topics").collect())
    assert got == [("event", 1709251201000), ("startup", 1709251200000)]


def test_archive_rebuild_recovers_what_the_stream_dropped(spark, scratch):
    from shopscope.plans import actives as PA
    from shopscope.plans import logs as PL
    landing, dau, ckpt = f"{scratch}/landing", f"{scratch}/stream_dau", f"{scratch}/ckpt"
    early = app_logs(spark, [(1, "2024-03-01 10:00:00", startup("a")), (2, "2024-03-04 10:00:00", startup("a"))])
    filler = app_logs(spark, [(3, "2024-03-04 10:30:00", startup("b"))])
    late = app_logs(spark, [(4, "2024-03-01 11:00:00", startup("d"))])
    after = app_logs(spark, [(5, "2024-03-04 11:00:00", startup("e"))])
    # The late-row filter uses the previous batch's watermark, so the late startup comes
    # two batches after the first one dated 2024-03-04.
    for i, df in enumerate([early, filler, late, after]):
        land(df, landing, i)
    await_all([SA.start_dau(stream_table(spark, landing, "app_logs", 1), dau, ckpt)])
    streamed = {(str(r["log_date"]), r["mid"]) for r in read_served(spark, dau, "dau").collect()}
    assert ("2024-03-01", "d") not in streamed
    everything = early.unionByName(filler).unionByName(late).unionByName(after)
    paths = PL.LogCollectionPaths.under(f"{scratch}/logs")
    PL.collect_logs_job(spark, everything, paths)
    rebuilt = PA.rebuild_dau_from_archive_job(spark, paths.archive, f"{scratch}/batch_dau", ["2024-03-01"])
    assert {(str(r["log_date"]), r["mid"]) for r in rebuilt.collect()} == {("2024-03-01", "a"), ("2024-03-01", "d")}


def test_alerts_follow_the_accounts_of_a_device(spark, scratch):
    line = '{"mid":"%s","uid":%s}'
    first = app_logs(spark, [(1, "2024-03-01 10:00:30", line % ("a", 1)), (2, "2024-03-01 10:04:00", line % ("a", '"2"')),
                             (3, "2024-03-01 10:04:59", line % ("a", '"3"')), (3, "2024-03-01 10:04:59", line % ("a", '"3"')),
                             (4, "2024-03-01 10:04:00", line % ("b", 1)), (5, "2024-03-01 10:04:00", line % ("b", '""'))])
    later = app_logs(spark, [(6, "2024-03-01 10:01:00", line % ("a", '"4"')), (7, "2024-03-01 10:05:00", line % ("b", '"2"')),
                             (8, "2024-03-01 10:10:00", line % ("b", '"3"'))])

    def alerts():
        await_all([SW.start_shared_device_alerts(stream_table(spark, f"{scratch}/landing", "app_logs", 1), f"{scratch}/alerts", f"{scratch}/ckpt")])
        return sorted((r.mid, f"{r.window_start:%H:%M}", r.accounts) for r in SW.read_alerts(spark, f"{scratch}/alerts").collect())

    land(first, f"{scratch}/landing", 0)
    assert alerts() == [("a", "10:00", 3)]
    land(later, f"{scratch}/landing", 1)
    assert alerts() == alerts() == [("a", "10:00", 4), ("a", "10:01", 3)]
