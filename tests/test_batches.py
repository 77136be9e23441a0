"""Batches that share a day, exact acceptance of input texts, and topics read back.

All bodies, ids and times are made up for the tests, the broken ones on purpose.
"""

import os

import pytest
from pyspark.sql import functions as F

from shopscope.functions.money import to_money
from shopscope.operators import actives as A
from shopscope.operators import changes as C
from shopscope.operators import logs as L
from shopscope.operators import orders as O
from shopscope.operators import sales as S
from shopscope.plans import actives as PA
from shopscope.plans import changes as PC
from shopscope.plans import logs as PL
from shopscope.plans import orders as PO
from shopscope.sinks.files import batch_name, batch_name_and_days
from shopscope.sources.served import read_served
from shopscope.sources.tables import stream_table
from shopscope.sources.topics import stamped_records, text_topic_stream
from shopscope.streaming import actives as SA
from shopscope.streaming import logs as SL
from shopscope.streaming import orders as SO
from shopscope.streaming.runner import await_all
from tests.rows import app_logs, db_changes, image, order_msgs, sale_rows

START = '{"type":"startup","mid":"%s"}'
ORDER = '{"id":"%s","createTime":"2024-03-01 10:00:00","totalAmount":"1.50"}'


def test_log_batches_of_one_day_add_up(spark, scratch):
    rows = [(i, f"2024-03-01 1{i}:00:00", START % i) for i in range(4)]
    first, second = app_logs(spark, rows[:2]), app_logs(spark, rows[1:])  # record 1 is in both
    paths = PL.LogCollectionPaths.under(f"{scratch}/logs")
    for batch in (first, second, first, second):
        PL.collect_logs_job(spark, batch, paths)
    assert sorted(r[0] for r in spark.read.parquet(paths.records).select("log_seq").collect()) == [0, 1, 2, 3]
    assert PL.read_archive(spark, paths.archive).count() == 4 == PL.read_topic(spark, paths.topics).count()


def test_order_and_change_batches_of_one_day_add_up(spark, scratch):
    msgs = order_msgs(spark, [ORDER % i for i in range(3)] + ["{"])
    entries = db_changes(spark, [(i, "ROWDATA", "shopdb", "order_info", "INSERT",
                                  [([], image(id=str(i), create_time="2024-03-01 10:00:00"))]) for i in range(3)])
    for low, high in ((0, 1), (1, 3), (0, 1), (1, 3)):
        PO.cleanse_orders_job(spark, msgs.where(F.col("msg_offset").between(low, high)), f"{scratch}/o", f"{scratch}/r")
        some = entries.where(F.col("entry_seq").between(low, high))
        PC.change_capture_job(spark, some, f"{scratch}/m", f"{scratch}/t")
        PC.changes_to_orders_job(spark, some, f"{scratch}/co", f"{scratch}/cr")
    assert read_served(spark, f"{scratch}/o", "order").count() == 3 and spark.read.parquet(f"{scratch}/r").count() == 1
    assert spark.read.parquet(f"{scratch}/m").count() == 3 == spark.read.text(f"{scratch}/t").count()
    assert spark.read.parquet(f"{scratch}/co").count() == 3


def test_batches_are_read_once_for_their_name_and_days_and_once_for_their_rows(spark, scratch):
    reads = spark.sparkContext.accumulator(0)

    def counted(df):
        def passed(row):
            reads.add(1)
            return row
        return spark.createDataFrame(df.rdd.map(passed), df.schema)

    paths = PL.LogCollectionPaths.under(f"{scratch}/logs")
    for i in (0, 2):  # the second batch meets the first one's rows
        PL.collect_logs_job(spark, counted(app_logs(spark, [(i, "2024-03-01 10:00:00", START % i), (i + 1, "2024-03-02 10:00:00", "{")])), paths)
        entries = db_changes(spark, [(i, "ROWDATA", "shopdb", "order_info", "INSERT", [([], image(id="1"))])])
        PC.change_capture_job(spark, counted(entries), f"{scratch}/m", f"{scratch}/t")
        assert reads.value == 6 * (i // 2 + 1)


def test_a_batch_has_the_same_name_with_and_without_its_days(spark):
    rows = [(None, "2024-03-01"), (1, "2024-03-01"), (1, "2024-03-01"), (-5, None), (7, "2024-03-02")]
    for some in (rows, rows[:1], []):
        df = spark.createDataFrame(some, "seq long, day string")
        name, days = batch_name_and_days(df, F.col("day"), "seq")
        assert name == batch_name(df, "seq") and set(days) == {day for _, day in some} and len(days) == len(set(days))
        if some is rows:
            assert name == "rows-5-cceb5bd6cf5285db"  # tables in use have folders of such names


@pytest.mark.parametrize("fails_at", [1, 2, 3, 4])
def test_records_of_a_run_that_ended_early_are_published(spark, scratch, monkeypatch, fails_at):
    def stop_early(module):
        write, calls = module.add_batch, []

        def add_batch(*args, **options):
            calls.append(1)
            if len(calls) == fails_at:
                raise OSError("made up for the test")
            write(*args, **options)
        monkeypatch.setattr(module, "add_batch", add_batch)

    rows = [(0, "2024-03-01 10:00:00", START % 0), (1, "2024-03-01 11:00:00", "{"), (2, "2024-03-01 12:00:00", START % 2)]
    paths = PL.LogCollectionPaths.under(f"{scratch}/logs")
    entries = db_changes(spark, [(i, "ROWDATA", "shopdb", "order_info", "INSERT",
                                  [([], image(id=str(i), create_time="2024-03-01 10:00:00"))]) for i in range(3)])
    stop_early(PL)
    with pytest.raises(OSError):
        PL.collect_logs_job(spark, app_logs(spark, rows[:2]), paths)
    if fails_at <= 2:
        stop_early(PC)
        with pytest.raises(OSError):
            PC.change_capture_job(spark, entries.where("entry_seq < 2"), f"{scratch}/m", f"{scratch}/t")
    monkeypatch.undo()
    for _ in range(2):
        PL.collect_logs_job(spark, app_logs(spark, rows), paths)
        PC.change_capture_job(spark, entries, f"{scratch}/m", f"{scratch}/t")
    assert PL.read_archive(spark, paths.archive).count() == 2 == PL.read_topic(spark, paths.topics).count()
    assert [r.log_seq for r in spark.read.parquet(paths.rejects).collect()] == [1]
    assert spark.read.parquet(f"{scratch}/m").count() == 3 == spark.read.text(f"{scratch}/t").count()


def test_incremental_runs_count_a_device_once(spark, scratch):
    seen = spark.createDataFrame([("dau:2024-03-01", "x")], "set_key string, member string")
    logs = [app_logs(spark, [(1, "2024-03-01 10:00:00", START % "a"), (2, "2024-03-01 11:00:00", START % "x")]),
            app_logs(spark, [(3, "2024-03-01 12:00:00", START % "a"), (4, "2024-03-01 13:00:00", START % "b")]),
            app_logs(spark, [(5, "2024-03-01 12:00:00", START % "x")])]
    for batch, dump in ((0, "one"), (0, "one"), (1, "two"), (0, "two"), (1, "one"), (2, "one")):
        PA.incremental_dau_job(spark, logs[batch], seen, f"{scratch}/dau", f"{scratch}/{dump}")
    assert sorted(r.mid for r in read_served(spark, f"{scratch}/dau", "dau").collect()) == ["a", "b"]
    assert sorted(r.member for r in PA.read_seen_dump(spark, f"{scratch}/one").collect()) == ["a", "b", "x"]


def test_devices_of_a_run_that_ended_early_are_marked_seen(spark, scratch, monkeypatch):
    def fail(*_, **__):
        raise OSError("made up for the test")

    seen = spark.createDataFrame([("dau:2024-03-01", "x")], "set_key string, member string")
    rows = [(1, "2024-03-01 10:00:00", START % "a"), (2, "2024-03-01 11:00:00", START % "b")]
    with monkeypatch.context() as m:
        m.setattr(PA.A, "set_members", fail)
        with pytest.raises(OSError):
            PA.incremental_dau_job(spark, app_logs(spark, rows[:1]), seen, f"{scratch}/dau", f"{scratch}/seen")
    PA.incremental_dau_job(spark, app_logs(spark, rows[1:]), seen, f"{scratch}/dau", f"{scratch}/seen")
    assert sorted(r.mid for r in read_served(spark, f"{scratch}/dau", "dau").collect()) == ["a", "b"]
    assert sorted(r.member for r in PA.read_seen_dump(spark, f"{scratch}/seen").collect()) == ["a", "b", "x"]


def test_incremental_runs_go_on_from_their_own_dump(spark, scratch, monkeypatch):
    seen = spark.createDataFrame([("dau:2024-03-01", "x"), ("dau:2024-02-01", "old")], "set_key string, member string")
    dau, dump = f"{scratch}/dau", f"{scratch}/seen"
    first = app_logs(spark, [(1, "2024-03-01 10:00:00", START % "a")])
    second = app_logs(spark, [(2, "2024-03-01 11:00:00", START % "x"), (3, "2024-03-01 12:00:00", START % "c")])
    third = app_logs(spark, [(4, "2024-03-02 10:00:00", START % "a"), (5, "2024-03-01 13:00:00", START % "c")])
    PA.incremental_dau_job(spark, first, seen, dau, dump)
    with monkeypatch.context() as m:
        m.setattr(PA.A, "set_members", lambda _: 1 / 0)
        with pytest.raises(ZeroDivisionError):  # rows stored, devices not marked
            PA.incremental_dau_job(spark, second, None, dau, dump)
    # The first batch runs again and marks the second's device; its own device stays marked.
    PA.incremental_dau_job(spark, first, None, dau, dump)
    marked = [("dau:2024-02-01", "old"), *(("dau:2024-03-01", m) for m in "acx")]
    assert sorted(map(tuple, PA.read_seen_dump(spark, dump).collect())) == marked
    assert [(str(r.log_date), r.mid) for r in PA.incremental_dau_job(spark, third, None, dau, dump).collect()] == [("2024-03-02", "a")]
    assert sorted(map(tuple, PA.read_seen_dump(spark, dump).collect())) == [*marked, ("dau:2024-03-02", "a")]
    found = sorted((str(r.log_date), r.mid) for r in read_served(spark, dau, "dau").collect())
    assert found == [("2024-03-01", "a"), ("2024-03-01", "c"), ("2024-03-02", "a")]
    PA.incremental_dau_job(spark, first, None, f"{scratch}/other_dau", f"{scratch}/new_dump")
    assert [r.member for r in PA.read_seen_dump(spark, f"{scratch}/new_dump").collect()] == ["a"]


def test_archived_startups_of_one_instant_rank_by_their_values(spark, scratch):
    bodies = ['{"type":"startup","mid":"a","uid":"1"}', '{"type":"startup","mid":"a"}', '{"type":"startup","mid":"a","area":"x"}']
    paths = PL.LogCollectionPaths.under(f"{scratch}/logs")
    PL.collect_logs_job(spark, app_logs(spark, [(i, "2024-03-01 10:00:00", b) for i, b in enumerate(bodies)]), paths)
    [row] = PA.rebuild_dau_from_archive_job(spark, paths.archive, f"{scratch}/dau").collect()
    assert (row.uid, row.area) == (None, None)


def test_only_archived_lines_that_may_be_startups_are_parsed(spark):
    values = [START % "a", r'{"type":"st\u0061rtup","mid":"b"}', '{"type":"event","mid":"startup"}', '{"type":"event","mid":"c"}',
              '{"type":"startup","mid":""}', "startup", "", None]
    starts = PA.archived_startups(spark.createDataFrame([(v,) for v in values], "value string").selectExpr("DATE '2024-03-01' AS log_date", "value"))
    assert sorted(r.mid for r in starts.collect()) == ["a", "b"]
    plan = starts._jdf.queryExecution().optimizedPlan().toString()
    assert "Contains(value" in plan[plan.index("Generate"):]  # tested before the parse


def test_amounts_round_on_their_third_place(spark):
    texts = ["0.00499999999999999999999", "0.005", "-1.0050000000000000000001", "12", "1.5E2", ".12599999999999999999999"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(to_money(F.col("t")).cast("string")).collect()
    assert [r[0] for r in rows] == ["0.00", "0.01", "-1.01", "12.00", "150.00", "0.13"]


def test_only_one_whole_object_is_accepted(spark):
    good = ['{"a":1}', ' {"a":1}\n', '{"a":1,"a":2}', "{}"]
    bad = ['{"a":1} x', '{"a":1}{"b":1}', '{"a":1}}', '{"a":1},2', '{"a":1}],[2', "[1]", "1", '"x"', "", None, "null"]
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    rows = [(i, "2024-03-01 10:00:00", b) for i, b in enumerate(good + bad)]
    assert sorted(r.log_seq for r in L.stamp_logs(app_logs(spark, rows)).collect()) == list(range(len(good)))


def test_a_final_newline_is_not_part_of_a_time_amount_or_key(spark):
    rows = order_msgs(spark, [ORDER % 1, (ORDER % 2).replace(":00:00", r":00:00\n"), (ORDER % 3).replace("1.50", r"1.50\n")])
    assert [r.id for r in O.cleanse_orders(rows).collect()] == ["1"]
    seen = spark.createDataFrame([("dau:2024-03-01", "a"), ("dau:2024-03-01\n", "b")], "set_key string, member string")
    assert [r.mid for r in A.seen_devices_load(seen).collect()] == ["a"]


def test_columns_that_get_the_same_key(spark):
    rows = db_changes(spark, [(1, "ROWDATA", "shopdb", "order_info", "INSERT", [([], image(user_id="1", userId="2", area=None))])])
    assert [r.json for r in C.change_to_json(rows).collect()] in (['{"userId":"1","area":null}'], ['{"userId":"1"}'])


@pytest.mark.parametrize("top_rows", [30, S.TOP_ROWS])  # deeper pages are cut from the whole ranking
def test_pages_hold_every_tied_row_once(spark, monkeypatch, top_rows):
    monkeypatch.setattr(S, "TOP_ROWS", top_rows)
    rows = sale_rows(spark, [dict(sku_name="same name", order_count=i) for i in range(60)]).repartition(7)
    found = [r.order_count for page in range(1, 8) for r in S.page(rows, "name", page, 9).collect()]
    assert sorted(found) == list(range(60))


def test_whole_prices_have_no_fraction(spark):
    rows = sale_rows(spark, [dict(sku_price=x) for x in (25.0, 2.5, 12345678.9, 3e7, 0.00012)])
    assert {r.value for r in S.facet(rows, "sku_price", 5).collect()} == {"25", "2.5", "12345678.9", "30000000", "0.00012"}


def test_bodies_stay_out_of_the_shuffle(spark):
    logs = app_logs(spark, [(1, "2024-03-01 10:00:00", START % "a")])
    for df in (L.route_logs(logs), A.decode_startups(logs)[0], A.startup_time_parts(logs), A.startup_rejects(logs)):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        above = plan[:plan.index("RepartitionByExpression")]
        assert "body" not in above and "body" not in plan[plan.index("RepartitionByExpression"):].split("\n")[1]


def test_old_and_late_lines_survive_the_log_stream(spark, scratch):
    lines = [(1, "2024-03-05 10:00:00"), (2, "2024-03-05 11:00:00"), (3, "2024-03-02 10:00:00"), (1, "2024-03-05 10:00:00")]
    for i, (seq, at) in enumerate(lines):
        app_logs(spark, [(seq, at, START % seq)]).coalesce(1).write.parquet(f"{scratch}/in/{i}")
    for folder, _, names in os.walk(f"{scratch}/in"):
        for name in names:
            os.utime(os.path.join(folder, name), (0, 0))  # files dated 1970
    source = spark.readStream.schema(app_logs(spark, []).schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in/*")
    paths = PL.LogCollectionPaths.under(f"{scratch}/out")
    await_all([SL.start_log_collection(source, paths, f"{scratch}/ckpt")])
    assert sorted(r.log_seq for r in SL.read_collected(spark, paths).collect()) == [1, 2, 3]


def test_published_topics_feed_the_streams(spark, scratch):
    logs = app_logs(spark, [(1, "2024-03-01 10:00:00", START % "a"), (2, "2024-03-01 11:00:00", START % "a"),
                            (3, "2024-03-02 10:00:00", START % "b"), (4, "2024-03-02 10:00:00", '{"type":"event","mid":"c"}')])
    paths = PL.LogCollectionPaths.under(f"{scratch}/logs")
    PL.collect_logs_job(spark, logs, paths)
    startups = stamped_records(text_topic_stream(spark, f"{paths.topics}/topic=startup"))
    await_all([SA.start_dau(startups, f"{scratch}/dau", f"{scratch}/ckpt1")])
    assert sorted((str(r.log_date), r.mid) for r in read_served(spark, f"{scratch}/dau", "dau").collect()) == [
        ("2024-03-01", "a"), ("2024-03-02", "b")]
    entries = db_changes(spark, [(1, "ROWDATA", "shopdb", "order_info", "INSERT",
                                  [([], image(id="7", create_time="2024-03-01 10:00:00", total_amount="2.50"))])])
    PC.change_capture_job(spark, entries, f"{scratch}/m", f"{scratch}/topic")
    await_all(SO.start_order_cleansing(text_topic_stream(spark, f"{scratch}/topic"), f"{scratch}/o", f"{scratch}/r", f"{scratch}/ckpt2"))
    assert [(r.id, str(r.total_amount)) for r in read_served(spark, f"{scratch}/o", "order").collect()] == [("7", "2.50")]
