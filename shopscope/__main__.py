"""Command line: run a batch job or a continuous stream.

    python -m shopscope build-dau --logs /landing/app_logs --dau /served/dau --rejects /rejects/dau
    python -m shopscope stream-dau --landing /landing/app_logs --dau /served/dau --checkpoint /ckpt/dau --every "5 seconds"

Inputs are parquet datasets with the input tables' columns; outputs are folders.
Without ``--every`` a stream processes what is available and stops.
"""

from __future__ import annotations

import argparse
import sys

from shopscope.runtime import build_session


def _trigger(args) -> dict | None:
    return {"processingTime": args.every} if getattr(args, "every", None) else None


def _days(text: str | None) -> list[str] | None:
    return [d for d in text.split(",") if d] if text else None


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shopscope", description=__doc__.split("\n")[0])
    parser.add_argument("--master", default=None, help="Spark master (default: the environment's)")
    sub = parser.add_subparsers(dest="command", required=True)

    def cmd(name: str, help_text: str, *options: str, optional: tuple[str, ...] = ()):
        p = sub.add_parser(name, help=help_text)
        for o in options:
            p.add_argument(f"--{o}", required=True)
        for o in optional:
            p.add_argument(f"--{o}", default=None)
        return p

    cmd("collect-logs", "stamp, archive, route and reject landed logs", "logs", "out")
    cmd("build-dau", "write the dau table from landed logs", "logs", "dau", "rejects")
    cmd("incremental-dau", "append unseen devices and extend the seen sets (those of --seen, or of earlier runs)",
        "logs", "dau", "seen-out", optional=("seen",))
    cmd("rebuild-dau", "rebuild dau days from the log archive", "archive", "dau", optional=("days",))
    cmd("cleanse-orders", "order topic messages to the order table", "msgs", "orders", "rejects")
    cmd("capture-changes", "inserted order rows to order messages", "changes", "messages", "topic",
        optional=("database", "table"))
    cmd("changes-to-orders", "inserted order rows straight to the order table", "changes", "orders", "rejects",
        optional=("database", "table"))
    cmd("apply-order-changes", "inserts, updates and deletes to the current order table", "changes", "store", "orders", "rejects")
    cmd("build-daycount", "units per user and SKU from the order database, as a catalog table", "changes", "table", "path", "rejects")
    cmd("export-sales", "publish warehouse sale days (one --day, or all), from a folder (--sales) or a catalog table "
        "(--sales-table)", "served", optional=("sales", "sales-table", "day", "rejects"))
    cmd("realtime-report", "whole flow from new logs and database changes through their topics to the day report",
        "out", optional=("logs", "changes", "kafka-servers"))
    for name, help_text, opts in [
        ("stream-logs", "continuous log collection", ("landing", "out", "checkpoints")),
        ("stream-dau", "continuous daily active devices (from --landing logs, or the startup topic's folder "
         "with --topic-folder)", ("dau", "checkpoint")),
        ("stream-orders", "continuous order cleansing (from --landing files, a published --topic-folder, "
         "or a Kafka topic with --kafka-servers and --topic)", ("orders", "rejects", "checkpoints")),
        ("stream-changes", "continuous change capture", ("landing", "messages", "topic", "checkpoint")),
    ]:
        extra = {"stream-dau": ("landing", "topic-folder"),
                 "stream-orders": ("landing", "topic-folder", "kafka-servers", "topic")}.get(name, ())
        cmd(name, help_text, *opts, optional=("every",) + extra)

    args = parser.parse_args(argv)
    spark = build_session(args.master)
    from shopscope.plans import actives, changes, current_orders, logs, orders, purchases, realtime, sales
    from shopscope.sources.tables import read_catalog_table, read_path, stream_table
    from shopscope.sources.topics import kafka_topic_stream, stamped_records, text_topic_stream
    from shopscope.streaming import actives as SA
    from shopscope.streaming import logs as SL
    from shopscope.streaming import orders as SO
    from shopscope.streaming.runner import await_all

    c = args.command
    if c == "collect-logs":
        logs.collect_logs_job(spark, read_path(spark, args.logs, "app_logs"), logs.LogCollectionPaths.under(args.out))
    elif c == "build-dau":
        actives.build_dau_job(spark, read_path(spark, args.logs, "app_logs"), args.dau, args.rejects)
    elif c == "incremental-dau":
        actives.incremental_dau_job(spark, read_path(spark, args.logs, "app_logs"),
                                    args.seen and read_path(spark, args.seen, "seen_devices"), args.dau, args.seen_out)
    elif c == "rebuild-dau":
        actives.rebuild_dau_from_archive_job(spark, args.archive, args.dau, _days(args.days))
    elif c == "cleanse-orders":
        orders.cleanse_orders_job(spark, read_path(spark, args.msgs, "order_msgs"), args.orders, args.rejects)
    elif c in ("capture-changes", "changes-to-orders"):
        kw = {k: v for k, v in (("database", args.database), ("table", args.table)) if v}
        entries = read_path(spark, args.changes, "db_changes")
        if c == "capture-changes":
            changes.change_capture_job(spark, entries, args.messages, args.topic, **kw)
        else:
            changes.changes_to_orders_job(spark, entries, args.orders, args.rejects, **kw)
    elif c == "apply-order-changes":
        current_orders.apply_order_changes_job(spark, read_path(spark, args.changes, "db_changes"), args.store, args.orders, args.rejects)
    elif c == "build-daycount":
        purchases.build_daycount_table_job(spark, read_path(spark, args.changes, "db_changes"), args.table, args.path, args.rejects)
    elif c == "export-sales":
        if not (args.sales or args.sales_table):
            parser.error("export-sales needs --sales or --sales-table")
        rows = (read_path(spark, args.sales, "sale_daycount") if args.sales
                else read_catalog_table(spark, args.sales_table, "sale_daycount"))
        if args.day:
            sales.export_day_job(spark, rows, args.day, args.served)
        else:
            if not args.rejects:
                parser.error("export-sales without --day needs --rejects")
            sales.export_backfill_job(spark, rows, args.served, args.rejects)
    elif c == "realtime-report":
        realtime.realtime_flow_job(spark, args.logs and read_path(spark, args.logs, "app_logs"),
                                   args.changes and read_path(spark, args.changes, "db_changes"), args.out,
                                   args.kafka_servers).orderBy("day").show(1000, truncate=False)
    elif c == "stream-logs":
        paths = logs.LogCollectionPaths.under(args.out)
        await_all([SL.start_log_collection(stream_table(spark, args.landing, "app_logs"), paths, f"{args.checkpoints}/collection",
                                           trigger=_trigger(args))])
    elif c == "stream-dau":
        if args.topic_folder:
            records = stamped_records(text_topic_stream(spark, args.topic_folder))
        elif args.landing:
            records = stream_table(spark, args.landing, "app_logs")
        else:
            parser.error("stream-dau needs --landing or --topic-folder")
        await_all([SA.start_dau(records, args.dau, args.checkpoint, trigger=_trigger(args))])
    elif c == "stream-orders":
        if args.kafka_servers:
            if not args.topic:
                parser.error("stream-orders with --kafka-servers needs --topic")
            msgs = kafka_topic_stream(spark, args.kafka_servers, args.topic)
        elif args.topic_folder:
            msgs = text_topic_stream(spark, args.topic_folder)
        elif args.landing:
            msgs = stream_table(spark, args.landing, "order_msgs")
        else:
            parser.error("stream-orders needs --landing, --topic-folder or --kafka-servers")
        await_all(SO.start_order_cleansing(msgs, args.orders, args.rejects, args.checkpoints, trigger=_trigger(args)))
    elif c == "stream-changes":
        await_all([SO.start_change_capture(stream_table(spark, args.landing, "db_changes"), args.messages, args.topic,
                                           args.checkpoint, trigger=_trigger(args))])
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
