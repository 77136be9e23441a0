"""Writers of served tables, archives and topic folders.

Batch writers replace whole day partitions (dynamic partition overwrite), so a re-run of
a day neither doubles nor loses rows and leaves other days untouched.  Stream writers use
file sinks, whose commit log in the checkpoint makes each micro-batch land exactly once.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopscope.sources.tables import path_exists

#: Partition column that keeps batches of one day apart.
BATCH = "batch"


def replace_partitions(df: DataFrame, path: str, partition_col: str | list[str], fmt: str = "parquet",
                       max_records_per_file: int | None = None, rebalance: bool = True) -> None:
    """Write ``df`` partitioned by ``partition_col``, replacing only the partitions it holds.

    With ``rebalance`` the rows are first regrouped by the partition columns through a
    REBALANCE hint: adaptive execution splits a partition value that is too large for one
    task (a busy day) and merges small ones, so each task writes a few well-sized files.
    Pass ``rebalance=False`` when the input is already grouped by those columns.
    """
    cols = [partition_col] if isinstance(partition_col, str) else list(partition_col)
    if rebalance:
        df = df.hint("rebalance", *cols)
    writer = (df.write.mode("overwrite")
              .option("partitionOverwriteMode", "dynamic").partitionBy(*cols).format(fmt))
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.save(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a new (unpartitioned) table; fails when ``path`` already exists, so nothing
    is ever removed.  Tables that re-runs must replace are written with
    ``replace_partitions`` instead."""
    df.write.mode("errorifexists").format(fmt).save(path)


def batch_name(rows: DataFrame, *keys: str) -> str:
    """A name for a batch of input that the same keys always get, in any order."""
    return _name_from_sums([rows.agg(*_sums_of_keys(keys)).first()])


def batch_name_and_days(rows: DataFrame, day: Column, *keys: str) -> tuple[str, list[_dt.date | None]]:
    """The batch's ``batch_name`` and the days it has rows of, from one pass over the input."""
    by_day = rows.groupBy(day.alias("day")).agg(*_sums_of_keys(keys)).collect()
    return _name_from_sums(by_day), [row.day for row in by_day]


def _sums_of_keys(keys: tuple[str, ...]) -> list[Column]:
    return [F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*keys).cast("decimal(38,0)")).alias("total")]


def _name_from_sums(sums: list[Row]) -> str:
    n, total = sum(row.n for row in sums), sum(int(row.total or 0) for row in sums)
    return f"rows-{n}-{total % (1 << 64):016x}"


def replace_batch(df: DataFrame, path: str, partition_col: str | list[str], batch: str, fmt: str = "parquet",
                  rebalance: bool = True) -> None:
    """Write a batch's rows to a folder of its own inside each partition.

    Repeating the batch replaces its own rows; those of other batches stay, also on the
    same day.
    """
    cols = [partition_col] if isinstance(partition_col, str) else list(partition_col)
    replace_partitions(df.withColumn(BATCH, F.lit(batch)), path, [*cols, BATCH], fmt=fmt, rebalance=rebalance)


def add_batch(df: DataFrame, path: str, partition_col: str | list[str], batch: str, fmt: str = "parquet",
              rebalance: bool = True) -> None:
    """Add a batch's rows, in a folder of its own inside each partition; nothing that the table
    holds is touched.

    The folders are written under a name that readers skip, then each is renamed as a whole.
    One that an earlier attempt has put in place stays, so a stream that reads the table sees
    every file once.  The file system must rename folders in one step, as HDFS does.
    """
    cols = [partition_col] if isinstance(partition_col, str) else list(partition_col)
    staged = f"{path}/_adding/{uuid.uuid4().hex}"
    if rebalance:
        df = df.hint("rebalance", *cols)
    df.withColumn(BATCH, F.lit(batch)).write.partitionBy(*cols, BATCH).format(fmt).save(staged)
    new_path = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = new_path(path).getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration())

    def put_in_place(folder: str, depth: int) -> None:
        for status in files.listStatus(new_path(staged + folder)):
            inner = f"{folder}/{status.getPath().getName()}"
            if status.isDirectory() and depth:
                put_in_place(inner, depth - 1)
            elif status.isDirectory() and not files.exists(new_path(path + inner)):
                files.mkdirs(new_path(path + folder))
                if not files.rename(status.getPath(), new_path(path + inner)):
                    raise OSError(f"could not move {status.getPath()} to {path}{inner}")

    put_in_place("", len(cols))
    files.delete(new_path(staged), True)


def read_batch(spark: SparkSession, path: str, schema: T.StructType, batch: str) -> DataFrame:
    """What is stored of a batch; other batches' folders are not read."""
    stored = T.StructType([*schema.fields, T.StructField(BATCH, T.StringType())])
    return spark.read.schema(stored).parquet(path).where(F.col(BATCH) == batch).drop(BATCH)


def _note(spark: SparkSession, path: str, state: str, name: str = ""):
    note = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_runs/{state}/{name}".rstrip("/"))
    return note, note.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _write_note(spark: SparkSession, path: str, state: str, name: str) -> None:
    note, files = _note(spark, path, state, name)
    files.create(note, True).close()


def _notes(spark: SparkSession, path: str, state: str) -> set[str]:
    folder, files = _note(spark, path, state)
    return {status.getPath().getName() for status in files.listStatus(folder)} if files.exists(folder) else set()


def _open_runs(spark: SparkSession, path: str) -> set[str]:
    return _notes(spark, path, "started") - _notes(spark, path, "settled")


def start_batch(spark: SparkSession, path: str, batch: str) -> str:
    """Note beside the table at ``path`` that a run begins to write a batch to it; the run's name."""
    run = f"{batch}.{uuid.uuid4().hex}"
    _write_note(spark, path, "started", run)
    return run


def finish_batch(spark: SparkSession, path: str, run: str) -> None:
    """Note that the run has written its whole batch and all outputs made from it."""
    batch = run.partition(".")[0]
    _write_note(spark, path, "finished", batch)
    settle_batch(spark, path, batch, but=run)
    note, files = _note(spark, path, "started", run)
    files.delete(note, False)


def batch_finished(spark: SparkSession, path: str, batch: str) -> bool:
    note, files = _note(spark, path, "finished", batch)
    return files.exists(note)


def settle_batch(spark: SparkSession, path: str, batch: str, but: str | None = None) -> None:
    """Note that what runs which ended early have stored of a batch is in all outputs."""
    for run in _open_runs(spark, path) - {but}:
        if run.partition(".")[0] == batch:
            _write_note(spark, path, "settled", run)


def unsettled_batches(spark: SparkSession, path: str) -> list[str]:
    """Batches of which a run that ended early may have stored rows that its outputs lack."""
    return sorted({run.partition(".")[0] for run in _open_runs(spark, path)})


def not_in_other_batches(df: DataFrame, path: str, day_col: str, keys: list[str], batch: str,
                         days: DataFrame | list[_dt.date | None] | None = None) -> DataFrame:
    """Rows whose keys no other batch has stored in the table at ``path``.

    A record delivered in two batches thus counts once.  Only the keys of the batch's own
    days are read; ``days`` may give these days, or a cheaper source of them than ``df``.
    """
    spark = df.sparkSession
    if not path_exists(spark, path):
        return df
    own_days = days if isinstance(days, list) else [
        row[0] for row in (df if days is None else days).select(day_col).distinct().collect()]
    schema = T.StructType([df.schema[c] for c in (day_col, *keys)] + [T.StructField(BATCH, T.StringType())])
    stored = spark.read.schema(schema).parquet(path).where((F.col(BATCH) != batch) & F.col(day_col).isin(own_days))
    return df.join(stored.drop(BATCH), [day_col, *keys], "left_anti").select(*df.columns)


def stream_to_files(df: DataFrame, path: str, checkpoint: str, partition_col: str | list[str] | None = None,
                    fmt: str = "parquet", trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Append each micro-batch of ``df`` to a file table, exactly once across restarts.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``{"processingTime": "5 seconds"}``); by default everything available is processed.
    """
    writer = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if partition_col:
        cols = [partition_col] if isinstance(partition_col, str) else list(partition_col)
        writer = writer.partitionBy(*cols)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start(path)


def stream_to_job(df: DataFrame, job: Callable[[DataFrame], object], checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Run a batch job on each micro-batch of ``df``.  The job must bear repetition: a micro-batch
    that was interrupted runs again."""
    def run(batch: DataFrame, _batch_id: int) -> None:
        job(batch)

    return (df.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def stream_snapshot(df: DataFrame, path: str, checkpoint: str, day_col: str, trigger: dict | None = None,
                    name: str | None = None) -> StreamingQuery:
    """Keep a small aggregate current: each micro-batch of a complete-mode aggregation
    replaces the days it holds in the snapshot table, partitioned by ``day_col`` (a
    replayed batch rewrites the same content)."""

    def replace(batch: DataFrame, _batch_id: int) -> None:
        replace_partitions(batch, path, day_col, rebalance=False)

    writer = (df.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(replace))
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
