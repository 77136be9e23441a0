"""Daily-active-device jobs and queries.

* ``build_dau_job`` writes the dau table (one row per device and UTC day, from its first
  startup), replacing the days it rebuilds, and quarantines startups without a device.
* ``incremental_dau_job`` appends only devices not yet counted for their day and then
  extends the per-day sets of counted devices (rows are stored before devices are marked).
* ``rebuild_dau_from_archive_job`` recomputes chosen days from the daily log archive,
  recovering startups a stream dropped as too late.
"""

from __future__ import annotations

from collections.abc import Iterable
import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope import schemas
from shopscope.functions import json as J
from shopscope.functions.time import instant_parts, parse_day
from shopscope.operators import actives as A
from shopscope.operators.logs import has_device, is_startup
from shopscope.plans import params
from shopscope.plans.logs import LogCollectionPaths, collect_logs_job, read_archive
from shopscope.runtime import fresh_dir
from shopscope.sinks.files import (batch_name, finish_batch, not_in_other_batches, read_batch, replace_batch,
                                   replace_partitions, settle_batch, start_batch, unsettled_batches, write_table)
from shopscope.sources.served import read_served
from shopscope.sources.tables import path_exists, read_table


def build_dau_job(spark: SparkSession, records: DataFrame, dau_path: str, rejects_path: str) -> DataFrame:
    """Write the dau table and the no-device rejects (by arrival day); both replace only
    the days they hold."""
    replace_partitions(A.daily_active_devices(records), dau_path, "log_date")
    replace_partitions(A.startup_rejects(records), rejects_path, "log_date")
    return read_served(spark, dau_path, "dau")


def incremental_dau_job(spark: SparkSession, records: DataFrame, seen: DataFrame | None, dau_path: str,
                        seen_out_path: str) -> DataFrame:
    """Add devices counted neither in ``seen`` nor in the dau table, then extend the set dump at
    ``seen_out_path`` by all members that it lacks; returns the added rows.

    Without ``seen`` the job goes on from the dump at ``seen_out_path``, if there is one, and
    reads only the sets of the days that have new logs.  The new rows are first staged in a folder of this run, so that the stored rows and the
    devices marked seen are the same rows.  Each device has one row a day however often and
    with whatever dumps the job runs.  If a run ends after storing rows, the next one marks
    their devices too.
    """
    batch = batch_name(records, "log_seq")
    staged = fresh_dir(spark, "new-devices")
    days = records.select(instant_parts(F.col("received_at"))[0].alias("log_date")).distinct()
    dump = (read_seen_dump(spark, seen_out_path) if path_exists(spark, seen_out_path)
            else spark.createDataFrame([], schemas.SEEN_DEVICES))
    fresh = A.dau_incremental(records, _same_sets(dump, A.set_keys(days)) if seen is None else seen)
    write_table(not_in_other_batches(fresh, dau_path, "log_date", ["mid"], batch, days), staged)
    rows = spark.read.schema(schemas.DAU).parquet(staged)
    unmarked = [other for other in unsettled_batches(spark, dau_path) if other != batch]
    run = start_batch(spark, dau_path, batch)
    replace_batch(rows, dau_path, "log_date", batch)
    members = A.set_members(rows)
    for other in unmarked:
        members = members.unionByName(A.set_members(read_batch(spark, dau_path, schemas.DAU, other)))
    if seen is None:
        dump = _same_sets(dump, members)
    else:
        members = members.unionByName(seen.select("set_key", "member"))
    missing = members.dropDuplicates(["set_key", "member"]).join(dump, ["set_key", "member"], "left_anti")
    # Named for the run: a repeated batch must not replace members that it marked before.
    replace_batch(missing, seen_out_path, "set_key", run)
    for other in unmarked:
        settle_batch(spark, dau_path, other)
    finish_batch(spark, dau_path, run)
    return rows


def _same_sets(dump: DataFrame, sets: DataFrame) -> DataFrame:
    """The part of a dump that holds the same sets (one a day); other folders are not read."""
    return dump.where(F.col("set_key").isin([row[0] for row in sets.select("set_key").distinct().collect()]))


def read_seen_dump(spark: SparkSession, path: str) -> DataFrame:
    """A set dump written by ``incremental_dau_job`` (one folder per set key)."""
    return spark.read.schema(schemas.SEEN_DEVICES).parquet(path).select("set_key", "member")


def archived_startups(lines: DataFrame) -> DataFrame:
    """Startups from archived stamped lines (log_date, value): ts is the stamped ts."""
    candidates = lines.where(A.may_be_startup(F.col("value")))
    fields = J.parse_fields(candidates, "value", ["log_date"], lambda v: [
        (is_startup(v) & has_device(v)).alias("usable"),
        J.text(v, "ts").cast("long").alias("ts"),
        J.text(v, "mid").alias("mid"),
        *[J.text(v, a).alias(a) for a in A.ATTRIBUTES],
        J.text(v, "type").alias("log_type"),
    ])
    # The archive keeps no landing order; equal first instants fall back to the values.
    return fields.where("usable").select(
        "log_date", "ts", F.lit(None).cast("long").alias("log_seq"), "mid", *A.ATTRIBUTES, "log_type")


def rebuild_dau_from_archive_job(spark: SparkSession, archive_path: str, dau_path: str,
                                 days: Iterable[str | _dt.date] | None = None) -> DataFrame:
    """Recompute the dau rows of ``days`` (all archived days by default) from the archive
    and replace those days in the dau table; other days stay untouched."""
    lines = read_archive(spark, archive_path)
    if days is not None:
        lines = lines.where(F.col("log_date").isin(sorted({parse_day(d) for d in days})))
    rows = A.dau_rows(A.first_startup(archived_startups(lines)))
    replace_partitions(rows, dau_path, "log_date")
    out = read_served(spark, dau_path, "dau")
    if days is not None:
        out = out.where(F.col("log_date").isin(sorted({parse_day(d) for d in days})))
    return out


# ---------------------------------------------------------------- registered queries

def _logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "app_logs")


def _seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "seen_devices")


def daily_active_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the dau table from the landed logs and read it back."""
    root = fresh_dir(spark, "daily_active_devices")
    return build_dau_job(spark, _logs(spark, tables_dir), f"{root}/dau", f"{root}/rejects")


def decode_startups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed startup rows; startups without a usable device go to a rejects table."""
    rows, rejects = A.decode_startups(_logs(spark, tables_dir))
    write_table(rejects, f"{fresh_dir(spark, 'decode_startups')}/rejects")
    return rows


def startup_time_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.startup_time_parts(_logs(spark, tables_dir), params.ZONE)


def first_startup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.first_startup(A.startups(_logs(spark, tables_dir))).select("log_date", "mid", "log_seq", "ts")


def unseen_startups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.unseen_startups(_logs(spark, tables_dir), _seen(spark, tables_dir))


def seen_devices_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.seen_devices_load(_seen(spark, tables_dir))


def seen_devices_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the extended set dump and read it back."""
    out = f"{fresh_dir(spark, 'seen_devices_update')}/seen"
    write_table(A.seen_devices_update(_seen(spark, tables_dir), _logs(spark, tables_dir)), out)
    return spark.read.schema(schemas.SEEN_DEVICES).parquet(out)


def dau_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "dau_incremental")
    return incremental_dau_job(spark, _logs(spark, tables_dir), _seen(spark, tables_dir),
                               f"{root}/dau", f"{root}/seen")


def dau_rebuild_from_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the landed logs, then rebuild every archived day of the dau table from it."""
    root = fresh_dir(spark, "dau_rebuild_from_archive")
    paths = LogCollectionPaths.under(f"{root}/collect")
    collect_logs_job(spark, _logs(spark, tables_dir), paths)
    return rebuild_dau_from_archive_job(spark, paths.archive, f"{root}/dau")


# ------------------------------------- SQL stating each answer (DuckDB dialect), used in tests
# Startups: records whose body is one object with type exactly "startup" and a
# non-empty string mid; copies of a record share log_seq.
STARTUPS_CTE = """
WITH rec AS (SELECT DISTINCT log_seq, received_at, body FROM app_logs),
p AS (SELECT log_seq, received_at, CASE WHEN json_valid(body) THEN body END AS j FROM rec),
s AS (
  SELECT log_seq,
         epoch_us(received_at) // 1000 AS ts,
         CAST(make_timestamp(epoch_us(received_at)) AS DATE) AS log_date,
         strftime(make_timestamp(epoch_us(received_at)), '%H') AS log_hour,
         strftime(make_timestamp(epoch_us(received_at)), '%H:%M') AS log_hour_minute,
         json_extract_string(j, '$.mid') AS mid, json_extract_string(j, '$.uid') AS uid,
         json_extract_string(j, '$.appid') AS appid, json_extract_string(j, '$.area') AS area,
         json_extract_string(j, '$.os') AS os, json_extract_string(j, '$.ch') AS ch,
         json_extract_string(j, '$.vs') AS vs, json_extract_string(j, '$.type') AS log_type,
         coalesce(json_type(j, '$.mid') = 'VARCHAR' AND json_extract_string(j, '$.mid') <> '', false) AS has_mid
  FROM p
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.type') = 'VARCHAR' AND json_extract_string(j, '$.type') = 'startup'),
st AS (SELECT * FROM s WHERE has_mid),
dau AS (
  SELECT log_date, mid, uid, appid, area, os, ch, log_type, vs, ts, log_hour, log_hour_minute, log_seq
  FROM (SELECT *, row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, log_seq) AS rn FROM st)
  WHERE rn = 1)
"""

DAILY_ACTIVE_DEVICES_SQL = STARTUPS_CTE + """
SELECT log_date, mid, uid, appid, area, os, ch, log_type, vs, ts, log_hour, log_hour_minute FROM dau
"""

DAU_REBUILD_FROM_ARCHIVE_SQL = STARTUPS_CTE + """
SELECT log_date, mid, uid, appid, area, os, ch, log_type, vs, ts, log_hour, log_hour_minute FROM (
  SELECT *, row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, uid NULLS FIRST, appid NULLS FIRST,
                               area NULLS FIRST, os NULLS FIRST, ch NULLS FIRST, vs NULLS FIRST) AS first FROM st)
WHERE first = 1
"""

DECODE_STARTUPS_SQL = STARTUPS_CTE + """
SELECT log_seq, mid, uid, os, appid, area, ch, log_type, vs, ts FROM st
"""

STARTUP_TIME_PARTS_SQL = STARTUPS_CTE + """
SELECT log_seq, ts, log_date, log_hour, log_hour_minute FROM s
"""

FIRST_STARTUP_SQL = STARTUPS_CTE + """
SELECT log_date, mid, log_seq, ts FROM dau
"""

SEEN_PAIRS_CTE = """
, seen AS (
  SELECT DISTINCT CAST(try_strptime(substr(set_key, 5), '%Y-%m-%d') AS DATE) AS log_date, member AS mid
  FROM seen_devices
  WHERE regexp_full_match(set_key, 'dau:[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(substr(set_key, 5), '%Y-%m-%d') IS NOT NULL)
"""

UNSEEN_STARTUPS_SQL = STARTUPS_CTE + SEEN_PAIRS_CTE + """
SELECT log_seq, log_date, mid, ts FROM st
WHERE NOT EXISTS (SELECT 1 FROM seen WHERE seen.log_date = st.log_date AND seen.mid = st.mid)
"""

SEEN_DEVICES_LOAD_SQL = "WITH x AS (SELECT 1)" + SEEN_PAIRS_CTE + "SELECT log_date, mid FROM seen"

SEEN_DEVICES_UPDATE_SQL = STARTUPS_CTE + """
SELECT set_key, member FROM seen_devices
UNION
SELECT 'dau:' || strftime(log_date, '%Y-%m-%d'), mid FROM st
"""

DAU_INCREMENTAL_SQL = STARTUPS_CTE + SEEN_PAIRS_CTE + """
SELECT log_date, mid, uid, appid, area, os, ch, log_type, vs, ts, log_hour, log_hour_minute FROM dau
WHERE NOT EXISTS (SELECT 1 FROM seen WHERE seen.log_date = dau.log_date AND seen.mid = dau.mid)
"""
