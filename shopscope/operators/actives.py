"""Startups and daily active devices.

A startup is an app-log record whose body is one JSON object with ``type`` exactly
``startup``.  Devices are ``mid`` values, compared exactly.  A device is counted once per
UTC day, from its earliest startup that day (ties: smallest ``log_seq``).

Copies of a record are equal in every column, so the per-(day, device) operators need no
separate de-duplication: the aggregates are idempotent over copies.  Aggregations over
devices run with a map-side partial step, which keeps a hot device (a test rig sending a
large share of all lines) from landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Iterable
import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopscope import schemas
from shopscope.functions import json as J
from shopscope.functions.time import epoch_millis, instant_parts, parse_day
from shopscope.operators.logs import REASON_NO_DEVICE, STARTUP_TOPIC, has_device, is_startup, one_per_record

ATTRIBUTES = ["uid", "appid", "area", "os", "ch", "vs"]
DIMENSIONS = ("area", "os", "ch", "vs", "appid")
SEEN_KEY_PREFIX = "dau:"


def may_be_startup(body: F.Column) -> F.Column:
    """Cheap text test run before JSON parsing: a body whose type is the string "startup"
    contains that word, unless the word is written with \\u escapes."""
    return body.contains(STARTUP_TOPIC) | body.contains("\\u")


def startup_messages(records: DataFrame, attributes: Iterable[str] = ATTRIBUTES) -> DataFrame:
    """Every startup message, usable or not.

    Columns: log_seq, received_at, ts, has_mid, mid, the attributes asked for, log_type.
    Only these are decoded.
    """
    candidates = records.where(may_be_startup(F.col("body")))
    fields = J.parse_fields(candidates, "body", ["log_seq", "received_at"], lambda v: [
        is_startup(v).alias("is_startup"),
        has_device(v).alias("has_mid"),
        J.text(v, "mid").alias("mid"),
        *[J.text(v, a).alias(a) for a in attributes],
        J.text(v, "type").alias("log_type"),
    ])
    return fields.where("is_startup").select(
        "log_seq", "received_at", epoch_millis(F.col("received_at")).alias("ts"), "has_mid", "mid",
        *attributes, "log_type")


def startups(records: DataFrame, zone: str = "UTC", attributes: Iterable[str] = ATTRIBUTES) -> DataFrame:
    """Usable startups (non-empty string ``mid``) with their day in ``zone``.

    Columns: log_seq, ts, log_date, mid, the attributes asked for, log_type.
    Copies of a record are not removed here.
    """
    day, _, _ = instant_parts(F.col("received_at"), zone)
    return startup_messages(records, attributes).where("has_mid").select(
        "log_seq", "ts", day.alias("log_date"), "mid", *attributes, "log_type")


def decode_startups(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects): one typed row per startup message with a usable device id, and
    ``log_seq, reason`` for the others."""
    msgs = one_per_record(startup_messages(records))
    rows = msgs.where("has_mid").select(
        "log_seq", "mid", "uid", "os", "appid", "area", "ch", "log_type", "vs", "ts")
    rejects = msgs.where(~F.col("has_mid")).select("log_seq", F.lit(REASON_NO_DEVICE).alias("reason"))
    return rows, rejects


def startup_rejects(records: DataFrame) -> DataFrame:
    """Startup messages without a usable device id: log_seq, reason, log_date (UTC)."""
    day, _, _ = instant_parts(F.col("received_at"))
    return one_per_record(startup_messages(records, ()).where(~F.col("has_mid")).select(
        "log_seq", F.lit(REASON_NO_DEVICE).alias("reason"), day.alias("log_date")))


def startup_time_parts(records: DataFrame, zone: str = "UTC") -> DataFrame:
    """Day, 'HH' and 'HH:mm' of each startup record's arrival time in ``zone``."""
    day, hour, minute = instant_parts(F.col("received_at"), zone)
    return one_per_record(startup_messages(records, ()).select(
        "log_seq", "ts", day.alias("log_date"), hour.alias("log_hour"), minute.alias("log_hour_minute")))


def first_startup(starts: DataFrame) -> DataFrame:
    """One row per (log_date, mid): the startup with the smallest ts, then log_seq.

    Returns log_date, mid, ts, log_seq and the startup's attributes.  ``row_number() == 1``
    is planned as a top-1 per group on both sides of the shuffle (a partial
    WindowGroupLimit keeps one row per device and day in each map task), so a hot device
    never moves whole.  Archived startups have no log_seq: their remaining columns break
    exact ties, by code point with nulls first.
    """
    order = [F.col(c).asc_nulls_first() for c in ("ts", "log_seq", *ATTRIBUTES, "log_type")]
    first = F.row_number().over(Window.partitionBy("log_date", "mid").orderBy(*order))
    return (starts.withColumn("_first", first).where(F.col("_first") == 1)
            .select("log_date", "mid", "ts", "log_seq", *ATTRIBUTES, "log_type"))


def dau_rows(first: DataFrame) -> DataFrame:
    """The dau table's columns from first startups (times in UTC)."""
    _, hour, minute = instant_parts(F.timestamp_millis(F.col("ts")))
    return first.select(
        "log_date", "mid", "uid", "appid", "area", "os", "ch", "log_type", "vs", "ts",
        hour.alias("log_hour"), minute.alias("log_hour_minute"))


def daily_active_devices(records: DataFrame) -> DataFrame:
    """One dau row per device and UTC day, from its first startup that day."""
    return dau_rows(first_startup(startups(records)))


def seen_devices_load(seen: DataFrame, days: Iterable[str | _dt.date] | None = None) -> DataFrame:
    """(log_date, mid) pairs already counted, from a dump of 'dau:yyyy-MM-dd' sets."""
    day_text = F.substring(F.col("set_key"), len(SEEN_KEY_PREFIX) + 1, 10)
    well_formed = F.col("set_key").rlike(r"^dau:\d{4}-\d{2}-\d{2}\z")
    pairs = seen.where(well_formed).select(
        F.try_to_date(day_text, "yyyy-MM-dd").alias("log_date"), F.col("member").alias("mid"))
    pairs = pairs.where(F.col("log_date").isNotNull())
    if days is not None:
        wanted = sorted({parse_day(d) for d in days})
        pairs = pairs.where(F.col("log_date").isin(wanted))
    return pairs.dropDuplicates(["log_date", "mid"])


def unseen(rows: DataFrame, seen_pairs: DataFrame) -> DataFrame:
    """Rows whose (log_date, mid) is not in the seen pairs (an anti-join; the planner
    picks broadcast or sort-merge by the measured size of the seen side)."""
    return rows.join(seen_pairs, ["log_date", "mid"], "left_anti")


def unseen_startups(records: DataFrame, seen: DataFrame) -> DataFrame:
    """Startup records of devices not yet in their own day's seen set, repeats kept."""
    starts = one_per_record(startups(records, attributes=()).select("log_seq", "log_date", "mid", "ts"))
    return unseen(starts, seen_devices_load(seen)).select("log_seq", "log_date", "mid", "ts")


def _set_key() -> F.Column:
    return F.concat(F.lit(SEEN_KEY_PREFIX), F.date_format("log_date", "yyyy-MM-dd")).alias("set_key")


def set_keys(days: DataFrame) -> DataFrame:
    """The names of the days' sets in the dump: 'dau:<day>'."""
    return days.select(_set_key())


def set_members(pairs: DataFrame) -> DataFrame:
    """(log_date, mid) pairs as rows of the set dump: set_key, member."""
    return pairs.select(_set_key(), F.col("mid").alias("member"))


def seen_devices_update(seen: DataFrame, records: DataFrame) -> DataFrame:
    """The set dump extended with every device that had a startup on a day."""
    pairs = startups(records, attributes=()).select("log_date", "mid")
    return seen.select("set_key", "member").unionByName(set_members(pairs)).dropDuplicates(["set_key", "member"])


def dau_incremental(records: DataFrame, seen: DataFrame) -> DataFrame:
    """Dau rows of devices not yet counted for their day."""
    return unseen(daily_active_devices(records), seen_devices_load(seen)).select(*schemas.DAU.fieldNames())
