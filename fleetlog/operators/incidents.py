"""Reports that follow sessions, attacks and outages through the logs, and what the logs consist of.

Rows are reduced to one per key and time bucket before any window orders them, so a busy
host or address never sends all of its rows through one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlog.config import BUSINESS_ZONE
from fleetlog.functions.text import is_error
from fleetlog.functions.timefmt import local_date, offset_seconds
from fleetlog.operators.sequences import distinct_by_bucket, with_previous

_DAY_US = 86_400_000_000

SESSION_RE = r"session (opened|closed) for user ([^ \t\r\n(]+)"
FAILED_LOGIN_RE = r"^Failed password for (?:invalid user )?([^ ]+) from ([^ ]+) port [0-9]"
ACCEPTED_LOGIN_RE = r"^Accepted [^ ]+ for [^ ]+ from ([^ ]+) port [0-9]"


def _micros(span: _dt.timedelta) -> int:
    return span // _dt.timedelta(microseconds=1)


def _bucket(us: Column, width: int) -> Column:
    """Number of the ``width`` microseconds long stretch that an instant lies in."""
    return ((us - F.pmod(us, F.lit(width))) / F.lit(width)).cast("long")


def auth_session_audit(auth: DataFrame) -> DataFrame:
    """Sessions opened, closed and left open per host and user.

    A session is left open when the next record of the same host, user and process is not its
    end.  Repeated records count once; at one instant an opening comes before a closing.
    """
    marks = (
        auth.where(F.col("message").rlike(SESSION_RE))
        .select(
            F.struct("hostname", F.regexp_extract("message", SESSION_RE, 2).alias("user_name"), "pid").alias("session"),
            (F.regexp_extract("message", SESSION_RE, 1) == "opened").alias("opened"),
            # counted backwards, so that the previous row is the next record
            (-F.unix_micros("event_timestamp")).alias("back"),
        )
    )
    distinct = distinct_by_bucket(marks, ["session"], _bucket(F.col("back"), _DAY_US))
    followed = with_previous(distinct, ["session"], ["back", "opened"], None, ["opened"])
    left_open = F.col("opened") & F.coalesce(F.col("prev_opened"), F.lit(True))
    return followed.groupBy("session.hostname", "session.user_name").agg(
        F.count_if("opened").alias("opened"),
        F.count_if(~F.col("opened")).alias("closed"),
        F.count_if(left_open).alias("left_open"),
        F.timestamp_micros(F.min(F.when(left_open, -F.col("back")))).alias("oldest_open"),
    )


def ssh_guessing_attacks(auth: DataFrame, gap: _dt.timedelta = _dt.timedelta(minutes=10), least: int = 5) -> DataFrame:
    """Bursts of failed logins per source address over the whole fleet, and whether one got in.

    Failures at most ``gap`` apart are one attack.  Those in one ``gap``-wide bucket always are, so
    attacks are put together from one row per address and bucket.  A success counts from the
    attack's start until ``gap`` after its last failure.
    """
    width = _micros(gap)
    us = F.unix_micros("event_timestamp")
    sshd = auth.where(F.col("program") == "sshd").withColumn("us", us).withColumn("bucket", _bucket(us, width))
    failures = (
        sshd.where(F.col("message").rlike(FAILED_LOGIN_RE))
        .groupBy(
            F.regexp_extract("message", FAILED_LOGIN_RE, 2).alias("source_address"),
            "bucket",
            "hostname",
            F.regexp_extract("message", FAILED_LOGIN_RE, 1).alias("user"),
        )
        .agg(F.count(F.lit(1)).alias("n"), F.min("us").alias("first"), F.max("us").alias("last"))
    )
    in_order = Window.partitionBy("source_address").orderBy("bucket")
    attack = (
        failures.groupBy("source_address", "bucket").agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("begins", F.when(F.col("first") - F.coalesce(F.lag("last").over(in_order), F.lit(-(1 << 60))) > width, F.col("first")))
        .select("source_address", "bucket", F.last("begins", ignorenulls=True).over(in_order).alias("start"))
    )
    attacks = (
        failures.join(attack, ["source_address", "bucket"])
        .groupBy("source_address", "start")
        .agg(
            F.max("last").alias("end"),
            F.sum("n").alias("failures"),
            F.count_distinct("hostname").alias("hosts"),
            F.count_distinct("user").alias("users"),
        )
        .where(F.col("failures") >= least)
    )
    successes = (
        sshd.where(F.col("message").rlike(ACCEPTED_LOGIN_RE))
        .groupBy(F.regexp_extract("message", ACCEPTED_LOGIN_RE, 1).alias("source_address"), "bucket")
        .agg(F.min("us").alias("first_in"), F.max("us").alias("last_in"))
    )
    # An attack's span is at least one bucket wide, so each bucket holds at most one of its two ends.
    until = F.col("end") + width
    broken = (
        attacks.select("source_address", "start", "end", F.explode(F.sequence(_bucket(F.col("start"), width), _bucket(until, width))).alias("bucket"))
        .join(successes, ["source_address", "bucket"])
        .where((F.col("last_in") >= F.col("start")) & (F.col("first_in") <= until))
        .select("source_address", "start", F.lit(True).alias("in")).distinct()
    )
    return attacks.join(broken, ["source_address", "start"], "left").select(
        "source_address",
        F.timestamp_micros("start").alias("started_at"),
        F.timestamp_micros("end").alias("ended_at"),
        "failures",
        "hosts",
        "users",
        F.coalesce("in", F.lit(False)).alias("broke_in"),
    )


def masked_message(message: Column) -> Column:
    """The message's words joined by single spaces, with ``<*>`` for every word that contains a digit."""
    # Tried only where a word begins, so a long word without digits is read once.
    masked = F.regexp_replace(F.coalesce(message, F.lit("")), r"(?<!\S)[^\s0-9]*+[0-9]\S*+", "<*>")
    return F.trim(F.regexp_replace(masked, r"\s+", " "))


def message_patterns(logs: DataFrame) -> DataFrame:
    """Messages with every word that contains a digit masked: how many, on how many hosts, since when."""
    per_host = logs.groupBy(
        "log_type", "program", masked_message(F.col("message")).alias("pattern"), "hostname"
    ).agg(F.count(F.lit(1)).alias("n"), F.min("event_timestamp").alias("first"), F.max("event_timestamp").alias("last"))
    return per_host.groupBy("log_type", "program", "pattern").agg(
        F.sum("n").alias("records"),
        F.count("hostname").alias("hosts"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )


def outages(checks: DataFrame) -> DataFrame:
    """Every stretch in which a service on a host was not active; ``up_at`` is null while it lasts.

    Checks at the same instant are one, which is up only if all of them are.
    """
    seen = checks.groupBy(F.struct("hostname", "service").alias("source"), "ts").agg(
        F.min(F.coalesce(F.col("state") == "active", F.lit(False))).alias("up")
    )
    before = with_previous(seen, ["source"], ["ts"], local_date(F.col("ts"), "UTC"), ["up"])
    turns = before.where(F.col("up") != F.coalesce("prev_up", F.lit(True)))
    in_order = Window.partitionBy("source").orderBy("ts")
    return turns.withColumn("up_at", F.lead("ts").over(in_order)).where(~F.col("up")).select(
        "source.hostname", "source.service", F.col("ts").alias("down_from"), "up_at"
    )


def outage_log_context(checks: DataFrame, logs: DataFrame, lead: _dt.timedelta = _dt.timedelta(hours=1)) -> DataFrame:
    """Errors that a host logged up to ``lead`` before and during each outage of its services.

    Outages meet the errors by host and ``lead``-wide bucket, so a busy host is spread over its buckets.
    """
    width = _micros(lead)
    errors = logs.where(is_error(F.col("severity"))).select(
        "hostname", "program", F.unix_micros("event_timestamp").alias("us"),
        _bucket(F.unix_micros("event_timestamp"), width).alias("bucket"),
    )
    down, up = F.unix_micros("down_from"), F.unix_micros("up_at")
    newest = errors.groupBy("hostname").agg(F.max("bucket").alias("newest"))
    first = _bucket(down - width, width)
    last = F.least(_bucket(up, width), F.col("newest"))  # skips nulls: an open outage lasts until the newest error
    keys = ["hostname", "service", "down_from", "up_at"]
    spans = outages(checks).join(newest, "hostname", "left").select(
        *keys, F.explode_outer(F.when(last >= first, F.sequence(first, last))).alias("bucket")
    )
    near = (F.col("us") >= down - width) & (F.col("up_at").isNull() | (F.col("us") < up))
    per_program = (
        spans.join(errors.withColumnsRenamed({"hostname": "host", "bucket": "at"}), (F.col("hostname") == F.col("host")) & (F.col("bucket") == F.col("at")) & near, "left")
        .groupBy(*keys, "program")
        .agg(F.count_if(F.col("us") < down).alias("before"), F.count_if(F.col("us") >= down).alias("during"))
    )
    most = F.min(F.when(F.col("program").isNotNull(), F.struct((-F.col("before") - F.col("during")).alias("n"), "program")))
    return per_program.groupBy(*keys).agg(
        F.sum("before").alias("errors_before"), F.sum("during").alias("errors_during"), most["program"].alias("top_program")
    )


def topic_disk_usage(records: DataFrame, hours: int = 72, replicas: int = 3, zone: str = BUSINESS_ZONE) -> DataFrame:
    """Bytes each topic receives per day, and holds at the day's end under its retention.

    Each record is counted once, with the number of day ends that it is kept for; only those
    sums are spread over the days.
    """
    us = F.unix_micros("broker_ts") + offset_seconds(zone) * 1_000_000
    until_day_end = F.lit(_DAY_US) - F.pmod(us, F.lit(_DAY_US))
    sums = (
        records.select(
            "topic",
            F.unix_date(local_date(F.col("broker_ts"), zone)).alias("day_no"),
            F.floor((F.lit(hours * 3_600_000_000) - until_day_end) / F.lit(_DAY_US)).cast("int").alias("more_days"),
            F.coalesce(F.octet_length("value"), F.lit(0)).cast("long").alias("bytes"),
        )
        .groupBy("topic", "day_no", "more_days")
        .agg(F.count(F.lit(1)).alias("records"), F.sum("bytes").alias("bytes"))
    )
    received = sums.select("topic", "day_no", "records", F.col("bytes").alias("received"), F.lit(0).cast("long").alias("held"))
    kept = sums.where("more_days >= 0").select(
        "topic", F.explode(F.expr("sequence(day_no, day_no + more_days)")).alias("day_no"),
        F.lit(0).cast("long").alias("records"), F.lit(0).cast("long").alias("received"), F.col("bytes").alias("held"),
    )
    return (
        received.unionByName(kept).groupBy("topic", "day_no")
        .agg(F.sum("records").alias("records"), F.sum("received").alias("received_bytes"), (F.sum("held") * replicas).alias("held_bytes"))
        .where("records > 0")
        .select("topic", F.date_format(F.date_from_unix_date("day_no"), "yyyyMMdd").alias("day"), "records", "received_bytes", "held_bytes")
    )
