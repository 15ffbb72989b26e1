"""Login sessions from a stream of login and logout events.

Events arrive out of order, up to a lateness bound after their event time. Of
each user, ``applyInPandasWithState`` holds only events that the watermark (latest
event time minus the bound) has not passed yet. Once it passes an event, nothing
can still arrive before it: the event is settled and leaves the state, and a
timer on the earliest held event makes sure that this happens without new
input. So no user stays in the state beyond the bound, logged in or not.

Users share ``BUCKETS`` state groups, so that one call pairs the events of many
users: a call costs some milliseconds, however few events it gets.

Events that settle together are paired at once. The first and the last of them
are written as edges, because their neighbours settle earlier or later; the
current session list pairs edges and unsettled events when it is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from examhall.functions.times import EPOCH, ts_lit
from examhall.operators.ordering import with_next
from examhall.session import ship_by_value

USER = ["user_role", "user_id"]
BUCKETS = 128
EVENT = [*USER, "event_id", "kind", "event_us"]
STATE_SCHEMA = "roles array<string>, users array<bigint>, ids array<bigint>, kinds array<string>, times array<bigint>"
# row_type: 'event' (as it arrived), 'session' (a login and its logout, if any) or 'edge'.
COLUMNS = ["row_type", *USER, "event_id", "kind", "event_us", "logout_us", "watermark_us"]
OUT_SCHEMA = ("row_type string, user_role string, user_id bigint, event_id bigint, kind string, event_us bigint, "
              "logout_us bigint, watermark_us bigint")


def settle(held: pd.DataFrame, watermark_us: int) -> tuple[pd.DataFrame, pd.DataFrame, pd.DataFrame]:
    """Split held events at the watermark: (decided logins with their logout time, edges of each user, events to hold)."""
    held = held.drop_duplicates([*USER, "event_id"], keep="last").sort_values(["event_us", "event_id"])
    settled, rest = held[held["event_us"] < watermark_us], held[held["event_us"] >= watermark_us]
    users = settled.groupby(USER, dropna=False, sort=False)
    following = users[["kind", "event_us"]].shift(-1)
    first, last = users.cumcount() == 0, users.cumcount(ascending=False) == 0
    login = settled["kind"] == "login"
    logout = following["event_us"].where(following["kind"] == "logout").astype("Int64")
    decided = settled.assign(logout_us=logout)[login & ~last]
    # An inner login is decided already; as an edge only its place counts.
    edges = settled.assign(kind=settled["kind"].mask(login & ~last, "decided"))[first | last]
    return decided, edges, rest


def _pair_events(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    arrived = pd.concat([pd.DataFrame(columns=EVENT), *(pdf[EVENT] for pdf in batches if len(pdf))])
    held = pd.DataFrame(dict(zip(EVENT, state.get))) if state.exists else arrived[:0]
    watermark_us = state.getCurrentWatermarkMs() * 1000
    decided, edges, rest = settle(pd.concat([held, arrived], ignore_index=True), watermark_us)
    if len(rest):
        state.update(tuple(rest[c].tolist() for c in EVENT))
        state.setTimeoutTimestamp(int(rest["event_us"].iloc[0]) // 1000)
    elif state.exists:
        state.remove()
    rows = pd.concat([arrived.assign(row_type="event"), edges.assign(row_type="edge"), decided.assign(row_type="session")])
    yield rows.assign(watermark_us=watermark_us).reindex(columns=COLUMNS)


def session_rows(events: DataFrame, lateness: str = "4 days") -> DataFrame:
    """The stateful pairing over a stream of (event_id, user_role, user_id, kind, event_time) events."""
    ship_by_value(__name__)
    micros = F.timestamp_diff("MICROSECOND", ts_lit(EPOCH), F.col("event_time"))
    ev = (events.select("event_id", *USER, "kind", micros.alias("event_us"))
          .withColumn("event_ts", F.timestamp_micros("event_us"))
          .withWatermark("event_ts", lateness)
          .dropDuplicatesWithinWatermark(["event_id"])
          .withColumn("bucket", F.pmod(F.xxhash64(*USER), F.lit(BUCKETS))))
    return ev.groupBy("bucket").applyInPandasWithState(
        _pair_events, OUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)


def _ntz(us: str):
    return F.timestamp_add("MICROSECOND", F.col(us), ts_lit(EPOCH))


def current_sessions(rows: DataFrame) -> DataFrame:
    """All sessions so far, open ones included, from the sink's rows.

    Events from the last watermark on are not settled yet; only they and the edges are paired here.
    """
    watermark = rows.agg(F.coalesce(F.max("watermark_us"), F.lit(0))).first()[0]
    loose = rows.where((F.col("row_type") == "edge") | ((F.col("row_type") == "event") & (F.col("event_us") >= watermark)))
    paired = with_next(loose.select(*USER, "event_id", "kind", "event_us"), USER, ["event_us", "event_id"], ["kind", "event_us"])
    paired = paired.where("kind = 'login'").withColumn("logout_us", F.when(F.col("next_kind") == "logout", F.col("next_event_us")))
    columns = ["event_id", *USER, "event_us", "logout_us"]
    return rows.where("row_type = 'session'").select(*columns).unionByName(paired.select(*columns)).select(
        F.col("event_id").alias("login_event_id"), *USER, _ntz("event_us").alias("login_time"), _ntz("logout_us").alias("logout_time"))


def stream_sessions(events: DataFrame, sink: str, checkpoint: str, lateness: str = "4 days", available_now: bool = True):
    """Run the pairing; each micro-batch writes its rows once under ``sink/batch=<id>``, by type."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("row_type").parquet(f"{sink}/batch={batch_id}")

    writer = session_rows(events, lateness).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_sink(spark, sink: str) -> DataFrame:
    """The rows of all micro-batches so far."""
    return spark.read.schema(OUT_SCHEMA + ", batch bigint").parquet(sink)
