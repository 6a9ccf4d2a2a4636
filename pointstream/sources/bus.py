"""Message-bus deliveries to points.

A delivery is ``(seq, subscriber, topic, payload, received_at)``. A delivery is
taken when its subscriber subscribes to its topic or to ``*``. A taken
delivery is rejected, first reason wins, as ``empty_topic`` (topic null or
empty), ``malformed`` (payload null, not JSON, or not a JSON object) or
``no_fields`` (no member with a non-null value). Each valid delivery becomes a
point: the topic is the measurement, the payload's members are the fields,
there are no tags and the time is the arrival time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointstream.functions import json as J
from pointstream.functions.points import timestamp_to_ns

EMPTY_TOPIC = "empty_topic"
MALFORMED = "malformed"
NO_FIELDS = "no_fields"
FIELD_MAPS = ["fields_double", "fields_long", "fields_string", "fields_bool"]


def with_reject_reason(messages: DataFrame) -> DataFrame:
    """Add ``reason``; the payload is parsed once, in its own projection."""
    parsed = J.compute_once(messages, _members=J.members(J.parse("payload")))
    m = F.col("_members")
    t = F.col("topic")
    reason = (F.when(t.isNull() | (t == ""), F.lit(EMPTY_TOPIC))
              .when(m.isNull(), F.lit(MALFORMED))
              .when(~J.has_member(m, lambda x: ~J.is_null_member(x)), F.lit(NO_FIELDS)))
    return parsed.withColumn("reason", reason).drop("_members")


def split_invalid(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected) deliveries; the rejected ones carry ``reason``."""
    tagged = with_reject_reason(messages)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def with_subscribed(messages: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Add boolean ``subscribed``.

    Subscriptions are applied by equi-joins on (subscriber, topic) and on
    subscriber for ``*``.
    """
    exact = (subscriptions.where(F.col("topic") != "*").select("subscriber", "topic").distinct()
             .withColumn("_exact", F.lit(True)))
    star = (subscriptions.where(F.col("topic") == "*").select("subscriber").distinct()
            .withColumn("_star", F.lit(True)))
    return (messages.join(exact, ["subscriber", "topic"], "left").join(star, ["subscriber"], "left")
            .withColumn("subscribed", F.coalesce(F.col("_exact"), F.col("_star"), F.lit(False)))
            .drop("_exact", "_star"))


def merge_topics(messages: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Deliveries of every subscribed topic of every subscriber, repeats kept."""
    return with_subscribed(messages, subscriptions).where("subscribed").drop("subscribed")


def messages_to_points(valid: DataFrame, db: str = "msgbus", rp: str = "autogen",
                       time_field: str | None = None) -> DataFrame:
    """Points from valid deliveries: measurement = topic, typed field maps, no tags.

    Time is the arrival time ``received_at`` (so reruns agree); with
    ``time_field`` a numeric payload member in epoch seconds is used instead.
    """
    valid = J.compute_once(valid, _members=J.members(J.parse("payload")))
    maps = J.typed_members(F.col("_members"))
    time_ns = timestamp_to_ns("received_at")
    if time_field is not None:
        secs = maps["fields_double"][time_field]
        time_ns = F.coalesce((secs * F.lit(1e9)).cast("long"), time_ns)
    return valid.select(
        "seq", "subscriber",
        F.lit(db).alias("db"), F.lit(rp).alias("rp"), F.col("topic").alias("measurement"),
        time_ns.alias("time_ns"),
        F.create_map().cast("map<string,string>").alias("tags"),
        *[maps[name].alias(name) for name in FIELD_MAPS],
    )
