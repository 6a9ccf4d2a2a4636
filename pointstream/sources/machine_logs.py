"""Machine-log JSON to model features.

``value`` must be a JSON object with a string ``NameOFLog`` (the asset id) and
an object ``Message.Log`` holding the 39 numeric features (integers count as
numbers). Keys are case-sensitive; extra members are ignored. A row that
cannot be scored gets the first reason that applies: ``not_json``,
``no_asset``, ``missing_feature`` (Message, Message.Log or a feature absent,
not an object, or null) or ``bad_feature`` (a feature that is not a number).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointstream.functions import json as J

# JSON keys of the 39 features under Message.Log, in model order.
LOG_FEATURES = [
    "Name1", "Name2", "Name3", "Name4", "Name5", "ilsts1", "Name6", "Name7", "Name8", "Name9", "Name10",
    "Name11", "Name12", "Name13", "Name14", "Name15", "Name16", "Name17", "Name18", "Name19", "Name20",
    "Name21", "Name22", "Name23", "Name24", "Name25", "Name26", "Name27", "Name28", "Name29", "Name30",
    "Name31", "Name32", "Name33", "Name34", "Name35", "Name36", "Name37", "Name38",
]


def _get(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def _log_schema(value_type: str) -> str:
    fields = ", ".join(f"`{name}`: {value_type}" for name in LOG_FEATURES)
    return f"struct<Message: struct<Log: struct<{fields}>>>"


def extract_features(logs: DataFrame, value: str = "value", on_error: str = "quarantine") -> DataFrame:
    """Add ``asset_id``, ``features`` (array<double>) and ``reason`` (null when the row can be scored).

    Validity and the asset id's type come from one VARIANT parse. The features
    are read by the streaming JSON parser into two fixed schemas: as text (a
    member that is present and not null reads as text whatever its type) and
    as doubles (only JSON numbers convert). Present but not a double means
    the member is not a number. With ``on_error="fail"`` the first row that
    cannot be scored fails the job instead of being marked for quarantine.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    text = F.col(value)
    parsed = J.parse(value)
    staged = J.compute_once(
        logs, _v=parsed, _asset=_get(parsed, "$.NameOFLog"),
        _s=F.from_json(text, _log_schema("STRING")), _d=F.from_json(text, _log_schema("DOUBLE")))
    # As arrays made once, the features are tested in one expression each, which keeps the compiled code small.
    staged = J.compute_once(staged, _texts=F.array(*[F.col(f"_s.Message.Log.`{n}`") for n in LOG_FEATURES]),
                            _numbers=F.array(*[F.col(f"_d.Message.Log.`{n}`") for n in LOG_FEATURES]))
    asset = F.col("_asset")
    is_object = F.col("_v").isNotNull() & F.ltrim(text, F.lit(" \t\r\n")).startswith("{")
    reason = (F.when(~is_object, F.lit("not_json"))
              .when(asset.isNull() | (F.coalesce(J.kind(asset), F.lit("")) != "STRING"), F.lit("no_asset"))
              .when(F.col("_s.Message.Log").isNull(), F.lit("missing_feature"))
              .when(F.exists("_texts", lambda x: x.isNull()), F.lit("missing_feature"))
              .when(F.exists("_numbers", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))), F.lit("bad_feature")))
    if on_error == "fail":
        reason = F.when(reason.isNotNull(), F.raise_error(F.concat(F.lit("cannot score machine log: "), reason)))
    with_reason = staged.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return with_reason.select(
        *logs.columns,
        F.when(ok, F.try_variant_get(asset, "$", "string")).alias("asset_id"),
        F.when(ok, F.col("_numbers")).alias("features"),
        "reason")
