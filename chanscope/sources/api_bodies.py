"""Decoders for stored HTTP bodies: channel-list responses and sign-up requests.

Bodies are parsed once with ``try_parse_json`` into VARIANT values; malformed
text (truncated JSON, HTML error pages, empty bodies, text after the JSON) parses to NULL and is
split off as a reject instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chanscope.functions.periods import epoch_seconds
from chanscope.functions.scalars import lenient_int
from chanscope.operators.sampling import ordered_index

REGISTER_REJECT_CODE = 1001


@contextmanager
def _repeated_keys_allowed(spark: SparkSession) -> Iterator[None]:
    """Parse JSON objects that repeat a key, whose last value counts.

    Spark reads the setting when a parsing column joins a table, so only
    tables made inside are affected.
    """
    name = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def _kind(v: Column) -> Column:
    """Top-level JSON kind of a variant: ARRAY, OBJECT, STRING, BIGINT, VOID..."""
    return F.regexp_extract(F.schema_of_variant(v), r"\A([A-Z]+)", 1)


def _whole_json(body: str) -> Column:
    """The body as one JSON value, or NULL when it is malformed or text follows the value.

    The parser stops after the first value, so the body is also parsed inside
    an array and inside an object, where nothing may follow it.
    """
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))), "$", "array<variant>")
    boxed = F.try_parse_json(F.concat(F.lit('{"v":'), body, F.lit("}")))
    return F.when((F.size(listed) == 1) & boxed.isNotNull(), F.try_parse_json(body))


def _string_field(v: Column, key: str) -> Column:
    """A field's value when it is a JSON string, else NULL."""
    f = F.try_variant_get(v, f"$.{key}", "variant")
    return F.when(_kind(f) == F.lit("STRING"), F.try_variant_get(f, "$", "string"))


def json_records(df: DataFrame, col: str, fields: list[str],
                 keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Rows from stored JSON arrays of objects whose values are strings.

    Each object element gives one row with its 0-based ``pos`` and the
    listed fields as strings (NULL when missing or not a string).  Bodies
    that are not a JSON array come back as rejects.
    """
    with _repeated_keys_allowed(df.sparkSession):
        parsed = df.select(*keep, _whole_json(col).alias("v"))
    ok = F.coalesce(_kind(F.col("v")) == F.lit("ARRAY"), F.lit(False))
    rejects = parsed.filter(~ok).select(*keep, F.lit("body is not a JSON array")
                                        .alias("reason"))
    elems = (parsed.filter(ok)
             .select(*keep, F.posexplode(F.try_variant_get("v", "$", "array<variant>")))
             .filter(_kind(F.col("col")) == F.lit("OBJECT")))
    rows = elems.select(*keep, F.col("pos").cast("int").alias("pos"),
                        *[_string_field(F.col("col"), k).alias(k) for k in fields])
    return rows, rejects


def channel_feed_records(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed channel rows from ``channel_list`` bodies, and rejected payloads.

    Every object element of a well-formed JSON array gives one row with its
    0-based ``pos``; ids and flags are lenient integers (0 when missing,
    malformed, non-string or out of range).
    """
    feed = payloads.filter(F.col("endpoint") == F.lit("channel_list"))
    raw, rejects = json_records(feed, "body", ["channel_id", "status", "channel_is_delete",
                                               "channel_name"], keep=("payload_id",))
    rows = raw.select("payload_id", "pos",
                      *[lenient_int(F.col(k)).alias(k)
                        for k in ("channel_id", "status", "channel_is_delete")],
                      "channel_name")
    return rows, rejects


def channel_changes(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Changes of the channel list from ``channel_list`` bodies, and refused entries with their ``error``.

    Unlike :func:`channel_feed_records`, an entry whose id or flags aren't
    whole numbers that fit their column is refused.
    """
    feed = payloads.where("endpoint = 'channel_list'")
    types = {"channel_id": "bigint", "status": "int", "channel_is_delete": "int"}
    raw, _ = json_records(feed, "body", [*types, "channel_name"], keep=("payload_id", "received_at"))
    entries = raw.select("payload_id", "pos", "received_at", "channel_name", *[
        F.when(F.col(c).rlike(r"\A[+-]?[0-9]+\z"), F.col(c).try_cast(t)).alias(c) for c, t in types.items()])
    error = F.concat_ws("; ", *[F.when(F.col(c).isNull(), F.lit(f"{c} is no whole number of type {t}"))
                                for c, t in types.items()])
    return entries.where(error == ""), entries.where(error != "").select(
        "payload_id", "pos", "received_at", error.alias("error"))


def register_accounts(payloads: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New accounts from ``register`` bodies, and rejects with code 1001.

    A body is accepted when it is a JSON object whose username and password
    are strings, absent or null.  Accepted bodies, ordered by arrival time
    then payload id, get ids after the current greatest account id.  The
    password is never kept.
    """
    with _repeated_keys_allowed(payloads.sparkSession):
        reg = payloads.filter(F.col("endpoint") == F.lit("register")).select(
            "payload_id", "received_at", _whole_json("body").alias("v"))

    def fine(key: str) -> Column:
        k = _kind(F.try_variant_get("v", f"$.{key}", "variant"))
        return k.isNull() | k.isin("STRING", "VOID") | (k == F.lit(""))

    ok = F.coalesce((_kind(F.col("v")) == F.lit("OBJECT")) & fine("username")
                    & fine("password"), F.lit(False))
    rejects = reg.filter(~ok).select("payload_id",
                                     F.lit(REGISTER_REJECT_CODE).alias("code"))
    accepted = reg.filter(ok).select(
        "payload_id", "received_at",
        F.coalesce(_string_field(F.col("v"), "username"), F.lit("")).alias("username"))
    # The current greatest id is one value, read once; new ids follow it.
    base = accounts.agg(F.coalesce(F.max("id"), F.lit(0))).collect()[0][0]
    ranked = ordered_index(accepted, ["received_at", "payload_id"], "rank")
    out = ranked.select(
        (F.lit(base) + 1 + F.col("rank")).cast("bigint").alias("id"), "payload_id",
        "username", F.lit(1).cast("int").alias("status"),
        epoch_seconds(F.col("received_at")).alias("create_time"))
    return out, rejects
