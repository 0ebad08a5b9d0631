"""Risk signals per channel and month: shared devices and IPs, one-login players.

Identifiers compare exactly (case, blanks and the empty string matter);
NULL identifiers are ignored.  Logins are reduced to distinct
``(user_id, date, identifier)`` before they meet the player table, so a
carrier gateway or emulator id shared by millions of logins collapses to one
row per player before any shuffle on the identifier.  Member lists are never
collected into arrays: flagged identifiers are semi-joined back to the
distinct pairs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanscope.functions.periods import MonthWindow
from chanscope.functions.scalars import unicode_trim
from chanscope.operators.components import connected_components
from chanscope.operators.kpis import in_months
from chanscope.staging import discard, stage


def windowed_logins(logins: DataFrame, windows: list[MonthWindow]) -> DataFrame:
    """Logins of known user ids inside the windows, labelled with ``date``."""
    return in_months(logins.filter(F.col("user_id").isNotNull()), "login_time", windows)


def identifier_users(logins: DataFrame, players: DataFrame, windows: list[MonthWindow],
                     kinds: Sequence[str] = ("unique_flag", "ip")) -> DataFrame:
    """Distinct (channel_id, date, kind, identifier, user_id, username) of window logins.

    ``kinds`` names the identifier columns, which are all read in one pass.
    ``username`` is the player's name from the player table.
    """
    each = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("identifier")) for k in kinds])
    pairs = (windowed_logins(logins, windows).select("user_id", "date", F.inline(each))
             .where("identifier is not null").distinct())
    return pairs.join(players.select("user_id", "channel_id", "username"), "user_id")


def flagged_from(iu: DataFrame, min_users: Mapping[str, int]) -> DataFrame:
    """Identifiers with at least as many players of one channel as ``min_users`` asks of their kind."""
    needed = F.create_map(*[F.lit(x) for kind in min_users.items() for x in kind])
    return (iu.groupBy("channel_id", "date", "kind", "identifier").agg(F.count(F.lit(1)).alias("user_count"))
              .where(F.col("user_count") >= F.try_element_at(needed, F.col("kind"))))


def users_of(iu: DataFrame, flagged: DataFrame) -> DataFrame:
    """The rows of ``iu`` with an identifier of ``flagged`` (semi-join, no arrays)."""
    return iu.join(flagged, ["channel_id", "date", "kind", "identifier"], "left_semi")


def members_from(iu: DataFrame, kind: str, min_users: int) -> DataFrame:
    """One row per player of each flagged identifier."""
    one = iu.where(F.col("kind") == kind)
    return users_of(one, flagged_from(one, {kind: min_users})).select(
        "channel_id", "date", "user_id", "username", F.col("identifier").alias(kind))


def shared_identifiers(logins: DataFrame, players: DataFrame, col: str,
                       windows: list[MonthWindow], min_users: int) -> DataFrame:
    """Identifiers used by at least ``min_users`` distinct players of one channel."""
    return flagged_from(identifier_users(logins, players, windows, [col]), {col: min_users}).select(
        "channel_id", "date", F.col("identifier").alias(col), "user_count")


def shared_devices(logins, players, windows, min_users: int = 5) -> DataFrame:
    """Devices used by at least ``min_users`` players of one channel in a month."""
    return shared_identifiers(logins, players, "unique_flag", windows, min_users)


def shared_ips(logins, players, windows, min_users: int = 10) -> DataFrame:
    """IPs used by at least ``min_users`` players of one channel in a month."""
    return shared_identifiers(logins, players, "ip", windows, min_users)


def shared_members(logins: DataFrame, players: DataFrame, col: str,
                   windows: list[MonthWindow], min_users: int) -> DataFrame:
    """One row per player of each flagged identifier (semi-join, no arrays)."""
    return members_from(identifier_users(logins, players, windows, [col]), col, min_users)


def device_login_counts(logins: DataFrame, windows: list[MonthWindow]) -> DataFrame:
    """Per user and month: device-tagged logins and logins on the most used device.

    Repeated login rows count once.  Logins are first counted per
    ``(user_id, date, unique_flag)`` with map-side partial aggregation, so a
    user with millions of logins reaches the final shuffle as a handful of rows.
    """
    # Repeated logins are exact copies: distinct over the projection removes them.
    lg = (windowed_logins(logins, windows).select("login_id", "user_id", "date", "unique_flag")
          .distinct())
    per_device = lg.groupBy("user_id", "date", "unique_flag").agg(F.count(F.lit(1)).alias("n"))
    tagged = F.col("unique_flag").isNotNull()
    return per_device.groupBy("user_id", "date").agg(
        F.coalesce(F.sum(F.when(tagged, F.col("n"))), F.lit(0)).cast("bigint")
        .alias("unique_flag_count"),
        F.coalesce(F.max(F.when(tagged, F.col("n"))), F.lit(0)).cast("bigint")
        .alias("same_unique_flag_count"))


def one_login_users(logins: DataFrame, players: DataFrame,
                    windows: list[MonthWindow]) -> DataFrame:
    """Players with exactly one device-tagged login in a month and a login username.

    Logins with a NULL device do not count against the player; ``username``
    is the greatest non-NULL login username (byte order) of the month.
    Repeated login rows count once: a player's least and greatest device-tagged
    logins are then the same, so each task hands on one row per player and month.
    """
    tagged = F.when(F.col("unique_flag").isNotNull(), F.struct("login_id", "unique_flag", "username"))
    per_user = windowed_logins(logins, windows).groupBy("user_id", "date").agg(
        F.min(tagged).alias("least"), F.max(tagged).alias("greatest"), F.max("username").alias("username"))
    ones = per_user.filter((F.col("least") == F.col("greatest")) & F.col("username").isNotNull())
    return ones.join(players.select("user_id", "channel_id"), "user_id").select(
        "channel_id", "date", "user_id", "username")


def one_login_counts(one_login: DataFrame, roles: DataFrame, windows: list[MonthWindow]) -> DataFrame:
    """One-login players per channel and month, and the qualified characters named like them.

    Characters (distinct role rows) count for the player's channel, whatever
    their own.  They are counted per month and name before the join, so a
    common name is one row on either side.
    """
    named = (in_months(roles.filter((F.col("is_effective") == 1) & F.col("username").isNotNull()),
                       "dabiao_time", windows).select("date", "username", "role_id").distinct()
             .groupBy("date", "username").agg(F.count(F.lit(1)).alias("roles")))
    players = one_login.groupBy("channel_id", "date", "username").agg(F.count(F.lit(1)).alias("players"))
    return players.join(named, ["date", "username"], "left").groupBy("channel_id", "date").agg(
        F.sum("players").alias("one_login_user_count"), F.sum("roles").alias("one_login_effective_user_count"))


def player_rings(logins: DataFrame, players: DataFrame, common: Mapping[str, Sequence[str]]) -> DataFrame:
    """Groups of two or more players tied by shared identifiers, directly or through others.

    ``common`` names the identifier columns, each with values that say nothing
    because too many players have them.  Values are trimmed; NULL and empty
    ones tie nobody.  Each player is linked to the smallest one on the same
    identifier, so ``n`` players on it give ``n`` links at most.
    """
    each = F.array(*[F.struct(F.lit(k).alias("kind"), unicode_trim(F.col(k)).alias("value")) for k in common])
    known = F.lit(True)
    for kind, values in common.items():
        known = known & ~((F.col("kind") == kind) & F.col("value").isin(list(values)))
    used, folder = stage(logins.select("user_id", F.inline(each)).where((F.col("value") != "") & known).distinct().join(
        players.select("user_id"), "user_id", "left_semi"), "identifiers")
    least = used.groupBy("kind", "value").agg(F.min("user_id").alias("least"))
    rings = connected_components(used.join(least, ["kind", "value"]), "user_id", "least")
    discard(logins.sparkSession, folder)
    sizes = rings.groupBy("component").agg(F.count(F.lit(1)).alias("players"))
    return rings.join(sizes, "component").join(players, rings["node"] == players["user_id"]).select(
        F.col("component").alias("ring_id"), "user_id", "channel_id", "players")
