"""Side jobs of the operator: API bodies, accounts, lottery, assets, assignment,
traffic shaping and settings serialisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanscope.functions.maps import json_map_roundtrip
from chanscope.operators import assets
from chanscope.operators.filters import list_accounts as _list_accounts
from chanscope.operators.joins import account_addresses as _account_addresses
from chanscope.operators.sampling import Assigner, assign_random, assign_rendezvous, assign_round_robin, draw
from chanscope.operators.traffic import rate_limit, suppress_repeats
from chanscope.sources import api_bodies, entrants
from chanscope.sources.tables import read_table

SERVERS = ["srv-0", "srv-1", "srv-2", "srv-3", "srv-4"]
SEED = 42
# 2019-01-01 00:00:00 UTC, where rate-limit slots are counted from.
RATE_ORIGIN = 1546300800
# 2021-01-01 00:00:00 UTC, the clock that prefixes saved image file names.
ASSET_AS_OF = 1609459200


def channel_feed_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed channel rows from stored channel-list responses."""
    rows, _ = api_bodies.channel_feed_records(read_table(spark, root, "api_payloads"))
    return rows


def channel_feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Channel-list payloads whose body is not a JSON array, with the reason."""
    _, rejects = api_bodies.channel_feed_records(read_table(spark, root, "api_payloads"))
    return rejects


def register_accounts(spark: SparkSession, root: str) -> DataFrame:
    """New accounts from stored sign-up bodies (no password is kept)."""
    out, _ = api_bodies.register_accounts(read_table(spark, root, "api_payloads"),
                                          read_table(spark, root, "accounts"))
    return out


def register_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Sign-up payloads refused with error code 1001."""
    _, rejects = api_bodies.register_accounts(read_table(spark, root, "api_payloads"),
                                              read_table(spark, root, "accounts"))
    return rejects


def append_registered_accounts(spark: SparkSession, root: str, accounts_out: str,
                               rejects_out: str) -> None:
    """Append accepted sign-ups to an accounts table and write the rejects."""
    out, rejects = api_bodies.register_accounts(read_table(spark, root, "api_payloads"),
                                                read_table(spark, root, "accounts"))
    out.drop("payload_id").write.mode("append").parquet(accounts_out)
    rejects.write.mode("append").parquet(rejects_out)


def import_entrants(spark: SparkSession, root: str) -> DataFrame:
    """The entrant pool: one trimmed name per comma-separated piece."""
    return entrants.import_entrants(read_table(spark, root, "entrant_lists"))


def entrant_counts(spark: SparkSession, root: str) -> DataFrame:
    """Entries per submitted list, and the pool total on the row with a NULL list id."""
    return entrants.entry_counts(import_entrants(spark, root))


def draw_winners(spark: SparkSession, root: str, k: int = 10, seed: int = SEED) -> DataFrame:
    """Seeded uniform draw of k entries without replacement."""
    winners, _ = draw(import_entrants(spark, root), k, ["list_id", "pos"], seed)
    return winners.select("draw", "list_id", "pos", "name")


def remaining_pool(spark: SparkSession, root: str, k: int = 10, seed: int = SEED) -> DataFrame:
    """Every entry not drawn by :func:`draw_winners`."""
    _, rest = draw(import_entrants(spark, root), k, ["list_id", "pos"], seed)
    return rest


def list_accounts(spark: SparkSession, root: str) -> DataFrame:
    """All service accounts without their password column."""
    return _list_accounts(read_table(spark, root, "accounts"))


def account_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Each account's username with each address, or one NULL address."""
    return _account_addresses(read_table(spark, root, "accounts"),
                              read_table(spark, root, "addresses"))


def profile_settings_json(spark: SparkSession, root: str) -> DataFrame:
    """Each profile's settings as a sorted-key JSON object, checked by parsing it back."""
    p = read_table(spark, root, "player_profiles").select("profile_id", "settings")
    return json_map_roundtrip(p, "settings").select("profile_id", "settings_json",
                                                     "roundtrip_ok")


def extract_image_links(spark: SparkSession, root: str, as_of: int = ASSET_AS_OF) -> DataFrame:
    """One row per exact image tag with its absolute link and file name."""
    return assets.extract_image_links(read_table(spark, root, "scraped_pages"), as_of)


def offline_pages(spark: SparkSession, root: str, as_of: int = ASSET_AS_OF) -> DataFrame:
    """Every scraped page with its images' links replaced by the names of the stored files."""
    pages, links = read_table(spark, root, "scraped_pages"), extract_image_links(spark, root, as_of)
    return assets.offline_pages(pages, links, assets.stored_names(links))


def write_download_list(spark: SparkSession, root: str, target: str, as_of: int = ASSET_AS_OF) -> None:
    """Write each distinct image address once, with the name to store it under, to a new folder."""
    assets.stored_names(extract_image_links(spark, root, as_of)).write.parquet(target)


def fetch_image_assets(spark: SparkSession, root: str, fetcher=None) -> DataFrame:
    """Download every extracted image link: file name, bytes and a success flag."""
    return assets.fetch_assets(extract_image_links(spark, root), fetcher)


def _users(spark, root):
    return read_table(spark, root, "game_users")


def assign_round_robin_users(spark: SparkSession, root: str) -> DataFrame:
    """Players to five servers in turn, in user id order."""
    return assign_round_robin(_users(spark, root).select("user_id"), SERVERS, ["user_id"])


def assign_random_users(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Players to five servers uniformly at random, reproducibly for the seed."""
    return assign_random(_users(spark, root).select("user_id"), SERVERS, "user_id", seed)


def server_expansion_plan(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Each player's server among the five, and after a sixth is added, which only takes players from the others."""
    users = _users(spark, root).select("user_id")
    before = assign_rendezvous(users, SERVERS, "user_id", seed, "before")
    return assign_rendezvous(before, [*SERVERS, "srv-5"], "user_id", seed, "after")


def by_channel(df: DataFrame, targets) -> DataFrame:
    """A caller strategy: keep each channel's players together on one server."""
    pick = F.pmod(F.coalesce(F.col("channel_id"), F.lit(0)), F.lit(len(targets)))
    return df.withColumn("target", F.element_at(F.array(*[F.lit(t) for t in targets]),
                                                (pick + 1).cast("int")))


def assign_by_strategy(spark: SparkSession, root: str) -> DataFrame:
    """Players assigned by each named strategy: round robin, random and by channel."""
    users = _users(spark, root).select("user_id", "channel_id")
    assigner = Assigner("user_id", SEED).register("by_channel", by_channel)
    parts = [assigner.assign(users, SERVERS, s).select(
        "user_id", F.lit(s).alias("strategy"), "target")
        for s in ("round_robin", "random", "by_channel")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _login_events(spark, root):
    # Repeated login ids are exact copies: one event each.
    return read_table(spark, root, "play_logins").select(
        "login_id", "user_id", "ip", "login_time").distinct()


def rate_limit_logins(spark: SparkSession, root: str, cap: int = 5,
                      interval: int = 60) -> DataFrame:
    """Admit the first five logins of each IP in every minute."""
    ev = (read_table(spark, root, "play_logins")
          .filter(F.col("ip").isNotNull() & F.col("login_time").isNotNull())
          .select("login_id", "ip", "login_time"))
    out = rate_limit(ev, ["ip"], "login_time", "login_id", cap, interval, RATE_ORIGIN,
                     drop_copies=True)
    return out.select("login_id", "ip", "slot", "admitted")


def suppress_repeat_logins(spark: SparkSession, root: str, ttl: int = 60) -> DataFrame:
    """Per player, a login holds the key for 60 s; later logins inside it are suppressed."""
    ev = _login_events(spark, root).filter(F.col("user_id").isNotNull()
                                           & F.col("login_time").isNotNull())
    return suppress_repeats(ev, "user_id", "login_time", "login_id", ttl).select(
        "login_id", "user_id", "admitted")


# Reference SQL (DuckDB dialect) over the operator tables registered as views.
LIST_ACCOUNTS_SQL = "SELECT id, username, status, create_time FROM accounts"

ACCOUNT_ADDRESSES_SQL = """
SELECT a.id, a.username, d.id AS address_id, d.address
FROM accounts a LEFT JOIN addresses d ON d.user_id = a.id
"""

RATE_LIMIT_LOGINS_SQL = """
WITH ev AS (SELECT DISTINCT login_id, ip, login_time FROM play_logins
            WHERE ip IS NOT NULL AND login_time IS NOT NULL),
s AS (SELECT login_id, ip, login_time,
             CAST(floor((login_time - 1546300800) / 60) AS BIGINT) AS slot FROM ev)
SELECT login_id, ip, slot,
       ROW_NUMBER() OVER (PARTITION BY ip, slot ORDER BY login_time, login_id) <= 5 AS admitted
FROM s
"""

SUPPRESS_REPEAT_LOGINS_SQL = """
WITH RECURSIVE ev AS (
  SELECT login_id, user_id, login_time,
         ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY login_time, login_id) AS rn
  FROM (SELECT DISTINCT login_id, user_id, login_time FROM play_logins
        WHERE user_id IS NOT NULL AND login_time IS NOT NULL)),
walk AS (
  SELECT user_id, rn, login_id, TRUE AS admitted, login_time + 60 AS expiry
  FROM ev WHERE rn = 1
  UNION ALL
  SELECT e.user_id, e.rn, e.login_id, e.login_time >= w.expiry,
         CASE WHEN e.login_time >= w.expiry THEN e.login_time + 60 ELSE w.expiry END
  FROM walk w JOIN ev e ON e.user_id = w.user_id AND e.rn = w.rn + 1)
SELECT login_id, user_id, admitted FROM walk
"""

IMPORT_ENTRANTS_SQL = r"""
SELECT list_id, CAST(pos - 1 AS INTEGER) AS pos,
       regexp_replace(piece, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS name
FROM (SELECT list_id, UNNEST(string_split(names, ',')) AS piece,
             generate_subscripts(string_split(names, ','), 1) AS pos
      FROM entrant_lists WHERE names IS NOT NULL)
"""

EXTRACT_IMAGE_LINKS_SQL = r"""
WITH m AS (
  SELECT page_id, url AS page_url,
         regexp_extract(url, '^(.*?://[^/]*)', 1) AS base,
         regexp_extract_all(html, '<img[ \t\r\n\f]+src="([^"]*)"/>', 1) AS links
  FROM scraped_pages WHERE html IS NOT NULL),
x AS (SELECT page_id, base, UNNEST(links) AS link,
             generate_subscripts(links, 1) - 1 AS pos FROM m)
SELECT page_id, CAST(pos AS INTEGER) AS pos,
       CASE WHEN contains(link, 'http') THEN link ELSE base || link END AS url,
       '1609459200_' || regexp_extract(
         CASE WHEN contains(link, 'http') THEN link ELSE base || link END, '([^/]*)$', 1)
         AS file_name
FROM x
"""
