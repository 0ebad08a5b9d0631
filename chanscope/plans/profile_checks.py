"""Data-quality jobs over player profiles.

The standard profile rule set ``PROFILE_RULES`` checks names, age, colour,
level and every contact; the other jobs show the rule library one family at
a time (one row per profile, field and rule with a pass flag) or exercise a
validation feature (partial checks, dives, any-of groups, aliases, row rules,
adapters, custom rules).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chanscope.functions.scalars import unicode_trim
from chanscope.quality.rules import BUILTIN, Context
from chanscope.quality.validator import (Field, Validator, first_failure, resolve_path,
                                         split_valid, violation_rows)
from chanscope.sources.tables import read_table

# The clock that time-bound rules compare with: 2021-01-01 00:00:00 UTC.
RULE_AS_OF = datetime(2021, 1, 1, tzinfo=timezone.utc)

PROFILE_RULES = {
    "first_name": "required",
    "last_name": "required",
    "age": "gte=0,lte=130",
    "colour": "iscolor",
    "level": "required,ltefield=max_level",
    "contacts": Field("dive", each=Field(fields={
        "street": "required", "city": "required", "planet": "required", "phone": "required"})),
}


def _profiles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "player_profiles")


def _path_tag(v: Column) -> Column:
    return F.transform(v, lambda x: F.struct(x["path"].alias("path"), x["tag"].alias("tag")))


def profile_violations_frame(profiles: DataFrame, ruleset=None, **kw) -> DataFrame:
    """Profiles with their violations under ``ruleset`` (default: the standard rule set)."""
    return Validator().validate(profiles, ruleset or PROFILE_RULES, RULE_AS_OF, **kw)


def validate_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Each profile's first failing rule per field under the standard rule set."""
    v = profile_violations_frame(_profiles(spark, root))
    return v.select("profile_id", _path_tag(F.col("violations")).alias("violations"))


def profile_violations(spark: SparkSession, root: str) -> DataFrame:
    """One row per violation with path, field, tag, parameter and offending value."""
    v = profile_violations_frame(_profiles(spark, root))
    return violation_rows(v, ["profile_id"]).select("profile_id", "path", "field", "tag",
                                                    "param", "value")


def split_valid_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Whether each profile passes the standard rule set."""
    v = profile_violations_frame(_profiles(spark, root))
    return v.select("profile_id", (F.size("violations") == 0).alias("valid"))


def write_profile_split(spark: SparkSession, root: str, valid_path: str,
                        quarantine_path: str) -> None:
    """Write passing profiles unchanged, and the rest with their violations."""
    good, bad = split_valid(profile_violations_frame(_profiles(spark, root)))
    good.write.mode("overwrite").parquet(valid_path)
    bad.write.mode("overwrite").parquet(quarantine_path)


def delimited_file_checks() -> Validator:
    """Rules for profiles that go into comma- or pipe-delimited files, over trimmed texts."""
    return (Validator().alias("plain", "excludesall=0x2C0x7C").adapter(T.StringType(), unicode_trim)
            .row_rule(["phone"], "earthphone", lambda get: (get("planet") == "Earth") & (
                F.coalesce(get("phone"), F.lit("")) == ""), within="contacts"))


DELIMITED_FILE_RULES = {
    "first_name": "required,plain",
    "age": "gte=0,lte=130",
    "colour": "omitempty,plain",
    "nickname": "omitempty,plain,alphanum|multibyte",
    "contacts": Field("dive", each=Field(fields={"street": "required,plain"}, null_ok=True)),
}


def profile_error_report(spark: SparkSession, root: str) -> DataFrame:
    """Readable errors of profiles that can't go into a delimited file as they are."""
    v = delimited_file_checks().validate(_profiles(spark, root), DELIMITED_FILE_RULES, RULE_AS_OF)
    return violation_rows(v, ["profile_id"]).select(
        "profile_id", "path", "field", "tag", "actual_tag", "param", "type", "value", "message")


def violation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Violations and affected profiles per path pattern and tag."""
    rows = profile_violations(spark, root)
    pattern = F.regexp_replace("path", r"\[\d+\]", "[]")
    return rows.groupBy(pattern.alias("path"), "tag").agg(
        F.count(F.lit(1)).alias("violations"), F.count_distinct("profile_id").alias("profiles"))


def validate_level_column(spark: SparkSession, root: str) -> DataFrame:
    """First failing rule of level, alone and against max_level."""
    df = _profiles(spark, root)
    tag = first_failure(df, "level", "required,gte=1,ltefield=max_level", as_of=RULE_AS_OF)
    return df.select("profile_id", tag.alias("tag"))


def validate_only_paths(spark: SparkSession, root: str,
                        paths: tuple[str, ...] = ("age", "contacts.city")) -> DataFrame:
    """The standard rule set restricted to some paths and their ancestors."""
    v = profile_violations_frame(_profiles(spark, root), only=list(paths))
    return v.select("profile_id", _path_tag(F.col("violations")).alias("violations"))


def validate_except_paths(spark: SparkSession, root: str,
                          paths: tuple[str, ...] = ("colour", "contacts")) -> DataFrame:
    """The standard rule set without some paths and everything below them."""
    v = profile_violations_frame(_profiles(spark, root), exclude=list(paths))
    return v.select("profile_id", _path_tag(F.col("violations")).alias("violations"))


def contact_dive_rules(spark: SparkSession, root: str) -> DataFrame:
    """Element-level checks of the contact and settings lists."""
    rules = {
        "contacts": Field("dive", each=Field(fields={
            "street": "required", "city": "required,min=2", "phone": "required"})),
        "settings": Field("dive", each=Field(fields={"key": "required", "value": "required"})),
    }
    v = profile_violations_frame(_profiles(spark, root), rules)
    return violation_rows(v, ["profile_id"]).select("profile_id", "path", "tag")


def colour_any_of(spark: SparkSession, root: str) -> DataFrame:
    """Any-of colour formats, then a length bound; a failed group is final."""
    df = _profiles(spark, root)
    tag = first_failure(df, "colour", "hexcolor|rgb|rgba|hsl|hsla,max=24")
    return df.select("profile_id", tag.alias("tag"))


def optional_and_presence_rules(spark: SparkSession, root: str) -> DataFrame:
    """omitempty, NULL-only omitempty and exists on four fields."""
    df = _profiles(spark, root).withColumn("guild_tag", F.col("guild.tag"))
    rules = {"level": "omitempty,gte=10,lte=150", "age": "omitnil,min=0,max=130",
             "last_name": "exists,required", "guild_tag": "omitnil,exists"}
    val = Validator()
    cols = [F.struct(F.lit(name).alias("field"),
                     F.try_element_at(val.violations_column(df, {name: r}), F.lit(1))["tag"]
                     .alias("tag")) for name, r in rules.items()]
    return df.select("profile_id", F.inline(F.array(*cols)))


def guild_struct_only(spark: SparkSession, root: str) -> DataFrame:
    """A required guild checked as a whole, next to full checking of its fields."""
    df = _profiles(spark, root)
    val = Validator()
    s1 = val.violations_column(df, {"guild": "required,structonly"})
    s2 = val.violations_column(df, {"guild": Field("required", fields={
        "name": "required", "tag": "required"})})
    return df.select("profile_id",
                     F.try_element_at(s1, F.lit(1))["tag"].alias("struct_only_tag"),
                     F.transform(s2, lambda x: x["path"]).alias("full_paths"))


def game_tag_rule(value: Column) -> Column:
    """A guild tag is 2 to 4 ASCII upper-case letters."""
    return value.rlike(r"\A[A-Z]{2,4}\z")


def custom_rule_guild_tag(spark: SparkSession, root: str) -> DataFrame:
    """A caller-registered rule next to built-in ones on a nested field."""
    val = Validator().custom_rule("game_tag", game_tag_rule)
    df = _profiles(spark, root).filter(F.col("guild").isNotNull())
    v = val.violations_column(df, {"guild": Field("", fields={"tag": "required,game_tag"})})
    return df.select("profile_id", F.try_element_at(v, F.lit(1))["tag"].alias("tag"))


def _blank(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))


def row_rule_names(spark: SparkSession, root: str) -> DataFrame:
    """Field length rules plus a row rule: first and last name may not both be empty."""
    val = Validator().row_rule(["first_name", "last_name"], "fnameorlname",
                               lambda col: _blank(col("first_name")) & _blank(col("last_name")))
    v = val.validate(_profiles(spark, root), {"first_name": "max=12", "last_name": "max=12"})
    return violation_rows(v, ["profile_id"]).select("profile_id", "path", "tag")


def rule_alias_nickname(spark: SparkSession, root: str) -> DataFrame:
    """A named bundle of nickname rules; failures report the alias and the inner rule."""
    val = Validator().alias("nick", "required,min=3,max=20,alphanum")
    v = val.validate(_profiles(spark, root), {"nickname": "nick"})
    return violation_rows(v, ["profile_id"]).select("profile_id", "tag", "actual_tag")


_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def normalise_nickname(c: Column) -> Column:
    """Unicode white space trimmed at both ends, ASCII letters lower-cased."""
    return F.translate(unicode_trim(c), _UPPER, _UPPER.lower())


def value_adapter_nickname(spark: SparkSession, root: str) -> DataFrame:
    """Validate the normalised nickname without changing the stored value."""
    val = Validator().adapter("nickname", normalise_nickname)
    df = _profiles(spark, root)
    v = val.violations_column(df, {"nickname": "alpha,max=20"})
    return df.select("profile_id", normalise_nickname(F.col("nickname")).alias("adapted"),
                     F.try_element_at(v, F.lit(1))["tag"].alias("tag"))


# -- one row per profile, field and rule --------------------------------------------

_CROSS = ("eqfield", "nefield", "gtfield", "gtefield", "ltfield", "ltefield")
_ROOTED = ("eqcsfield", "necsfield", "gtcsfield", "gtecsfield", "ltcsfield", "ltecsfield")


def rule_matrix(df: DataFrame, pairs: list[tuple[str, str]], id_col: str = "profile_id",
                as_of: datetime = RULE_AS_OF) -> DataFrame:
    """Evaluate each (field, rule) pair independently: (id, field, rule, passed).

    A NULL value fails every rule, except that the field-comparison rules
    follow their own NULL semantics (``ne`` variants pass).
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    ctx = Context(sibling=lambda n: (F.col(n), types[n]),
                  root=lambda p: resolve_path(df.schema, p), as_of=F.lit(as_of))
    items = []
    for fld, rule in pairs:
        name, _, param = rule.partition("=")
        fn = BUILTIN[name](param if "=" in rule else None)
        res = fn(F.col(fld), types[fld], ctx)
        if name not in _CROSS + _ROOTED:
            res = F.col(fld).isNotNull() & res
        items.append(F.struct(F.lit(fld).alias("field"), F.lit(rule).alias("rule"),
                              F.coalesce(res, F.lit(False)).alias("passed")))
    return df.select(id_col, F.inline(F.array(*items)))


def _matrix(spark, root, pairs):
    return rule_matrix(_profiles(spark, root), pairs)


def length_and_bound_rules(spark: SparkSession, root: str) -> DataFrame:
    """Length, size, value and time bounds (len, min, max, eq, ne, lt, lte, gt, gte) per profile field."""
    pairs = [("nickname", r) for r in ("len=6", "min=3", "max=20", "gt=5", "gte=6", "lt=21",
                                       "lte=20", "eq=kazen", "ne=")]
    pairs += [("age", r) for r in ("eq=0", "ne=0", "gt=17", "gte=18", "lt=130", "lte=130",
                                   "min=0", "max=130")]
    pairs += [("contacts", r) for r in ("len=1", "min=1", "max=2")]
    pairs += [("created_at", "lt"), ("created_at", "lte"), ("updated_at", "gt"),
              ("updated_at", "gte")]
    return _matrix(spark, root, pairs)


def cross_field_rules(spark: SparkSession, root: str) -> DataFrame:
    """Comparisons with a sibling field (eqfield to ltefield) for three field pairs."""
    pairs = [(a, f"{r}={b}") for a, b in (("level", "max_level"), ("updated_at", "created_at"),
                                          ("first_name", "last_name")) for r in _CROSS]
    return _matrix(spark, root, pairs)


def root_path_field_rules(spark: SparkSession, root: str) -> DataFrame:
    """Comparisons with a value reached by a path from the record root (eqcsfield to ltecsfield)."""
    pairs = [(a, f"{r}={b}") for a, b in (("first_name", "contacts[0].city"),
                                          ("nickname", "guild.name")) for r in _ROOTED]
    return _matrix(spark, root, pairs)


def substring_rules(spark: SparkSession, root: str) -> DataFrame:
    """Substring and character membership rules on nickname and homepage."""
    pairs = [("nickname", r) for r in ("contains=ka", "containsany=!_", "containsrune=é",
                                       "excludes=admin", "excludesall=<>", "excludesrune= ")]
    pairs += [("homepage", "contains=://"), ("homepage", "excludes= ")]
    return _matrix(spark, root, pairs)


def character_class_rules(spark: SparkSession, root: str) -> DataFrame:
    """Whole-string character classes on four text fields."""
    rules = ("alpha", "alphanum", "numeric", "number", "hexadecimal", "ascii", "printascii",
             "multibyte")
    return _matrix(spark, root, [(f, r) for f in ("nickname", "national_id", "guide_isbn",
                                                  "device_mac") for r in rules])


def colour_format_rules(spark: SparkSession, root: str) -> DataFrame:
    """hexcolor, rgb, rgba, hsl, hsla and the iscolor alias on colour."""
    return _matrix(spark, root, [("colour", r) for r in ("hexcolor", "rgb", "rgba", "hsl",
                                                         "hsla", "iscolor")])


def email_rule(spark: SparkSession, root: str) -> DataFrame:
    """E-mail format on email: dotted or quoted local part, Unicode allowed, final dot allowed."""
    return _matrix(spark, root, [("email", "email")])


def url_uri_rules(spark: SparkSession, root: str) -> DataFrame:
    """URI (absolute URI or absolute path) and URL (with a scheme) on homepage, fragment removed."""
    return _matrix(spark, root, [("homepage", "uri"), ("homepage", "url")])


def base64_datauri_rules(spark: SparkSession, root: str) -> DataFrame:
    """Padded standard base64, and base64 data URIs, on avatar."""
    return _matrix(spark, root, [("avatar", "base64"), ("avatar", "datauri")])


def uuid_rules(spark: SparkSession, root: str) -> DataFrame:
    """Lower-case UUIDs of any version, version 3, 4 and 5 on device_uuid."""
    return _matrix(spark, root, [("device_uuid", r) for r in ("uuid", "uuid3", "uuid4",
                                                              "uuid5")])


def isbn_rules(spark: SparkSession, root: str) -> DataFrame:
    """ISBN-10, ISBN-13 and either form on guide_isbn, with check digits."""
    return _matrix(spark, root, [("guide_isbn", r) for r in ("isbn10", "isbn13", "isbn")])


def ssn_lat_long_rules(spark: SparkSession, root: str) -> DataFrame:
    """Identity number, latitude and longitude text rules."""
    return _matrix(spark, root, [("national_id", "ssn"), ("latitude", "latitude"),
                                 ("longitude", "longitude")])


def ip_cidr_rules(spark: SparkSession, root: str) -> DataFrame:
    """IPv4, IPv6 and IP on last_ip; CIDR v4, v6 and either on subnet."""
    return _matrix(spark, root, [("last_ip", r) for r in ("ipv4", "ipv6", "ip")]
                   + [("subnet", r) for r in ("cidrv4", "cidrv6", "cidr")])


def mac_rule(spark: SparkSession, root: str) -> DataFrame:
    """Hardware addresses of 6, 8 or 20 octets in one consistent style on device_mac."""
    return _matrix(spark, root, [("device_mac", "mac")])


def socket_address_rules(spark: SparkSession, root: str) -> DataFrame:
    """TCP/UDP/IP/unix address forms by syntax only, on server_addr and last_ip."""
    pairs = [("server_addr", r) for r in ("tcp4_addr", "tcp6_addr", "tcp_addr", "udp4_addr",
                                          "udp6_addr", "udp_addr")]
    pairs += [("last_ip", r) for r in ("ip4_addr", "ip6_addr", "ip_addr")]
    pairs += [("server_addr", "unix_addr")]
    return _matrix(spark, root, pairs)
