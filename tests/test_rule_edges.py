"""Rules in unusual places: aliases in groups, fields of different kinds, pruned lists, nested structs."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from chanscope.quality.validator import Field, Validator


def found(df, rules, validator=None, **options):
    """Per row, by id: (path, tag, actual_tag) of its violations."""
    out = (validator or Validator()).validate(df, rules, **options)
    return {r["id"]: [(v["path"], v["tag"], v["actual_tag"]) for v in r["violations"]] for r in out.collect()}


def test_fields_of_different_kinds_are_never_equal(spark):
    df = spark.createDataFrame([(1, "7", 7), (2, "x", 7), (3, None, 7)], "id int, name string, level int")
    assert found(df, {"name": "omitnil,eqfield=level"}) == {
        1: [("name", "eqfield", "eqfield")], 2: [("name", "eqfield", "eqfield")], 3: []}
    assert found(df, {"name": "omitnil,nefield=level"}) == {1: [], 2: [], 3: []}
    assert found(df, {"level": "gtcsfield=name"})[2] == [("level", "gtcsfield", "gtcsfield")]


def test_alias_keeps_omitempty_and_works_in_groups(spark):
    df = spark.createDataFrame([(1, "abcd"), (2, "a"), (3, None), (4, ""), (5, "10.0.0.1")], "id int, v string")
    v = Validator().alias("nick", "omitempty,min=3,alpha").alias("handle", "nick,max=3").alias("word", "min=3,alpha")
    assert found(df, {"v": "nick"}, v) == {
        1: [], 2: [("v", "nick", "min")], 3: [], 4: [], 5: [("v", "nick", "alpha")]}
    assert found(df, {"v": "handle"}, v)[1] == [("v", "handle", "max")]
    assert found(df, {"v": "word|ip"}, v) == {
        1: [], 2: [("v", "word|ip", "word|ip")], 3: [("v", "word|ip", "word|ip")],
        4: [("v", "word|ip", "word|ip")], 5: []}


def test_comma_and_pipe_in_parameters(spark):
    df = spark.createDataFrame([(1, "0x2C"), (2, "a,b"), (3, None), (4, "a|b")], "id int, v string")
    assert found(df, {"v": "omitnil,excludesall=0x2C0x7C"}) == {
        1: [], 2: [("v", "excludesall", "excludesall")], 3: [], 4: [("v", "excludesall", "excludesall")]}


def test_only_inner_paths_leave_null_elements_alone(spark):
    df = spark.createDataFrame([(1, [("x", None), None]), (2, [("x", "y")]), (3, None)],
                               "id int, contacts array<struct<street:string,city:string>>")
    rules = {"contacts": Field("omitnil,dive", each=Field("", {"street": "required", "city": "required"}))}
    assert found(df, rules)[1] == [("contacts[0].city", "required", "required"), ("contacts[1]", "required", "required")]
    assert found(df, rules, only=["contacts.city"]) == {
        1: [("contacts[0].city", "required", "required")], 2: [], 3: []}


def test_row_rules_of_nested_structs(spark):
    df = spark.createDataFrame([(1, (5, 3)), (2, (1, 3)), (3, None)], "id int, guild struct<low:int,high:int>")
    v = Validator().row_rule(["low"], "ordered", lambda get: get("low") > get("high"), within="guild")
    fields = {"low": "lte=4"}
    assert found(df, {"guild": Field("omitnil", fields)}, v) == {1: [("guild.low", "ordered", "ordered")], 2: [], 3: []}
    assert found(df, {"guild": Field("omitnil,structonly", fields)}, v)[1] == [("guild.low", "ordered", "ordered")]
    assert found(df, {"guild": Field("omitnil,nostructlevel", fields)}, v) == {1: [], 2: [], 3: []}


def test_custom_rules_row_rules_and_adapters(spark):
    df = spark.createDataFrame([(1, "ab", "ab"), (2, " ab ", "c"), (3, None, None)], "id int, a string, b string")
    v = Validator().custom_rule("short", lambda c: F.length(c) <= 2)
    assert found(df, {"a": "short"}, v) == {1: [], 2: [("a", "short", "short")], 3: [("a", "short", "short")]}
    v.adapter(T.StringType(), F.trim).row_rule(["a", "b"], "differ", lambda get: get("a") == get("b"))
    assert found(df, {"a": "omitnil,short"}, v) == {
        1: [("a", "differ", "differ"), ("b", "differ", "differ")], 2: [], 3: []}
