"""Rule sets, and their compilation into one projection over a table.

A rule set maps field names to a rule string (``"required,lte=130"``) or a
:class:`Field` with nested fields or element rules.  Rules of a field run in
order and only the **first failure** of each field is reported; a NULL value
fails the first rule unless that is ``omitempty``/``omitnil``.  Markers:

``omitempty``      skip the remaining rules for NULL, '', 0 or false
``omitnil``        skip them for NULL only
``exists``         require a non-NULL value (zero values pass)
``dive``           apply the element rules to every list element or map value
``structonly``     check the struct itself, not its fields
``nostructlevel``  as ``structonly``, and skip the row rules of the struct
``a|b|c``          any-of group: passes when one alternative passes
``-``              skip the field entirely

In a parameter, ``0x2C`` stands for a comma and ``0x7C`` for a pipe.

Violations are an ``array<struct<path, tag, actual_tag, param, value, type>>``
column in rule-set order, with list elements in index order and paths such
as ``contacts[1].city``.  Everything is a native Spark expression: CASE
chains per field, ``transform`` over lists, ``concat`` of the results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chanscope.quality.rules import BUILTIN, Context, RuleFn, is_string, zero_of

MARKERS = {"omitempty", "omitnil", "exists", "dive", "structonly", "nostructlevel", "-"}
RESERVED = MARKERS | {"required", "isdefault"}

VIOLATION = T.StructType([T.StructField(n, T.StringType(), True)
                          for n in ("path", "tag", "actual_tag", "param", "value", "type")])
VIOLATIONS = T.ArrayType(VIOLATION)


@dataclass
class Field:
    """Rules of one field: its own rules, nested struct fields, or element rules."""
    rules: str = ""
    fields: Mapping[str, "str | Field"] | None = None
    each: "str | Field | None" = None
    null_ok: bool = False           # as a list element: do not report a NULL struct


@dataclass
class Step:
    """One parsed element of a rule string: a rule, a marker, an any-of group or an alias."""
    kind: str                       # rule, any, alias, omitempty, omitnil, exists, ...
    name: str = ""
    param: str | None = None
    inner: list["Step"] = field(default_factory=list)

    @property
    def tag(self) -> str:
        if self.kind == "any":
            return "|".join(s.name for s in self.inner)
        return self.name


class RuleError(ValueError):
    """A rule name or rule set is not acceptable."""


def _text(c: Column, t: T.DataType) -> Column:
    """A value as it is reported."""
    if is_string(t):
        return c
    return F.to_json(c) if isinstance(t, (T.StructType, T.ArrayType, T.MapType)) else c.cast("string")


def _violation(path: Column, tag: Column, actual_tag: Column, param: Column, value: Column, t: T.DataType) -> Column:
    kind = t.typeName() if isinstance(t, (T.StructType, T.ArrayType, T.MapType)) else t.simpleString()
    return F.struct(path.alias("path"), tag.alias("tag"), actual_tag.alias("actual_tag"), param.alias("param"),
                    value.alias("value"), F.lit(kind).alias("type"))


def _as_field(spec: "str | Field") -> Field:
    return spec if isinstance(spec, Field) else Field(rules=spec)


class Validator:
    """A rule registry (built-in, custom rules and aliases), row rules and adapters."""

    def __init__(self) -> None:
        self._rules: dict[str, Callable[[str | None], RuleFn]] = dict(BUILTIN)
        self._aliases: dict[str, str] = {}
        self._row_rules: list[tuple[str, list[str], str, Callable[[Callable[[str], Column]], Column]]] = []
        self._adapters: dict[str | T.DataType, Callable[[Column], Column]] = {}

    # -- registration -------------------------------------------------------------
    @staticmethod
    def _check_name(name: str) -> None:
        if not name or name in RESERVED or any(ch in name for ch in ",|="):
            raise RuleError(f"rule name {name!r} is empty, reserved or malformed")

    def custom_rule(self, name: str, fn: Callable[[Column], Column]) -> "Validator":
        """Add or replace a rule; ``fn`` maps the value column to a pass/fail column."""
        self._check_name(name)
        self._rules[name] = lambda _p, f=fn: (lambda c, t, ctx: f(c))
        return self

    def alias(self, name: str, rules: str) -> "Validator":
        """A named bundle; failures carry the alias as tag and the inner rule as actual_tag."""
        self._check_name(name)
        self._parse(rules)  # expanded and checked now, before any row is read
        self._aliases[name] = rules
        return self

    def row_rule(self, paths: list[str], tag: str,
                 fails: Callable[[Callable[[str], Column]], Column], within: str = "") -> "Validator":
        """A check across fields, run after the field rules.

        ``fails`` receives a getter of columns and returns a failure predicate;
        on failure ``tag`` is reported on every path in ``paths``, replacing
        field-rule failures there.  ``within`` names a struct field, such as
        ``guild`` or ``contacts`` for the elements of a list; the getter and
        ``paths`` are then relative to that struct, and NULL structs pass.
        """
        self._row_rules.append((within, paths, tag, fails))
        return self

    def adapter(self, target: str | T.DataType, fn: Callable[[Column], Column]) -> "Validator":
        """Convert a field's value, or all values of a type, before checks; the data is not changed.

        An adapter for a field's path goes before one for its type.  Row rules
        and reported values get converted values too.
        """
        self._adapters[target] = fn
        return self

    def _adapted(self, c: Column, t: T.DataType, dotted: str) -> Column:
        return self._adapters.get(dotted, self._adapters.get(t, lambda value: value))(c)

    # -- parsing --------------------------------------------------------------------
    def _parse(self, rules: str) -> list[Step]:
        steps: list[Step] = []
        for token in (rules.split(",") if rules else []):
            if token in MARKERS:
                steps.append(Step(token))
            elif "|" in token:
                steps.append(Step("any", inner=[self._one(t) for t in token.split("|")]))
            else:
                steps.append(self._one(token))
        return steps

    def _one(self, token: str) -> Step:
        name, _, param = token.partition("=")
        has_param = "=" in token
        if name in self._aliases:
            return Step("alias", name, inner=self._parse(self._aliases[name]))
        if name not in self._rules:
            raise RuleError(f"unknown rule {name!r}")
        return Step("rule", name, param.replace("0x2C", ",").replace("0x7C", "|") if has_param else None)

    # -- compilation ----------------------------------------------------------------
    def _fn(self, step: Step) -> RuleFn:
        return self._rules[step.name](step.param)

    def _passes(self, step: Step, c: Column, t: T.DataType, ctx: Context) -> Column:
        if step.kind == "any":
            res = F.lit(False)
            for s in step.inner:
                res = res | self._passes(s, c, t, ctx)
            return res
        if step.kind == "alias":
            return self._chain(step.inner, c, t, ctx).isNull()
        return F.coalesce(self._fn(step)(c, t, ctx), F.lit(False))

    def _expanded(self, steps: list[Step], alias: str | None = None) -> Iterator[tuple[Step, str | None]]:
        """All steps with aliases replaced by their bundles, each with the outermost alias it came from."""
        for s in steps:
            if s.kind == "alias":
                yield from self._expanded(s.inner, alias or s.name)
            else:
                yield s, alias

    def _chain(self, steps: list[Step], c: Column, t: T.DataType, ctx: Context) -> Column:
        """The first failure as struct(tag, actual_tag, param), or NULL."""
        out = None

        def add(cond: Column, value: Column) -> None:
            nonlocal out
            out = F.when(cond, value) if out is None else out.when(cond, value)

        def fail(tag: str, actual: str, param: str | None) -> Column:
            return F.struct(F.lit(tag).alias("tag"), F.lit(actual).alias("actual_tag"),
                            F.lit(param or "").alias("param"))

        none = F.lit(None).cast("struct<tag:string,actual_tag:string,param:string>")
        first = True
        for s, alias in self._expanded(steps):
            if s.kind in ("omitempty", "omitnil"):
                add(zero_of(c, t) if s.kind == "omitempty" else c.isNull(), none)
                continue
            if s.kind in ("dive", "structonly", "nostructlevel", "-"):
                continue
            if s.kind == "exists":
                add(c.isNull(), fail(alias or "exists", "exists", None))
                first = False
                continue
            if first:
                add(c.isNull(), fail(alias or s.tag, s.tag, s.param))
                first = False
            add(~self._passes(s, c, t, ctx), fail(alias or s.tag, s.tag, s.param))
        return none if out is None else out.otherwise(none)

    def _walk(self, c: Column, t: T.DataType, path: Column, dotted: str, spec: Field,
              sibling: Callable[[str], tuple[Column, T.DataType]], root_ctx) -> Column:
        c = self._adapted(c, t, dotted)
        steps = self._parse(spec.rules)
        kinds = {s.kind for s in steps}
        if "-" in kinds:
            return F.array().cast(VIOLATIONS)
        ctx = Context(sibling=sibling, root=root_ctx.root, as_of=root_ctx.as_of)
        before = steps
        if "dive" in kinds:
            before = steps[: [s.kind for s in steps].index("dive")]
        failure = self._chain(before, c, t, ctx)
        own = F.array(_violation(path, failure["tag"], failure["actual_tag"], failure["param"], _text(c, t), t))
        children = None
        if isinstance(t, T.StructType) and spec.fields and not (
                kinds & {"structonly", "nostructlevel"}):
            children = self._struct_children(c, t, path, dotted, spec.fields, root_ctx)
        elif spec.each is not None and isinstance(t, (T.ArrayType, T.MapType)):
            children = self._dive(c, t, path, dotted, _as_field(spec.each), root_ctx)
        empty = F.array().cast(VIOLATIONS)
        if isinstance(t, T.StructType) and "nostructlevel" not in kinds and any(
                within == dotted for within, *_ in self._row_rules):
            children = self._with_row_rules(
                empty if children is None else children, dotted, lambda p: (c.getField(p), t[p].dataType),
                lambda p: F.concat(path, F.lit("." + p)))
        out = F.when(failure.isNotNull(), own)
        if children is not None:
            out = out.when(c.isNull(), empty).otherwise(children)
        else:
            out = out.otherwise(empty)
        return out

    def _struct_children(self, c, t: T.StructType, path, dotted, fields, root_ctx) -> Column:
        types = {f.name: f.dataType for f in t.fields}

        def sib(name: str) -> tuple[Column, T.DataType]:
            return c.getField(name), types[name]

        parts = []
        for name, spec in fields.items():
            if name not in types:
                raise RuleError(f"no field {dotted}.{name}")
            parts.append(self._walk(c.getField(name), types[name],
                                    F.concat(path, F.lit("." + name)), f"{dotted}.{name}",
                                    _as_field(spec), sib, root_ctx))
        return F.concat(*parts) if parts else F.array().cast(VIOLATIONS)

    def _dive(self, c, t, path, dotted, each: Field, root_ctx) -> Column:
        if isinstance(t, T.MapType):
            et = t.valueType
            entries = F.map_entries(c)
            return F.flatten(F.transform(entries, lambda e: self._element(
                e["value"], et, F.concat(path, F.lit("["), e["key"].cast("string"), F.lit("]")),
                dotted, each, root_ctx)))
        et = t.elementType
        return F.flatten(F.transform(c, lambda e, i: self._element(
            e, et, F.concat(path, F.lit("["), i.cast("string"), F.lit("]")), dotted, each,
            root_ctx)))

    def _element(self, e, et, path, dotted, each: Field, root_ctx) -> Column:
        if isinstance(et, T.StructType) and each.fields:
            missing = F.array(_violation(path, F.lit("required"), F.lit("required"), F.lit(""),
                                         F.lit(None).cast("string"), et))
            inner = self._walk(e, et, path, dotted, each, lambda n: (e.getField(n), et[n].dataType),
                               root_ctx)
            return F.when(e.isNull(), F.array().cast(VIOLATIONS) if each.null_ok else missing).otherwise(inner)
        return self._walk(e, et, path, dotted, each, lambda n: (F.lit(None), et), root_ctx)

    def _with_row_rules(self, v: Column, within: str, find: Callable[[str], tuple[Column, T.DataType]],
                        full: Callable[[str], Column]) -> Column:
        """Violations ``v`` after the row rules of one struct, or of the row itself."""
        def get(name: str) -> Column:
            c, t = find(name)
            return self._adapted(c, t, f"{within}.{name}" if within else name)

        for where, paths, tag, fails in self._row_rules:
            if where != within:
                continue
            at = F.array(*[full(p) for p in paths])
            failed = F.array(*[_violation(full(p), F.lit(tag), F.lit(tag), F.lit(""), _text(get(p), find(p)[1]), find(p)[1])
                               for p in paths])
            v = F.when(F.coalesce(fails(get), F.lit(False)), F.concat(
                F.filter(v, lambda x: ~F.array_contains(at, x["path"])), failed)).otherwise(v)
        return v

    def violations_column(self, df: DataFrame, ruleset: Mapping[str, "str | Field"],
                          as_of: datetime | None = None) -> Column:
        """The violations column of ``ruleset`` over ``df``'s rows."""
        schema = df.schema
        types = {f.name: f.dataType for f in schema.fields}
        as_of_col = F.lit(as_of) if as_of is not None else F.current_timestamp()

        def top(name: str) -> tuple[Column, T.DataType]:
            return F.col(name), types[name]

        class _Root:
            root = staticmethod(lambda p: resolve_path(schema, p))
        root_ctx = _Root()
        root_ctx.as_of = as_of_col
        parts = []
        for name, spec in ruleset.items():
            if name not in types:
                raise RuleError(f"no column {name}")
            parts.append(self._walk(F.col(name), types[name], F.lit(name), name,
                                    _as_field(spec), top, root_ctx))
        v = F.concat(*parts) if parts else F.array().cast(VIOLATIONS)
        v = F.filter(v, lambda x: x["tag"].isNotNull())
        return self._with_row_rules(v, "", lambda p: resolve_path(schema, p), F.lit)

    def validate(self, df: DataFrame, ruleset: Mapping[str, "str | Field"],
                 as_of: datetime | None = None, only: list[str] | None = None,
                 exclude: list[str] | None = None) -> DataFrame:
        """``df`` with a ``violations`` column; see :func:`validate_only`/``validate_except``."""
        rs = ruleset
        if only:
            rs = prune_only(rs, only)
        if exclude:
            rs = prune_except(rs, exclude)
        return df.withColumn("violations", self.violations_column(df, rs, as_of))


def resolve_path(schema: T.StructType, path: str) -> tuple[Column, T.DataType]:
    """A column reached from the row root by ``a.b[0].c``; missing parts give NULL."""
    import re

    col: Column | None = None
    t: T.DataType = schema
    for part in path.split("."):
        m = re.fullmatch(r"([^\[\]]+)((?:\[\d+\])*)", part)
        if not m:
            raise RuleError(f"bad path {path!r}")
        name = m.group(1)
        if not isinstance(t, T.StructType) or name not in t.names:
            raise RuleError(f"no field {name} in path {path!r}")
        t = t[name].dataType
        col = F.col(name) if col is None else col.getField(name)
        for idx in re.findall(r"\[(\d+)\]", m.group(2)):
            col = F.try_element_at(col, F.lit(int(idx) + 1))
            t = t.elementType
    return col, t


def _split(paths: list[str]) -> dict[str, list[str]]:
    out: dict[str, list[str]] = {}
    for p in paths:
        head, _, rest = p.partition(".")
        out.setdefault(head, [])
        if rest:
            out[head].append(rest)
    return out


def prune_only(ruleset: Mapping[str, "str | Field"], paths: list[str]) -> dict:
    """Keep the listed paths and the ancestors needed to reach them."""
    wanted = _split(paths)
    out: dict = {}
    for name, spec in ruleset.items():
        if name not in wanted:
            continue
        rest = wanted[name]
        f = _as_field(spec)
        if not rest:
            out[name] = f
        elif f.fields:
            out[name] = Field("", prune_only(f.fields, rest))
        elif f.each is not None:
            e = _as_field(f.each)
            out[name] = Field("dive", each=Field(e.rules if not e.fields else "",
                                                  prune_only(e.fields, rest) if e.fields else None,
                                                  null_ok=True))
    return out


def prune_except(ruleset: Mapping[str, "str | Field"], paths: list[str]) -> dict:
    """Drop the listed paths and everything below them."""
    drop = _split(paths)
    out: dict = {}
    for name, spec in ruleset.items():
        if name in drop and not drop[name]:
            continue
        f = _as_field(spec)
        if name in drop and f.fields:
            f = Field(f.rules, prune_except(f.fields, drop[name]), f.each)
        elif name in drop and f.each is not None and _as_field(f.each).fields:
            e = _as_field(f.each)
            f = Field(f.rules, f.fields, Field(e.rules, prune_except(e.fields, drop[name]), null_ok=e.null_ok))
        out[name] = f
    return out


def first_failure(df: DataFrame, col: str, rules: str, validator: Validator | None = None,
                  as_of: datetime | None = None) -> Column:
    """Tag of the first failing rule of one column (checked alone or against siblings)."""
    v = (validator or Validator()).violations_column(df, {col: rules}, as_of)
    return F.try_element_at(v, F.lit(1))["tag"]


def violation_rows(df: DataFrame, id_cols: list[str], col: str = "violations",
                   names: Mapping[str, str] | None = None) -> DataFrame:
    """One row per violation: ids, path, field (last name segment), tags, param, value, type and message.

    ``names`` maps field names to display names; with it, ``display_field``
    and ``display_path`` (every path segment renamed) are added.
    """
    exploded = df.select(*id_cols, F.inline(F.col(col)))
    field_name = F.regexp_extract(F.col("path"), r"([^.\[\]]+)(?:\[\d+\])*\z", 1)
    out = exploded.select(*id_cols, "path", field_name.alias("field"), "tag", "actual_tag", "param", "value", "type")
    out = out.withColumn("message", F.format_string(
        "Key: '%s' Error:Field validation for '%s' failed on the '%s' tag", "path", "field", "tag"))
    if names:
        lookup = F.create_map(*[F.lit(x) for kv in names.items() for x in kv])

        def shown(name: Column) -> Column:
            return F.coalesce(F.try_element_at(lookup, name), name)

        segments = F.split(F.col("path"), r"\.")
        renamed = F.transform(segments, lambda s: F.concat(
            shown(F.regexp_extract(s, r"\A([^\[]*)", 1)), F.regexp_extract(s, r"(\[.*)\z", 1)))
        out = out.withColumn("display_field", shown(F.col("field"))) \
            .withColumn("display_path", F.array_join(renamed, "."))
    return out


def split_valid(df: DataFrame, col: str = "violations") -> tuple[DataFrame, DataFrame]:
    """Rows without violations (column dropped), and the rest with their violations."""
    ok = F.size(F.col(col)) == 0
    return df.filter(ok).drop(col), df.filter(~ok)
