"""Find and redact personal data with native expressions only.

Four formats (e-mail address, IPv4 address, payment card, international phone
number) are matched and checked directly.  Beyond them, several generators
propose spans that look like a number or a spelled-out address; proposals may
overlap.  Boosted trees score each by yes/no features of its format and of the
words before it, and a calibrated threshold decides.  Of overlapping proposals
that pass, the one from the most specific generator stays.

The features fit into one small number per proposal, its pattern.  Training
therefore needs only counts per pattern, taken over the whole corpus: checked
spans, rewritten the way people disguise them, are the positive cases, and
proposals that overlap none of them the negative ones.  A proposal in the exact
form of a phone number, security number or spelled-out address may be what is
sought, so it is a negative case only after words such as "order".  The trees'
verdict on every possible pattern becomes a list that plain expressions look up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: In order of precedence at equal starts.  Each regex walks a run of characters once: it starts
#: where a run starts (or where the last match ended) and never gives characters back.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_SPACED = r"[0-9]{3}\x20[0-9]{3}\x20[0-9]{4}(?!\w)"
#: The most specific first.  Numbers divided by spaces alone are a phone number only where the
#: digits around them are phone numbers too.
SHAPES = {
    "spelled": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]++"
               r"(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[A-Za-z0-9-]++)++",
    "local": r"(?<![\w.+-])(?:\([0-9]{3}\)[\x20.-]{1,2}[0-9]{3}[\x20.-]|[0-9]{3}[.-][0-9]{3}[\x20.-]|"
             r"[0-9]{3}\x20[0-9]{3}[.-])[0-9]{4}(?!\w|[.-][0-9])"
             r"|(?<![\w.+-])(?:(?<![0-9]\x20)|(?<=[0-9]{3}\x20[0-9]{4}\x20))" + _SPACED
             + r"(?![.-][0-9]|\x20(?=[0-9])(?!" + _SPACED + "))",
    "security": r"(?<![\w.+-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!\w|[.-][0-9])",
}
RUNS = {
    "run": r"(?<![\w.+-])\(?[0-9][0-9()./\x20-]{5,}[0-9](?!\w)",
    "word": r"(?<![\w.+-])\(?[0-9][0-9()./-]{5,}[0-9](?!\w)",
}
GENERATORS = SHAPES | RUNS
PROPOSED = "contact"
KINDS = (*PATTERNS, PROPOSED)

#: Made-up examples (words before, proposal, personal or not) that anchor the trees in any corpus.
EXAMPLES = (
    ("call me on ", "(555) 010-0199", 1), ("phone: ", "555-010-0142", 1), ("my number is ", "555 010 0177", 1),
    ("", "(555) 010-0123", 1), ("ssn ", "078-05-1120", 1), ("social security no. ", "219-09-9999", 1),
    ("mail ", "jo [at] site [dot] org", 1), ("", "ann.lee (at) site.org", 1),
    ("version ", "10.2.3000", 0), ("on ", "2020-01-02", 0), ("order ", "1000200030", 0), ("isbn ", "978-3-16-148410", 0),
    ("between ", "1914-1918", 0), ("", "01/02/2020", 0), ("", "1000000", 0), ("values ", "1 2 3 4 5 6 7 8 9", 0),
    ("invoice ", "2020/000123", 0), ("", "31.12.2019", 0), ("", "4000123412341234", 0),
    # The same forms count or not by the words before them.
    ("call ", "020 7946 0958", 1), ("tel. ", "01 23 45 67 89", 1), ("phone ", "030 90 18 20", 1), ("fax ", "0301234567", 1),
    *((before, number, 1) for before in ("ssn ", "social security number ", "") for number in (
        "078-05-1120", "219-09-9999", "457-55-5462", "987-65-4320")),
    ("order ", "555-010-0199", 0), ("invoice ", "(555) 010-0142", 0), ("ref ", "078-05-1120", 0), ("item ", "555 010 0177", 0),
    ("order ", "020 7946 0958", 0), ("ref ", "01 23 45 67 89", 0), ("", "1000200030", 0),
    ("call ", "2020-01-02", 0), ("phone ", "01/02/2020", 0), ("contact ", "1914-1918", 0), ("mail ", "31.12.2019", 0),
)
TARGET_PRECISION = 0.95
_BLOCK = 256


def _digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def _luhn(span: Column) -> Column:
    """Whether the digits' weighted sum, doubling every second from the right, ends in 0."""
    codes = F.transform(F.split(F.reverse(_digits(span)), ""), lambda d: d.try_cast("int"))
    doubled = F.transform(codes, lambda d, i: F.when(i % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


VALID: dict[str, Callable[[Column], Column]] = {
    "email": lambda s: F.lit(True),
    "ip": lambda s: s.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"),
    "card": lambda s: F.length(_digits(s)).between(12, 19) & _luhn(s),
    "phone": lambda s: F.length(_digits(s)).between(9, 15),
}
#: A cheap test that must hold for a text to have a match at all.
HINTS: dict[str, Callable[[Column], Column]] = {
    "email": lambda t: t.contains("@"),
    "ip": lambda t: t.rlike(r"[0-9]\.[0-9]"),
    "card": lambda t: t.rlike(r"[0-9][\x20-]?[0-9]"),
    "phone": lambda t: t.contains("+"),
    "spelled": lambda t: t.rlike(r"[\[(]at[\])]"),
    **dict.fromkeys(("local", "security", *RUNS), lambda t: t.rlike(r"[0-9][0-9()./\x20-]{5}")),
}

FEATURES: tuple[Callable[[Column, Column], Column], ...] = (
    lambda s, before: F.length(_digits(s)).between(9, 11),
    lambda s, before: s.rlike(r"^\(?[0-9]{3}\)?[\x20.-]{1,2}[0-9]{3}[\x20.-][0-9]{4}$"),
    lambda s, before: s.rlike(r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$"),
    lambda s, before: s.rlike(r"[\[(]at[\])]"),
    lambda s, before: s.rlike(r"[().\x20-]"),
    lambda s, before: s.rlike(r"^[0-9]{1,4}([./-])[0-9]{1,2}\1[0-9]{1,4}$|^[0-9]{4}-[0-9]{4}$"),
    lambda s, before: before.rlike(r"(?i)\b(call|phone|telefon|t[eé]l|mobile|fax|contact|mail|reach|number|ssn|security)\b"),
    lambda s, before: before.rlike(r"(?i)\b(order|invoice|version|isbn|page|item|ref|id|values|between)\b"),
)
_HARMLESS = len(FEATURES) - 1
#: Spelled-out signs, separators, and words that announce a number.
_TELLING = 1 << 3 | 1 << 4 | 1 << 6


def _pattern(span: Column, before: Column) -> Column:
    bits = [F.coalesce(f(span, before), F.lit(False)).cast("int") * (1 << i) for i, f in enumerate(FEATURES)]
    return sum(bits[1:], bits[0])


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often lambdas in the body read it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _running(values: Column, fold: Callable[[Column, Column], Column]) -> Column:
    """Running sums or maxima of an array of non-negative numbers, by way of its blocks' totals."""
    zero = F.lit(0)

    def total(part: Column) -> Column:
        return F.aggregate(part, zero, fold)

    def blocks(v: Column) -> Column:
        last = F.floor((F.size(v) - 1) / _BLOCK).cast("int")
        return F.transform(F.sequence(zero, last), lambda i: total(F.slice(v, i * _BLOCK + 1, _BLOCK)))

    return _let(values, lambda v: _let(blocks(v), lambda b: F.transform(v, lambda x, i: fold(
        total(F.slice(b, F.lit(1), F.floor(i / _BLOCK).cast("int"))),
        total(F.slice(v, i - i % _BLOCK + 1, i % _BLOCK + 1))))))


def _reach(spans: Column) -> Column:
    """Per span, the furthest end so far."""
    return _running(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b))


def _matches(docs: DataFrame, text: str) -> DataFrame:
    """Add, per kind k: ``_k`` (matched texts), ``_k_gap`` (texts between them) and ``_k_end``."""
    patterns = PATTERNS | GENERATORS
    none = F.array().cast("array<string>")
    hits = docs.withColumns({f"_{k}": F.when(HINTS[k](F.col(text)), F.regexp_extract_all(
        F.col(text), F.lit(p), F.lit(0))).otherwise(none) for k, p in patterns.items()})
    gaps = hits.withColumns({f"_{k}_gap": F.when(F.size(f"_{k}") > 0, F.split(text, p, -1)).otherwise(none)
                             for k, p in patterns.items()})
    return gaps.withColumns({f"_{k}_end": _running(F.zip_with(
        F.slice(f"_{k}_gap", F.lit(1), F.size(f"_{k}")), f"_{k}", lambda g, h: F.length(g) + F.length(h)),
        lambda a, b: a + b) for k in patterns})


def _context(k: str) -> Column:
    return F.transform(F.slice(f"_{k}_gap", F.lit(1), F.size(f"_{k}")), lambda g: F.right(g, F.lit(24)))


def _valid(k: str) -> Column:
    """Spans of a checked kind; the rank is its place among all patterns."""
    rank = list(PATTERNS).index(k)
    return F.filter(F.zip_with(f"_{k}", f"_{k}_end", lambda s, e: F.when(VALID[k](s), F.struct(
        (e - F.length(s)).alias("start"), F.lit(rank).alias("rank"), e.alias("end"), F.lit(-1).alias("pattern")))),
        lambda s: s.isNotNull())


def _proposed(k: str) -> Column:
    """Spans from a generator with their patterns."""
    rank = len(PATTERNS) + list(GENERATORS).index(k)
    ends = F.zip_with(f"_{k}", f"_{k}_end", lambda s, e: F.struct(
        (e - F.length(s)).alias("start"), F.lit(rank).alias("rank"), e.alias("end")))
    patterns = F.zip_with(f"_{k}", _context(k), _pattern)
    return F.zip_with(ends, patterns, lambda s, p: F.struct(s["start"], s["rank"], s["end"], p.alias("pattern")))


def _with_free(kept: Column, more: Column, k: str) -> Column:
    """``kept`` and those spans from generator ``k`` that overlap none of them, by start."""
    rank = len(PATTERNS) + list(GENERATORS).index(k)
    return F.when(F.size(more) == 0, kept).otherwise(_let(
        F.array_sort(F.concat(kept, more)), lambda every: _let(_reach(every), lambda reach: F.filter(
            every, lambda s, i: (s["rank"] != rank) | (
                (F.coalesce(F.get(reach, i - 1), F.lit(0)) <= s["start"])
                & (F.coalesce(F.get(every, i + 1)["start"], s["end"]) >= s["end"]))))))


def learn_patterns(docs: DataFrame, text_col: str = "text", precision: float = TARGET_PRECISION) -> list[int]:
    """Patterns that count as personal data, from boosted trees over the whole corpus.

    At most ``2**len(FEATURES)`` numbers are counted, scored and collected.
    A fifth of the texts teaches nothing.  The threshold is the lowest score
    above which two precisions reach ``precision``: that of the cases of these
    texts, as often as they occur, and that of the weighted training cases.
    """
    spark = docs.sparkSession
    text = F.col(text_col)
    found = _matches(docs.select(text.alias("text"), (F.pmod(F.xxhash64(text), F.lit(5)) == 0).alias("held")), "text")

    def disguised(k: str, change: Callable[[Column], Column]) -> Column:
        cases = F.zip_with(f"_{k}", _context(k), lambda s, b: F.when(VALID[k](s), F.struct(
            _pattern(change(s), b).alias("pattern"), F.lit(1).alias("label"))))
        # Bare digits are evidence only behind words such as "call".
        return F.filter(cases, lambda c: c["pattern"].bitwiseAND(F.lit(_TELLING)) != 0)

    def harmless(spans: Column) -> Column:
        new = F.filter(spans, lambda s: (s["rank"] >= len(PATTERNS) + len(SHAPES)) | (
            (s["rank"] >= len(PATTERNS)) & (F.getbit(s["pattern"], F.lit(_HARMLESS)) == 1)))
        return F.transform(new, lambda s: F.struct(s["pattern"].alias("pattern"), F.lit(0).alias("label")))

    known = found.withColumn("_known", F.array_sort(F.concat(*[_valid(k) for k in PATTERNS])))
    for k in SHAPES:
        known = known.withColumn("_known", _with_free(F.col("_known"), _proposed(k), k))
    cases = F.concat(
        disguised("email", lambda s: F.regexp_replace(F.regexp_replace(s, "@", " [at] "), r"\.", " [dot] ")),
        # Without the country code, as far as it can be told from the number.
        disguised("phone", lambda s: F.regexp_replace(
            s, r"^\+(?:[0-9]{1,3}(?:[\x20.-]+|(?=\())|1(?=[0-9]{10}$)|)", "")),
        harmless(F.col("_known")),
        *[harmless(F.filter(_with_free(F.col("_known"), _proposed(k), k),
                            lambda s: s["rank"] >= len(PATTERNS) + len(SHAPES))) for k in RUNS])
    seen = known.select("held", F.inline(cases)).groupBy("pattern", "label").agg(
        F.count_if(~F.col("held")).alias("n"), F.count_if("held").alias("held"))
    anchors = F.array(*[F.struct(_pattern(F.lit(s), F.lit(b)).alias("pattern"), F.lit(y).alias("label"))
                        for b, s, y in EXAMPLES])
    counts = seen.union(spark.range(1).select(F.inline(anchors)).select(
        "*", F.lit(1).cast("bigint"), F.lit(0).cast("bigint"))).groupBy("pattern", "label").agg(
        F.sum("n").alias("n"), F.sum("held").alias("held")).withColumn("weight", F.log1p("n"))
    # Each case's weight grows slowly with its count, so that rare forms still matter.
    table = _bits(counts).coalesce(1).persist()
    try:
        names = [f"f{i}" for i in range(len(FEATURES))]
        assembler = VectorAssembler(inputCols=names, outputCol="features")
        model = GBTClassifier(maxIter=8, maxDepth=3, weightCol="weight", seed=1).fit(assembler.transform(table))
        scores = model.transform(assembler.transform(_bits(_all_patterns(spark)))).select(
            "pattern", vector_to_array("probability")[1].alias("score"))
        upward = Window.orderBy(F.desc("score")).rangeBetween(Window.unboundedPreceding, 0)
        sums = [c for n in ("held", "weight") for c in (F.sum(F.col(n) * F.col("label")).alias(f"{n}_good"), F.sum(n).alias(n))]
        tally = scores.join(table.groupBy("pattern").agg(*sums), "pattern", "left")
        right = F.least(*[F.try_divide(F.sum(f"{n}_good").over(upward), F.sum(n).over(upward)) for n in ("held", "weight")])
        judged = tally.withColumn("right", right).collect()
    finally:
        table.unpersist()
    threshold = min((r["score"] for r in judged if r["right"] is not None and r["right"] >= precision), default=2.0)
    return sorted(r["pattern"] for r in judged if r["score"] >= threshold)


def _all_patterns(spark: SparkSession) -> DataFrame:
    return spark.range(1 << len(FEATURES)).select(F.col("id").cast("int").alias("pattern"))


def _bits(patterns: DataFrame) -> DataFrame:
    return patterns.withColumns({f"f{i}": F.getbit("pattern", F.lit(i)).cast("double") for i in range(len(FEATURES))})


def find_personal_data(docs: DataFrame, selected: list[int], text_col: str = "text",
                       out_col: str = "spans") -> DataFrame:
    """Add the spans of personal data: ``array<struct<start, rank, end, kind>>``, by start.

    Positions are code points, ``end`` exclusive; ``rank`` is the kind's place
    in :data:`KINDS`.  Spans of the four checked kinds may overlap each other.
    A ``contact`` span (a proposal whose pattern is in ``selected``) overlaps
    none of them.  NULL and empty texts have no spans.  Other columns stay as
    they are, unless one has the name ``out_col``, which is replaced.
    """
    found = _matches(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"),
                                 F.coalesce(F.col(text_col), F.lit("")).alias("_text")), "_text")

    spans = found.withColumn("_spans", F.array_sort(F.concat(*[_valid(k) for k in PATTERNS])))
    for k in GENERATORS:
        chosen = F.filter(_proposed(k), lambda s: s["pattern"].isin(selected or [-1]))
        spans = spans.withColumn("_spans", _with_free(F.col("_spans"), chosen, k))
    kinds = F.array(*[F.lit(k) for k in KINDS])
    named = F.transform("_spans", lambda s: _let(F.least(s["rank"], F.lit(len(PATTERNS))), lambda rank: F.struct(
        s["start"].alias("start"), rank.alias("rank"), s["end"].alias("end"), F.get(kinds, rank).alias("kind"))))
    return spans.select(*[F.col("_row")[c].alias(c) for c in docs.columns if c != out_col], named.alias(out_col))


def redact(docs: DataFrame, text_col: str = "text", spans_col: str = "spans") -> DataFrame:
    """Replace every span by its kind in angle brackets, and drop the spans.

    Overlapping spans are replaced together, under the first one's kind.  Texts
    without spans, NULL included, stay as they are.
    """
    text, spans = F.col(text_col), F.col(spans_col)

    def piece(reach: Column, s: Column, i: Column) -> Column:
        begin = F.coalesce(F.get(reach, i - 1), F.lit(0))
        return F.when(s["start"] >= begin, F.concat(
            F.substr(text, begin + 1, s["start"] - begin), F.lit("<"), s["kind"], F.lit(">"))).otherwise("")

    clean = _let(_reach(spans), lambda reach: F.concat(
        F.array_join(F.transform(spans, lambda s, i: piece(reach, s, i)), ""),
        F.substr(text, F.element_at(reach, -1) + 1, F.length(text))))
    return docs.withColumn(text_col, F.when(F.size(spans) > 0, clean).otherwise(text)).drop(spans_col)
