"""Mix sources to target shares of a word budget, without sorting documents.

Every document has a fixed pseudo-random position from its id.  Per source, a
histogram of sizes over positions shows in which bucket the budget runs out;
only that bucket is split again, level by level, until the cut falls between
single documents.  A filter on the position then takes the documents.  A source
whose target is above its size is taken whole as often as it fits, and the cut
decides which documents are taken once more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chanscope.staging import stage

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
#: Each level splits one bucket of positions into 2**LEVEL_BITS.
LEVELS, LEVEL_BITS = 5, 10


def word_count(text: str) -> Column:
    """Runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to a table of sources (``source``, ``source_size``).

    Sources in code-point order, NULL last, have the weights in turn and share
    the sum of all sizes.  A target stops at ``max_repeats`` times its source's
    size, and the others share the rest by weight.  This is the fixed point of
    resharing: sources reach their limits in order of limit per weight.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    limited = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))))
    # The first source below its limit sets the level for all after it.
    shared = limited.withColumn("level", level).withColumn(
        "level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(
            F.col("limit") / F.col("weight"), F.col("level").alias("level")))).over(everything)["level"])
    return shared.withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit"))).drop(
        "weight", "limit", "level")


def _cuts(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source: the position below which whole documents fit the budget, and what is left.

    At each level the histogram covers one bucket per source, so it has at
    most ``2**LEVEL_BITS`` rows for each.
    """
    state = budgets.withColumn("prefix", F.lit(0).cast("bigint"))
    for level in range(1, LEVELS + 1):
        shift = 63 - level * LEVEL_BITS
        histogram = (sized.join(state, "source_key")
                     .where(F.shiftright("position", shift + LEVEL_BITS) == F.col("prefix"))
                     .groupBy("source_key", F.shiftright("position", shift).alias("bucket"))
                     .agg(F.sum("size").alias("words"), F.max("budget").alias("budget")))
        filled = histogram.withColumn("upto", F.sum("words").over(
            Window.partitionBy("source_key").orderBy("bucket")))
        # The boundary bucket is the first that passes the budget.
        edge = filled.where("upto > budget").groupBy("source_key").agg(
            F.min(F.struct("bucket", (F.col("budget") - F.col("upto") + F.col("words")).alias("left"))).alias("edge"))
        state = edge.select("source_key", F.col("edge.bucket").alias("prefix"), F.col("edge.left").alias("budget"))
    return state.select("source_key", F.shiftleft("prefix", 63 - LEVELS * LEVEL_BITS).alias("cut"),
                        F.col("budget").alias("gap"))


def _closing(sized: DataFrame, cuts: DataFrame) -> DataFrame:
    """Per source: the one document past the cut whose size closes the gap best, if any does."""
    # All rows of an id are taken together, so their sizes count together; a NULL id can't be named.
    whole = sized.where("id is not null").join(cuts, "source_key").where("position >= cut").groupBy(
        "source_key", "id").agg(F.sum("size").alias("size"), F.max("gap").alias("gap"))
    miss = F.abs(F.col("size") - F.col("gap"))
    return (whole.where(miss < F.col("gap")).groupBy("source_key")
            .agg(F.min(F.struct(miss.alias("miss"), "id")).alias("best"))
            .select("source_key", F.col("best.id").alias("closing")))


def _key(source: str) -> Column:
    """A key that is never NULL, so that plain equi-joins keep the NULL source."""
    return F.concat(F.when(F.col(source).isNull(), "n").otherwise("s"), F.coalesce(source, F.lit("")))


def _position(ident: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(ident), 1)


def _repeats(ident: str, position: Column, max_repeats: int) -> Column:
    """How often the plan's source takes a document."""
    more = (F.coalesce(position < F.col("cut"), F.lit(False))
            | F.coalesce(F.col(ident) == F.col("closing"), F.lit(False)))
    return F.least(F.col("whole") + more.cast("int"), F.lit(max_repeats))


def _plan(docs: DataFrame, id_col: str, text_col: str, source_col: str, weights: Sequence[float],
          max_repeats: int) -> tuple[DataFrame, DataFrame]:
    """Sizes of all documents, and one row per source with its target and cut."""
    sized, _ = stage(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text_col).alias("size"))
        .withColumns({"source_key": _key("source"), "position": _position("id")}), "sizes")
    totals = source_targets(sized.groupBy("source", "source_key").agg(F.sum("size").alias("source_size")),
                            weights, max_repeats)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets, _ = stage(totals.withColumn("whole", whole.cast("int")).withColumn(
        "budget", F.col("target") - F.col("whole") * F.col("source_size")), "budgets")
    some = sized.where("size > 0")
    cuts, _ = stage(_cuts(some, budgets.select("source_key", "budget").where("budget > 0")), "cuts")
    plan, _ = stage(budgets.drop("source", "budget").join(cuts, "source_key", "left").join(
        _closing(some, cuts), "source_key", "left"), "mix-plan")
    return sized, plan


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How often the mix takes every document.

    Columns: the id, ``size`` (words), ``source_size``, ``target`` (its
    source's words in the mix) and ``repeats`` (0 to ``max_repeats``).  NULL is
    a source of its own.  Texts that are NULL or without words have size 0 and
    change nothing.  Rows of one source with one id are taken or left together,
    and so are those with a NULL id.  The choice depends on ids and sizes only.
    """
    sized, plan = _plan(docs, id_col, text_col, source_col, weights, max_repeats)
    return sized.join(plan, "source_key").select(
        F.col("id").alias(id_col), "size", "source_size", "target",
        _repeats("id", F.col("position"), max_repeats).alias("repeats"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as :func:`mix` takes it, columns unchanged.

    Texts are filtered where they are read; only the per-source plan moves.
    """
    _, plan = _plan(docs, id_col, text_col, source_col, weights, max_repeats)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    keyed = docs.select(row, F.col(id_col).alias("id"), _key(source_col).alias("source_key"))
    taken = keyed.join(plan, "source_key").withColumn("repeats", _repeats("id", _position("id"), max_repeats))
    return taken.where("repeats > 0").select("row", F.explode(F.sequence(F.lit(1), "repeats"))).select("row.*")
