"""Give every row columns of the row that follows it by id, without a global sort.

Rows are cut into ranges of ids.  The first row of each range is also sent to
the range before it, so that every range can be ordered on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ROWS_PER_RANGE = 500
#: One small row per range is collected and broadcast.
MAX_RANGES = 20_000


def with_next(rows: DataFrame, id_col: str, columns: dict[str, str]) -> DataFrame:
    """Add ``columns`` (new name to old name) of the next row by ascending id.

    The last row is followed by the first, so a single row follows itself.
    Ranges are equally wide, which suits ids that are counters or hashes.  Rows
    with a NULL id come before all others; rows that repeat an id follow each
    other in any order.
    """
    spark, ident = rows.sparkSession, F.coalesce(F.col(id_col), F.lit(-(1 << 63)))
    low, high, n = rows.agg(F.min(id_col), F.max(id_col), F.count(F.lit(1))).first()
    ranges = min(MAX_RANGES, n // ROWS_PER_RANGE + 1)
    width = (0 if low is None else high - low) // ranges + 1
    nr = F.coalesce(F.floor((F.col(id_col).cast("decimal(38,0)") - F.lit(low or 0)) / width), F.lit(0)).cast("int")
    firsts = sorted((r["nr"], r["first"]) for r in rows.groupBy(nr.alias("nr")).agg(F.min(ident).alias("first")).collect())
    # The first range's first row closes the circle behind the last range.
    ahead = spark.createDataFrame([(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)],
                                  "_first bigint, _before int")
    here = F.struct(nr.alias("nr"), F.lit(False).alias("copy"))
    before = F.when(F.col("_before").isNotNull(), F.struct(F.col("_before").alias("nr"), F.lit(True).alias("copy")))
    placed = rows.join(F.broadcast(ahead), ident == F.col("_first"), "left").withColumn(
        "_at", F.explode(F.array_compact(F.array(here, before))))
    order = Window.partitionBy("_at.nr").orderBy("_at.copy", F.col(id_col).asc_nulls_first())
    return placed.withColumns({new: F.lead(old).over(order) for new, old in columns.items()}).where(
        "not _at.copy").drop("_at", "_first", "_before")
