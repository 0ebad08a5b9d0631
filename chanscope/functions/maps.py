"""String maps serialised to JSON with sorted keys, and parsed back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def entries_to_map(entries: Column) -> Column:
    """A list of (key, value) structs to a map: NULL keys dropped, last repeat wins.

    Entries are kept in ascending key order, so the map serialises sorted.
    """
    placed = F.array_sort(F.transform(entries, lambda e, i: F.struct(e["key"].alias("k"), i.alias("i"), e["value"].alias("v"))))
    # As the only element of a list, the sorted entries are computed once and not for each entry.
    last = F.transform(F.array(placed), lambda es: F.filter(es, lambda x, i: x["k"].isNotNull() & ~F.coalesce(
        F.get(es, i + 1)["k"] == x["k"], F.lit(False))))[0]
    pairs = F.transform(last, lambda x: F.struct(x["k"].alias("key"), x["v"].alias("value")))
    empty = F.array().cast("array<struct<key:string,value:string>>")
    return F.map_from_entries(F.coalesce(pairs, empty))


def same_map(a: Column, b: Column) -> Column:
    """Map equality, independent of entry order."""
    return F.coalesce(F.array_sort(F.map_entries(a)) == F.array_sort(F.map_entries(b)),
                      F.lit(False))


def json_map_roundtrip(df: DataFrame, col: str, out: str = "settings_json") -> DataFrame:
    """Serialise a list of (key, value) structs as a sorted-key JSON object and
    check that it parses back to the same map (``roundtrip_ok``)."""
    m = entries_to_map(F.col(col))
    back = F.from_json(F.to_json(m), "map<string,string>")
    return df.withColumn(out, F.to_json(m)).withColumn("roundtrip_ok", same_map(back, m))
