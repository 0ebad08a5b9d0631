"""Declared schemas of the operator tables and a schema-checked reader.

Every job reads its inputs through :func:`read_table`, which compares the
file schema with the declared one before any row is read (only the Parquet
footers are touched), so a job fails before it writes anything when an input
is missing or has drifted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "channels": _struct(("channel_id", _L), ("status", _I), ("channel_is_delete", _I),
                        ("channel_name", _S), ("create_time", _L)),
    "game_users": _struct(("user_id", _L), ("username", _S), ("channel_id", _L),
                          ("reg_time", _L)),
    "play_logins": _struct(("login_id", _L), ("user_id", _L), ("username", _S),
                           ("unique_flag", _S), ("ip", _S), ("login_time", _L),
                           ("ingest_time", _TS)),
    "game_payments": _struct(("order_id", _L), ("user_id", _L), ("money", _L),
                             ("status", _I), ("channel", _I), ("create_time", _L)),
    "game_roles": _struct(("role_id", _L), ("username", _S), ("user_channel_id", _L),
                          ("server_id", _I), ("is_effective", _I), ("dabiao_time", _L),
                          ("level", _I)),
    "accounts": _struct(("id", _L), ("username", _S), ("password", _S), ("status", _I),
                        ("create_time", _L)),
    "addresses": _struct(("id", _L), ("user_id", _L), ("address", _S)),
    "api_payloads": _struct(("payload_id", _L), ("endpoint", _S), ("received_at", _TS),
                            ("body", _S)),
    "entrant_lists": _struct(("list_id", _L), ("submitted_at", _TS), ("names", _S)),
    "scraped_pages": _struct(("page_id", _L), ("url", _S), ("fetched_at", _TS), ("html", _S)),
    "config_docs": _struct(("doc_id", _L), ("path", _S), ("body", _S)),
    "player_profiles": _struct(
        ("profile_id", _L), ("user_id", _L), ("first_name", _S), ("last_name", _S),
        ("age", _I), ("email", _S), ("colour", _S), ("homepage", _S), ("avatar", _S),
        ("device_uuid", _S), ("device_mac", _S), ("last_ip", _S), ("subnet", _S),
        ("server_addr", _S), ("latitude", _S), ("longitude", _S), ("national_id", _S),
        ("guide_isbn", _S), ("nickname", _S), ("level", _I), ("max_level", _I),
        ("created_at", _TS), ("updated_at", _TS),
        ("contacts", T.ArrayType(_struct(("street", _S), ("city", _S), ("planet", _S),
                                         ("phone", _S)))),
        ("settings", T.ArrayType(_struct(("key", _S), ("value", _S)))),
        ("guild", _struct(("guild_id", _L), ("name", _S), ("tag", _S))),
    ),
}


class SchemaMismatch(ValueError):
    """An input table lacks a declared column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    """Location of a table's Parquet data under a root folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise when a declared column is missing or typed differently."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(f"{field.name} is {have[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def read_table(spark: SparkSession, root: str, name: str, *, check: bool = True) -> DataFrame:
    """Read one operator table with its declared schema.

    ``check`` compares the Parquet footer schema with the declaration first,
    which costs a footer read and no row scan.
    """
    declared = SCHEMAS[name]
    path = table_path(root, name)
    if check:
        check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None, max_batch: int = 64 << 30) -> DataFrame:
    """Read one operator table as a file stream with its declared schema.

    New Parquet files named like the table that land in ``root``, or in a
    folder of that name, become new micro-batches, oldest file first.  A
    micro-batch holds ``max_files_per_trigger`` files if given, and otherwise
    files of up to ``max_batch`` bytes.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(max_batch))
    return reader.parquet(f"{root.rstrip('/')}/{name}*.parquet")


def read_jdbc_table(spark: SparkSession, url: str, table: str, name: str,
                    partition_column: str, lower: int, upper: int, partitions: int,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read an operator table from a database in ``partitions`` parallel range scans.

    The result is projected onto the declared schema of ``name`` (and fails
    when a column is missing), so downstream jobs see the same types as
    from Parquet.
    """
    df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                         upperBound=upper, numPartitions=partitions,
                         properties=properties or {})
    declared = SCHEMAS[name]
    missing = [f.name for f in declared.fields if f.name not in df.columns]
    if missing:
        raise SchemaMismatch(f"table {name}: missing columns {missing}")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])
