"""Written intermediate tables: results that several later steps read.

A staged table lives in the shared work folder (``spark.checkpoint.dir``), so
it survives the loss of executors, and it is computed once however many steps
read it.  Work inside :func:`temporary_stages` leaves none behind.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from chanscope.session import scratch_path

_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def stage(df: DataFrame, label: str) -> tuple[DataFrame, str]:
    """Write ``df`` to a fresh folder and read it back; returns the folder too."""
    spark = df.sparkSession
    path = scratch_path(spark, label)
    made = _made.get()
    if made is not None:
        made.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def discard(spark: SparkSession, path: str) -> None:
    """Remove a folder that :func:`stage` made earlier in the same run."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).delete(hadoop, True)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Remove all tables staged inside when the block ends; results must be written or collected by then."""
    made: list[str] = []
    token = _made.set(made)
    try:
        yield
    finally:
        _made.reset(token)
        for path in made:
            discard(spark, path)
