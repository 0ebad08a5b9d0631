"""Session helpers: the shared work folder and scratch paths.

Jobs that materialise intermediate tables (staging for upserts, streaming
checkpoints, lineage cuts) write under the folder the cluster names in
``spark.checkpoint.dir``.  Only a local session, which has no other machine,
gets a temporary folder when it names none.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def workspace(spark: SparkSession) -> str:
    """Return the shared work folder named by ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and re.match(r"local(\[|$)", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach before running jobs that stage data")
    return path.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the work folder for one run of one job."""
    return f"{workspace(spark)}/chanscope/{label}-{uuid.uuid4().hex[:12]}"


def ship_by_value(module_name: str) -> None:
    """Send a module's functions to Python workers by value.

    Functions run inside ``mapInPandas``/``applyInPandasWithState`` are
    pickled on the driver; registering their module here means executors
    do not need this package installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
