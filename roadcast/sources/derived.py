"""Derived tables written once per version of their inputs and read back by later jobs.

Validated readings and the combined minute series feed most jobs. Instead of
re-parsing every payload for each job, the first job writes them as Parquet
under the shared working folder, keyed by the paths, sizes and modification
times of the inputs; later jobs read the narrow columnar copy (with pushdown
and pruning). A changed input gets a new key, and so do changed rules, so a stale copy is never read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from roadcast.session import work_dir
from roadcast.sources.files import committed


#: Raise this with every change to what validated readings or series hold.
RULES = 2


def input_stamp(spark: SparkSession, paths: list[str]) -> str:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for p in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(p)
        fs = hpath.getFileSystem(conf)
        status = fs.getFileStatus(hpath)
        summary = fs.getContentSummary(hpath)
        parts.append(f"{fs.makeQualified(hpath).toString()}:{summary.getLength()}:{status.getModificationTime()}")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:20]


def derived_table(spark: SparkSession, name: str, inputs: list[str], build: Callable[[], DataFrame]) -> DataFrame:
    """``build()`` written once per input version, then read back; falls back to ``build()`` on a write race."""
    path = f"{work_dir(spark)}/roadcast/derived/{name}-{RULES}/{input_stamp(spark, inputs)}"
    if not committed(spark, path):
        try:
            build().write.mode("errorifexists").parquet(path)
        except AnalysisException:
            if not committed(spark, path):
                return build()
    return spark.read.parquet(path)
