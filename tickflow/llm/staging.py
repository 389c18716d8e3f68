"""Intermediate tables in the cluster's shared folder.

A staged table cuts the lineage with files that survive the loss of any
executor, and holds only the columns that later steps read.
"""

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tickflow.plans.runtime import new_run_dir

_MADE: list[str] = []
#: Tables staged for a result that isn't settled yet.
_PASSING: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def staged(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` written as Parquet under ``spark.checkpoint.dir`` and reread."""
    spark = rows.sparkSession
    path = new_run_dir(spark, label)
    rows.write.parquet(path)
    _MADE.append(path)
    passing = _PASSING.get()
    if passing is not None:
        passing.append(path)
    return spark.read.schema(rows.schema).parquet(path)


def settled(make: Callable[[], DataFrame], label: str) -> DataFrame:
    """The rows that ``make`` returns, staged; tables that it staged on the way
    are removed."""
    passing: list[str] = []
    token = _PASSING.set(passing)
    try:
        rows = make()
    finally:
        _PASSING.reset(token)
    result = staged(rows, label)
    for path in passing:
        _MADE.remove(path)
        _delete(rows.sparkSession, path)
    return result


def discard_staged(spark: SparkSession) -> None:
    """Remove the tables that this process staged.  Call it once no DataFrame
    that reads them is needed any more."""
    while _MADE:
        _delete(spark, _MADE.pop())


def _delete(spark: SparkSession, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
