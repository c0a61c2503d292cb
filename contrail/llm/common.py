"""Word splitting and lineage cuts shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.session import checkpoint_root, work_path

#: Words are runs of characters other than space, tab, line feed, vertical tab,
#: form feed and carriage return.
BREAKS = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BREAKS), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Inside a higher-order function an expression is computed again for every
    element; a bound variable is not.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Later jobs read the files, so neither a lost executor nor a second use
    computes it again.  Meant for narrow tables.
    """
    spark: SparkSession = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Like :func:`settled` for larger tables: compressed, read column by column.

    The files stay in the shared checkpoint folder until that is cleaned.
    """
    return _written(df)[0]


def _written(df: DataFrame) -> tuple[DataFrame, str]:
    path = work_path(df.sparkSession, "llm", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path), path


@contextmanager
def stored_meanwhile(df: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`stored`, but the files go when the block ends.

    What the block makes of them must be stored or settled by then.
    """
    table, path = _written(df)
    yield table
    folder = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
