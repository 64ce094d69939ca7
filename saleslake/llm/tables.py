"""Reading corpus tables and cutting long plans with shared intermediate tables."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from saleslake.session import new_run_dir
from saleslake.sources.tables import read_table


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The corpus: ``doc_id, text, lang, source, n_chars``."""
    return read_table(spark, root, "documents")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the cluster's shared folder and read it back.

    The returned table no longer depends on the executors that computed it, so
    later steps and iterations survive lost executors without starting over.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_shipped: set[str] = set()


def map_batches(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``df.mapInArrow`` with this package made available to the executors.

    The package is sent once per application, so that executors need no copy of
    their own.  Where it already came as an archive, as with ``--py-files``,
    Spark has sent it.
    """
    context = df.sparkSession.sparkContext
    package = Path(__file__).parents[1]
    if context.applicationId not in _shipped and package.is_dir():
        name = str(Path(tempfile.mkdtemp(prefix="saleslake-")) / "saleslake")
        context.addPyFile(shutil.make_archive(name, "zip", package.parent, package.name))
        _shipped.add(context.applicationId)
    return df.mapInArrow(function, schema)
