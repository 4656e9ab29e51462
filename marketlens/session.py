"""Session helpers: where to keep lineage cuts and stream state."""

from __future__ import annotations

import os
import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession

#: Rows of the tables read that stand for one partition of :func:`deal_out`.
ROWS_A_PARTITION = 200_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep stream state write below it.  The setting
    must name storage every executor can reach; it is never invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        # A folder named on the context (SparkContext.setCheckpointDir) serves too.
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for lineage cuts")
    return root


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), job, uuid.uuid4().hex)


def ship_python_code() -> None:
    """Pickle this package's functions by value when they are sent to executors.

    Python functions run on executors (``mapInPandas`` and friends) then need
    no installed copy of the package on the workers.
    """
    import marketlens
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(marketlens)


def cut_lineage(df, name: str = "lineage"):
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Used where a plan would otherwise re-run its inputs many times.  The table
    is computed once (an RDD checkpoint would compute it twice), is columnar
    for the reads that follow, and survives the loss of the executors that
    computed it.
    """
    spark = df.sparkSession
    path = os.path.join(scratch_dir(spark, name), "data")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def rows_read(df) -> int:
    """Rows in the Parquet files below ``df``, taken from their footers."""
    files = [unquote(f) for f in df.inputFiles() if f.endswith(".parquet")]
    # Counting needs no column, so any schema will do for tables of several kinds.
    return df.sparkSession.read.schema("none int").parquet(*files).count() if files else 0


def deal_out(df, *keys):
    """Partition rows by ``keys`` into as many partitions as the session's shuffles have, and more for large tables.

    Adaptive execution merges the partitions of other shuffles up to a size, which it takes after compression.
    Rows of exports compress so well that aggregates in one task would then hold many times that size.
    A fixed number of partitions would let each task's memory grow with the tables.
    """
    fewest = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(fewest, rows_read(df) // ROWS_A_PARTITION), *keys)


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for ``job``'s state over one source folder, under the checkpoint root.

    Reruns over the same source find their earlier state there.
    """
    import hashlib

    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    return os.path.join(checkpoint_root(spark), job, digest)
