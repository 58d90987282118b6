"""Spark session settings the library relies on, and shared storage locations."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job expects: UTC wall clock, adaptive execution (runtime
# broadcast decisions from measured sizes, skew splitting, partition coalescing)
# and Arrow for the pandas kernels.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app: str = "fxloom", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the library's settings applied."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    A cluster names a folder every executor can reach. Only when the setting
    is absent (a local session) is one chosen and set: a fresh folder under
    the session's warehouse directory, never a machine-local temp folder.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        import uuid

        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if warehouse.startswith("file:"):
            warehouse = warehouse[len("file:"):]
        current = os.path.join(warehouse, "fxloom-checkpoints", uuid.uuid4().hex)
        spark.conf.set("spark.checkpoint.dir", current)
    spark.sparkContext.setCheckpointDir(current)
    return current


def store_root(spark: SparkSession) -> str:
    """Root folder for tables the jobs write (raw series, versions, registry).

    ``spark.fxloom.store`` wins; otherwise a folder under the session's
    warehouse directory, which on a cluster is shared storage.
    """
    root = spark.conf.get("spark.fxloom.store", None)
    if root:
        return root
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse.startswith("file:"):
        warehouse = warehouse[len("file:"):]
    return os.path.join(warehouse, "fxloom")


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``fxloom`` importable in Python workers, as ``--py-files`` would.

    Pandas kernels are pickled by reference to this package; a session
    started without it on the executors' path gets a zip of it once.
    """
    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="fxloom-pkg-"), "fxloom.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    sc.addPyFile(target)
    _SHIPPED.add(id(sc))


def materialize(df):
    """Compute ``df`` once and keep it (memory, spilling to disk) for several consumers.

    Used where one intermediate feeds more than one branch of a plan. The
    single ``count`` fills the cache before the branches run, so concurrent
    stages never compute it twice; lost blocks are recomputed from lineage.
    """
    from pyspark import StorageLevel

    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def cut_lineage(df, name: str = "intermediate"):
    """Write ``df`` once as Parquet in the shared checkpoint folder and read it back.

    The returned DataFrame's plan is a plain file scan: later steps plan
    quickly and a lost executor re-reads files instead of recomputing the
    upstream. ``Dataset.checkpoint`` on an unpersisted plan would compute the
    upstream twice (once to count, once to write); a written table computes it
    once and stays columnar.
    """
    import uuid

    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), "fxloom-tables", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.parquet(path)


BROADCAST_ROWS = 100_000


def bounded_broadcast(df, max_rows: int = BROADCAST_ROWS):
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows, else unchanged.

    A broadcast copy goes to every executor, so it is only hinted for a side
    whose size is checked here (a ``limit`` count stops after ``max_rows``+1
    rows). A larger side keeps the ordinary shuffled join.
    """
    from pyspark.sql import functions as F

    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
