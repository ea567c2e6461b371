"""Where jobs keep intermediate tables and write their outputs.

Intermediate tables are cut from their lineage with ``DataFrame.checkpoint()``
in the folder named by ``spark.checkpoint.dir``, which on a cluster must be a
shared folder. Outputs go under ``nextbuy.output.dir`` when it is set, else
under ``<checkpoint dir>/nextbuy-output``. Every run writes into a new
``run=<id>`` folder, so nothing a previous run wrote is ever deleted; readers
take the latest run. An output with one public name is published when it is
complete (:func:`publish`).
"""

from __future__ import annotations

import contextlib
import datetime as _dt
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_CONF = "nextbuy.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    It is read from ``spark.checkpoint.dir``. Only a local-mode session without
    one gets a fresh temporary folder; a cluster session without one is an error,
    because a machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        d = tempfile.mkdtemp(prefix="nextbuy-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", d)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs (CSV folders, submissions, quarantine and model tables)."""
    d = spark.conf.get(OUTPUT_DIR_CONF, None)
    if d:
        return d.rstrip("/")
    base = checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return f"{base}/nextbuy-output"


def new_run_id(now: _dt.datetime | None = None) -> str:
    """A sortable, unique run id: ``yyyyMMddHHmmss-<8 hex>``."""
    now = now or _dt.datetime.now()
    return f"{now:%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}"


def run_path(root: str, table: str, run_id: str) -> str:
    return f"{root}/{table}/run={run_id}"


def latest_run(spark: SparkSession, root: str, table: str) -> str | None:
    """The newest run id of a table written with :func:`run_path`; None if it was never written."""
    try:
        return spark.read.parquet(f"{root}/{table}").agg(F.max("run")).first()[0]
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def publish(spark: SparkSession, written: str, published: str) -> None:
    """Give a finished folder its public name; the folder that had it so far is set aside, not deleted.

    Readers of ``published`` see one whole output, the old or the new one. Until
    this call a run leaves the published folder as it is, so a failed run changes
    nothing. Earlier outputs stay in ``_replaced`` beside it, which Spark's
    readers pass over.
    """
    paths = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    source, target = paths(written), paths(published)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(target):
        aside = paths(target.getParent(), f"_replaced/{new_run_id()}")
        files.mkdirs(aside.getParent())
        if not files.rename(target, aside):
            raise OSError(f"could not set {published} aside")
    if not files.rename(source, target):
        raise OSError(f"could not publish {written} as {published}")


def cut(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a parquet table in the checkpoint folder and read it back.

    The written table cuts the lineage and survives the loss of the executors
    that computed it. Unlike an eager ``checkpoint()``, which runs its input
    twice (once to count, once to write), the input is computed once, and later
    reads prune columns and push filters into the scan.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/nextbuy-tables/{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def sent_if_small(df: DataFrame, most_rows: int = 100_000) -> DataFrame:
    """Mark a table for a broadcast join if it has few rows; leave the join to Spark beyond that.

    For tables of targets or groups, which are small as a rule but not by nature.
    """
    return F.broadcast(df) if df.count() <= most_rows else df


@contextlib.contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]):
    """Set SQL settings while expressions are built, then restore the previous values.

    Expressions such as ``decode``/``encode`` capture their charset settings when
    they are created, so the change does not leak into the rest of the session.
    """
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


_SHIPPED: set[str] = set()


def ship_code(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the application.

    Python functions run in executors (the grouped forest fits and scorers)
    import it there. When the workers cannot already import it, a zip of the
    package is added once per application with ``addPyFile``; Spark then serves
    it from the driver to every executor.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    zdir = tempfile.mkdtemp(prefix="nextbuy-code-")
    zpath = os.path.join(zdir, "nextbuy.zip")
    with zipfile.ZipFile(zpath, "w") as z:
        for root, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(zpath)
    _SHIPPED.add(app)
