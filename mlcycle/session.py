"""Session helpers: a configured SparkSession and a shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job in the library relies on.  UTC makes calendar days and
# printed times independent of the host; adaptive execution re-plans joins and
# splits skewed shuffle partitions at run time.  Rows here are narrow and cost
# much to compute on, so small partitions are joined only below 128 KB.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "mlcycle",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with the library's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for tables, checkpoints and exports.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session that
    names none gets a fresh folder of its own, which is then recorded in the
    session so later calls agree.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; a cluster job needs a shared folder")
        path = tempfile.mkdtemp(prefix="mlcycle-")
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(path, "rdd-checkpoints"))
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the work folder for one run of a job."""
    return os.path.join(work_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a result that several steps read to a folder of its own and read it
    back, so that its input is scanned once and a lost executor costs little."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dataset_dir(spark: SparkSession, base_dir: str) -> str:
    """Folder for the tables a job derives from one source folder, so that
    derived tables of different sources never mix."""
    import hashlib
    place = base_dir if ":" in base_dir else os.path.abspath(base_dir)  # an address with a scheme is already whole
    tag = hashlib.sha1(place.encode("utf-8")).hexdigest()[:12]
    return os.path.join(work_dir(spark), "tables", tag)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application),
    as ``--py-files`` would: an archive of it is written to the work folder,
    in whatever store that is, and added to the context."""
    import io
    import zipfile
    context = spark.sparkContext
    if context.applicationId in _SHIPPED:
        return
    pkg_dir, archive = os.path.dirname(os.path.abspath(__file__)), io.BytesIO()
    with zipfile.ZipFile(archive, "w") as files:
        for folder, _, names in os.walk(pkg_dir):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    files.write(path, os.path.relpath(path, os.path.dirname(pkg_dir)))
    target = os.path.join(work_dir(spark), "py", f"mlcycle-{uuid.uuid4().hex[:8]}.zip")
    place = context._jvm.org.apache.hadoop.fs.Path(target)
    out = place.getFileSystem(context._jsc.hadoopConfiguration()).create(place)
    out.write(archive.getvalue())
    out.close()
    context.addPyFile(target)
    _SHIPPED.add(context.applicationId)
