"""Session-level helpers: the Avro file format name and shared work folders."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Spark's built-in Avro container-file format.  The short name "avro" only
# resolves when the spark-avro module is deployed; the class name works
# wherever the format class is on the classpath, so it is kept in this one place.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

_CHECKPOINT_KEY = "spark.checkpoint.dir"
# The shared folder chosen for each Spark context.
_checkpoint_set: dict[int, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for job state: ``spark.checkpoint.dir``.

    Jobs write intermediate tables and streaming checkpoints below it, so a
    lost executor never takes job state with it.  Without the setting, the
    Spark context's checkpoint folder is used if the application set one.
    One of the two is required.
    """
    sc = spark.sparkContext
    known = _checkpoint_set.get(id(sc))
    if known:
        return known
    value = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    current = sc.getCheckpointDir()
    if value:
        value = value.rstrip("/")
        if current is None:
            sc.setCheckpointDir(f"{value}/rdd")
    elif current:
        value = current.rstrip("/")
    else:
        raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder shared by all executors")
    _checkpoint_set[id(sc)] = value
    return value


def run_dir(spark: SparkSession, name: str) -> str:
    """A new path below the shared folder for one run of one job; Spark creates it."""
    return f"{shared_dir(spark)}/marketlane/{name}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of a Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read one Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def checkpoint(df):
    """Materialise a DataFrame in the shared checkpoint folder and cut its lineage.

    Later stages read the saved partitions instead of recomputing them, so a
    lost executor costs at most a re-read, and the rows stay fixed between
    the actions that use them.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_shipped: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers.

    Operators that run Python on executors (``mapInArrow``) call this once
    per Spark context.  In local mode the package is zipped into the shared
    folder and handed to ``SparkContext.addPyFile``, so worker processes
    started from any folder can import it.  On a cluster the package is
    deployed with the application (``spark-submit --py-files`` or an
    installed copy) and nothing is done here.
    """
    sc = spark.sparkContext
    if id(sc) in _shipped or not (sc.master or "").startswith("local"):
        return
    import zipfile

    root = os.path.dirname(os.path.abspath(__file__))
    base = shared_dir(spark)
    folder = base[len("file:"):] if base.startswith("file:") else base
    target = os.path.join(folder, "marketlane", f"package-{uuid.uuid4().hex[:12]}.zip")
    os.makedirs(os.path.dirname(target), exist_ok=True)
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, dirnames, filenames in os.walk(root):
            dirnames[:] = [d for d in dirnames if d != "__pycache__"]
            for name in filenames:
                if name.endswith(".py"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.join("marketlane", os.path.relpath(full, root)))
    sc.addPyFile(target)
    _shipped.add(id(sc))
