"""Session settings and shared output locations.

Jobs read the shared folder from ``spark.checkpoint.dir`` (a cluster-wide
location such as HDFS or object storage).  Written tables and checkpoints go
below it; nothing is written to a machine-local temporary folder.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """All time columns are UTC instants; calendar parts convert explicitly."""
    spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and checkpoints."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder the executors can reach"
        )
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``: ``<shared>/gridcast/<job>/<stamp>-<id>``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")
    return f"{shared_dir(spark)}/gridcast/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def write_and_reload(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame reading it back (cuts lineage)."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Functions that run in workers are pickled by reference to their module, so
    executors need the package.  It is zipped on the driver, and ``addPyFile``
    sends the zip to every executor.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import gridcast

    package = Path(gridcast.__file__).resolve().parent
    path = Path(tempfile.mkdtemp(prefix="gridcast-pyfiles-")) / "gridcast.zip"
    with zipfile.ZipFile(path, "w") as z:
        for file in package.rglob("*.py"):
            z.write(file, file.relative_to(package.parent))
    sc.addPyFile(str(path))
    _SHIPPED.add(sc.applicationId)


def maybe_read_parquet(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a Parquet folder that may not exist yet; None if it does not, and an error if it can't be read."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
