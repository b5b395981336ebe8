"""Session helpers: a tuned local session for tests and the shared work folder.

Jobs that must materialise data (sinks, lineage cuts, stream checkpoints) write
below the folder the cluster names in ``spark.checkpoint.dir``. Only a local
session without that setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.driver.memory": "8g",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "jobsift") -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, no UI)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster it must be configured (``spark.checkpoint.dir``); a local
    session without one gets a fresh private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="jobsift-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a result feeds several branches (each would recompute it) or
    where recomputing would repeat costly work after an executor loss.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def work_path(spark: SparkSession, *parts: str, fresh: bool = True) -> str:
    """A folder below the checkpoint root; ``fresh`` adds a unique run folder."""
    segments = [checkpoint_root(spark), "jobsift", *parts]
    if fresh:
        segments.append(uuid.uuid4().hex)
    return "/".join(segments)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``jobsift`` importable by Python workers of a local session.

    Operators with Arrow UDFs call this. On a cluster the package is shipped
    with the job (``--py-files`` or ``spark.submit.pyFiles``), so nothing is
    done there.
    """
    import os
    import shutil

    sc = spark.sparkContext
    if not sc.master.startswith("local") or sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="jobsift-pkg-")
    archive = shutil.make_archive(
        os.path.join(staging, "jobsift"), "zip",
        root_dir=os.path.dirname(package_dir), base_dir=os.path.basename(package_dir),
    )
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
