"""Spark session helpers: a local session for tests and the shared work folder of a cluster."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def local_session(app: str = "folio", cores: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, AQE on, UI off, UTC clock."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder that the cluster names in ``spark.checkpoint.dir``.

    Jobs keep their state tables, stream checkpoints and lineage cuts here, so that a lost
    executor or a restarted application finds them again. The setting is read from the
    session and never invented: a cluster names a shared folder, a test names its own.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job state")
        # A local session (a test or a laptop) keeps its state in a folder of its own.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="folio-"))
        base = sc.getCheckpointDir()
    return base.rstrip("/")


def state_path(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder under the work folder for one job over the given inputs."""
    tag = hashlib.sha1("|".join(inputs).encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/folio/{job}/{tag}"
