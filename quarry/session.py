"""Session helpers: building a session and finding the shared folder for job output."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app: str = "quarry", shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution on and UTC session time."""
    builder = (
        SparkSession.builder.appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must write (checkpoints, landed files, external tables) put their
    output below it, so every executor can reach it and it survives executor loss.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: give the session a folder that every executor can reach"
        )
    return root.rstrip("/")


def shared_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder path below the shared root for one run of one job."""
    return f"{shared_root(spark)}/quarry/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at the shared root when it is not set yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers that run pandas functions.

    Where the package is installed on every executor this is a no-op in effect; otherwise a
    zip of the package is written once per session to the shared folder and added with
    ``addPyFile``, so workers on any machine can import it.
    """
    import os
    import zipfile

    if spark.conf.get("spark.quarry.shippedPackage", "false") == "true":
        return
    root = os.path.dirname(os.path.abspath(__file__))
    target = shared_folder(spark, "pyfiles")
    local = target[len("file:"):] if target.startswith("file:") else target
    remote = "://" in local
    if remote:
        import tempfile

        # Built beside the driver, then copied to the shared folder with Hadoop's file system.
        local = tempfile.mkdtemp(prefix="quarry-pyfiles-")
    os.makedirs(local, exist_ok=True)
    archive = os.path.join(local, "quarry.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.join("quarry", os.path.relpath(full, root)))
    if remote:
        jvm = spark.sparkContext._jvm
        dest = jvm.org.apache.hadoop.fs.Path(f"{target}/quarry.zip")
        fs = dest.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        fs.copyFromLocalFile(jvm.org.apache.hadoop.fs.Path(archive), dest)
        archive = f"{target}/quarry.zip"
    spark.sparkContext.addPyFile(archive)
    spark.conf.set("spark.quarry.shippedPackage", "true")
