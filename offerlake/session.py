"""Session helpers: a configured session, code shipping and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))
_shipped: set = set()


def build_session(master: str = "local[*]", app: str = "offerlake", shuffle_partitions: int = 8) -> SparkSession:
    """A session configured the way the jobs expect.

    Pages are large rows, so Arrow batches handed to Python are kept small.
    Adaptive execution coalesces small shuffles and splits skewed join keys.
    """
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "256")
        .getOrCreate()
    )
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of ``spark``.

    Jobs that run Python on executors (the HTML splitter) call this.  When
    the package is already installed on the cluster it costs one small zip
    per application; ``addPyFile`` distributes it like ``--py-files``.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _shipped:
        return
    folder = tempfile.mkdtemp(prefix="offerlake-code-")
    archive = os.path.join(folder, "offerlake.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(_PACKAGE_DIR):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    rel = os.path.relpath(full, os.path.dirname(_PACKAGE_DIR))
                    zf.write(full, rel)
    sc.addPyFile(archive)
    _shipped.add(key)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The cluster's setting is always used when present.  Only when it is
    absent and Spark runs in local mode (tests, a laptop) is a fresh folder
    made and registered; on a cluster the setting is required, because a
    machine-local folder is not visible to every executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="offerlake-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh path under the shared root for one run of ``job``.

    Nothing is created here: Spark's writers create the folders they write,
    on whatever file system the root names.
    """
    return f"{checkpoint_root(spark)}/offerlake/{job}/{uuid.uuid4().hex}"


def materialize(df, name: str = "stage", partition_by: tuple = ()):
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Used where one expensive pass (parsing pages) feeds several branches of
    a plan.  The written table cuts the lineage and survives the loss of
    executors (a machine-local checkpoint would not); being columnar and
    compressed, later readers that need a few columns (page metadata) skip
    the large ones (tile markup).  With ``partition_by``, readers that filter
    on those columns read only the matching folders.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    # Read with the written schema: partition values would otherwise get
    # inferred types (a run id of digits would come back as a number).
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
