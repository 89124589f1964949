"""Session settings and the shared work folder.

Jobs that persist state (merged exports, stream checkpoints, report tables)
write below the folder the cluster names in ``spark.checkpoint.dir``. A local
session without that setting gets a fresh temporary folder, so tests and
laptop runs work unchanged while clusters keep everything on shared storage.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # CP932 uploads are decoded with the JVM's windows-31j charset.
    "spark.sql.legacy.javaCharsets": "true",
    # A line cut inside a character keeps its other text.
    "spark.sql.legacy.codingErrorAction": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "demandlens",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    enable_job_settings(spark)
    return spark


def enable_job_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs need on an existing session."""
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    spark.conf.set("spark.sql.legacy.codingErrorAction", "true")
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Work folders live here, so a job restarted in a new application finds
    what an earlier run wrote. Without the setting, a checkpoint directory
    set on the context is used (its parent, since Spark adds a folder per
    application), and only a local-mode session without either gets a new
    temporary folder. The context's checkpoint directory is set to the root
    when it is unset.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        root = configured
    elif current:
        root = current.rstrip("/").rsplit("/", 1)[0]
    else:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="demandlens-")
    if not current:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The context's checkpoint directory (set from the shared root if unset)."""
    shared_root(spark)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over one set of inputs.

    The same job over the same input folders always gets the same place below
    the shared root, so a rerun, also in a new application, finds what an
    earlier run wrote and can resume or replace it. The package version is
    part of the path, so a release with changed logic starts fresh instead
    of resuming state written by another version.
    """
    from demandlens import __version__
    tag = hashlib.sha1("|".join(inputs).encode()).hexdigest()[:12] if inputs else "default"
    return f"{shared_root(spark)}/demandlens/v{__version__}/{job}/{tag}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the cluster file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def finished_parts(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path`` that Spark has written completely."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    parts = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    names = [part.getPath().getName() for part in parts if part.isDirectory()]
    return [name for name in names if path_exists(spark, f"{path}/{name}/_SUCCESS")]


def cut_lineage(df):
    """Materialise a DataFrame in the checkpoint folder and drop its plan."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per context).

    Grouped-map functions are pickled by reference, so executors must import
    ``demandlens`` themselves. The package is zipped into a new local folder on
    the driver and added with ``addPyFile``, which copies it to every executor
    and puts it on the workers' path.
    """
    sc = spark.sparkContext
    if getattr(sc, "_demandlens_shipped", False):
        return
    import os
    import zipfile
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="demandlens-py-"), "demandlens.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    sc._demandlens_shipped = True
