"""Session settings and the shared work folder."""

from __future__ import annotations

import re
import tempfile
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC clocks, adaptive execution (runtime
# broadcast of small join sides, skew splitting, partition coalescing),
# last-wins duplicate JSON keys and map keys.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}

# Partitions are kept small, since rows that repeat names and keys grow many times over when they are unpacked.
MOST_PARTITION_BYTES = 32 << 20
PARTITION_SETTINGS = ["spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.files.maxPartitionBytes"]


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the operators depend on to a running session.

    Partition sizes are only ever lowered: a session with little memory may have chosen smaller ones.
    """
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    for key in PARTITION_SETTINGS:
        if _bytes(spark.conf.get(key)) > MOST_PARTITION_BYTES:
            spark.conf.set(key, f"{MOST_PARTITION_BYTES}b")
    return spark


def _bytes(size: str) -> int:
    """Bytes of a size as Spark's settings give it: a number and perhaps a unit, such as ``64m`` or ``1gb``."""
    number, unit = re.fullmatch(r"\s*(-?\d+)\s*([a-z]?)b?\s*", size.lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit or "b")


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "vigil", driver_memory: str = "8g"
) -> SparkSession:
    """Create (or reuse) a session with the settings above and the web UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", driver_memory)
    )
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("FATAL")
    return configure(spark)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written state.

    On a cluster this is the folder named by ``spark.checkpoint.dir``.  Only
    when the session has none and runs on this machine alone is a fresh local
    folder created and registered as the checkpoint folder.  Executors elsewhere could
    not read that, so a cluster without the setting is an error.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
    local = tempfile.mkdtemp(prefix="vigil-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def read_table(spark: SparkSession, folder: str, name: str):
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows that earlier runs wrote to ``path``; none if nothing was written yet.  Any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used where one intermediate result feeds several branches of a plan (the
    parsed cells of a batch feed every check and profile).  The data is written
    to the shared checkpoint folder, so a lost executor does not force the
    whole read to be recomputed.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Row groups of stored tables, small enough that one task never reads very many rows.
ROW_GROUP_BYTES = 16 << 20


def store(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and read it back from a new Parquet folder beside the checkpoints.

    For large tables that several steps read: each step reads only the columns that it uses, and texts that repeat from
    row to row, such as keys and column names, take hardly any space.
    """
    folder = f"{work_dir(df.sparkSession)}/stored-{uuid4().hex}"
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
