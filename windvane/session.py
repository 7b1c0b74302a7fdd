"""Session settings and the shared folder that jobs write into."""

from __future__ import annotations

import hashlib
import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app: str = "windvane", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC session time zone and AQE on."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their topic folders, checkpoints and tables below it, so that
    every executor and a restarted driver see them. It must be set on a
    cluster; a local-mode session without it gets a fresh local folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
        # A single-machine session may use a fresh local folder; a cluster must name a shared one.
        root = tempfile.mkdtemp(prefix="windvane-")
        sc.setCheckpointDir(root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A folder for one run of ``job`` below the checkpoint root; a fresh one unless ``run`` is given."""
    return posixpath.join(checkpoint_root(spark), "windvane", job, run or uuid.uuid4().hex)


def stable_folder(spark: SparkSession, job: str, source: str) -> str:
    """A folder for ``job`` that is the same on every run over the same input folder."""
    return job_folder(spark, job, hashlib.sha1(source.encode("utf-8")).hexdigest()[:16])


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and continue from the written copy.

    For frames a job reads more than once: the upstream scan and JSON parse
    then run once, the lineage is cut, and a lost executor costs a re-read of
    the written blocks rather than a recomputation.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


# Rows that one task easily reads where they hold ids only.
ROWS_IN_PART = 100_000


def in_few_parts(stored: DataFrame, rows: int | None = None) -> DataFrame:
    """A small frame that was written once, read in no more parts than its ``rows`` need (counted unless given).

    Every task before a shuffle leaves files of its own on disk. A frame of a
    few rows in hundreds of parts thus takes more disk by its parts than by
    its rows. There are still enough parts for all cores.
    """
    rows = stored.count() if rows is None else rows
    return stored.coalesce(max(stored.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_IN_PART)))


# Largest side, in rows, that a job broadcasts to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, stored: bool = False) -> DataFrame:
    """The side of a join, hinted for broadcast only after its row count is checked.

    The side is written once first (unless ``stored``: already read from
    files) so that counting it does not compute it twice. Over the limit it
    is returned without the hint, and the join is left to the optimizer:
    AQE then broadcasts it if it turns out small, or runs a sort-merge join
    with skewed partitions split.
    """
    from pyspark.sql import functions as F
    side = df if stored else materialize(df)
    return F.broadcast(side) if side.count() <= max_rows else side


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC: days, hours and minute stamps of the jobs are UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark
