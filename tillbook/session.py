"""Shared folders for job output, checkpoints and stream progress."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, taken from ``spark.checkpoint.dir``.

    Checkpoints, stream progress and job scratch output must survive the loss
    of any executor, so they go to the folder the cluster names for that
    purpose and never to a machine-local temporary directory. When the
    session names none, a folder under the session's warehouse directory
    (where the cluster keeps its tables) is used instead.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_tillbook_work"
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared root for one job run."""
    return f"{shared_root(spark)}/tillbook/{purpose}-{uuid.uuid4().hex[:12]}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the same run has made and nothing reads any more, in whatever store it lies."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: the context must know the shared folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_root(spark)}/tillbook/checkpoints")


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's configured shuffle width, used to size explicit repartitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def cluster_settings(input_bytes: int | None = None) -> dict[str, str]:
    """Session settings these jobs are designed for, to pass when building the session.

    Adaptive execution coalesces small shuffle partitions, splits skewed
    ones (a hot product, customer or order id) and re-plans joins from
    measured sizes. The initial shuffle width is sized so that a partition of
    the largest input stays near the advisory size; AQE shrinks it when the
    data turns out smaller.
    """
    advisory = 256 * 1024 * 1024
    partitions = 2000 if input_bytes is None else max(200, input_bytes // advisory + 1)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(advisory),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(advisory),
        # Products, sellers and one-row bounds fit well under this; order-sized tables never do.
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.sources.bucketing.enabled": "true",
        # Ranking and exact percentiles checkpoint intermediate rows; let Spark
        # remove those files once nothing refers to them any more.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
