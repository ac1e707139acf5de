"""Session-level helpers: where jobs may write scratch and output data.

Jobs that write tables, exports or streaming checkpoints put them under the
shared folder the cluster names in ``spark.checkpoint.dir``.  A job never
invents a machine-local folder on a cluster: if the setting is missing and the
session is not in local mode, it stops with an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir``.  Only a local-mode session without the
    setting gets a fresh folder under the system temp dir (that is the test
    set-up); anywhere else a missing setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, S3, ...) that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="cohortscope-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder under the checkpoint root for one run."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/cohortscope/{purpose}/{uuid.uuid4().hex}"


def fresh_name(prefix: str) -> str:
    """A catalog-safe unique table name."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def ensure_database(spark: SparkSession, name: str) -> str:
    """Create catalog database ``name`` if needed, with its folder under the checkpoint root."""
    location = f"{checkpoint_root(spark).rstrip('/')}/cohortscope/catalog/{name}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name
