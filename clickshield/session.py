"""Where jobs keep their durable working files.

Lineage cuts, streaming checkpoints, saved models and output tables live under
the shared folder the cluster names in ``spark.checkpoint.dir``.  When the
setting is absent (a local session, as in tests) a fresh local folder is
created and recorded in the session; on a cluster the setting is required.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, registered with the SparkContext."""
    root = spark.conf.get(_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {_CONF} to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="clickshield-")
    if not spark.sparkContext.getCheckpointDir():
        # Later calls find the folder through the SparkContext.
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of ``name``."""
    return os.path.join(checkpoint_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df, name: str = "stage", by: Sequence[str] = ()):
    """Write ``df`` as Parquet under the checkpoint folder and return a DataFrame reading it back.

    A written table survives the loss of executors (cached blocks do not) and
    is columnar, so later scans prune columns and push filters down.  Each
    value of the columns ``by`` gets a folder of its own, so filters on them
    read no other rows.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path, partitionBy=list(by) or None)
    return df.sparkSession.read.parquet(path)
