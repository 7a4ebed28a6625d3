"""Computing a DataFrame once when several branches of a plan read it.

A reliable checkpoint writes the rows to the cluster's shared checkpoint
folder and cuts the lineage, so later branches (and retried tasks after an
executor loss) read the stored rows instead of recomputing expensive or
side-effecting work such as unzipping archives.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame


def ensure_checkpoint_dir(df: DataFrame) -> None:
    """Use the session's ``spark.checkpoint.dir``; only a local session without one gets a temporary folder."""
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="statefold-checkpoints-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once into the checkpoint folder, with its lineage cut."""
    ensure_checkpoint_dir(df)
    return df.checkpoint(eager=True)
