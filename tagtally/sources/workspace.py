"""Where jobs keep checkpoints, snapshots and sink folders.

Everything goes under the shared folder that the cluster names in
``spark.checkpoint.dir``; the library never picks a machine-local folder.
Each run gets its own fresh sub-folder, so nothing is ever deleted.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


class MissingCheckpointDir(RuntimeError):
    pass


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    When a session on one machine names none, a folder inside its warehouse
    directory becomes the checkpoint folder.  On a cluster that folder could lie
    on each machine's own disk, so there the job stops with an error.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse or not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise MissingCheckpointDir(
                "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder")
        spark.sparkContext.setCheckpointDir(f"{warehouse.rstrip('/')}/_tagtally_checkpoints")
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/tagtally/{job}-{uuid.uuid4().hex[:12]}"


def written(table: DataFrame, job: str) -> DataFrame:
    """The table, written to a new folder of ``job`` and read back from there."""
    folder = run_folder(table.sparkSession, job)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)
