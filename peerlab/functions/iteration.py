"""Support for iterative jobs (graph walks, label propagation).

Each round of an iterative job adds joins to the plan. Cutting the lineage, by
writing the round's result as a Parquet table and reading it back, keeps plans
small. A lost executor then recomputes from the last written round instead of
from the first. The tables go to the shared folder the session names in
``spark.checkpoint.dir``.

``DataFrame.checkpoint`` would also cut the lineage, but the checkpointed
relation keeps the constraints of the plan it replaced. In a loop that joins a
result with itself, those constraints double every round, and planning time
grows with them. A table read back starts from a clean plan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, registering it with the context.

    The folder must come from ``spark.checkpoint.dir`` (or an earlier
    ``setCheckpointDir``); on a cluster it has to be shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running iterative jobs")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut_lineage(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` as a new table under the checkpoint folder and return it read back.

    ``release`` removes the table once nothing reads it any more.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/peerlab-rounds/{uuid.uuid4().hex}"
    df.write.parquet(path, compression=compression)
    table = spark.read.schema(df.schema).parquet(path)
    table._round_path = path
    return table


def release(*tables: DataFrame) -> None:
    """Remove the files of tables made by ``cut_lineage``; other DataFrames are left alone.

    Call it only when no result still to be computed reads the table.
    """
    for table in tables:
        path = table.__dict__.pop("_round_path", None)
        if path:
            spark = table.sparkSession
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
