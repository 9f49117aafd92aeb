"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path that all executors can access."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="amberline-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/amberline-{sc.applicationId}/{purpose}-{uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage, survives executor loss and gives Spark accurate size statistics
    for deciding whether to broadcast.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_counting(
    rows: DataFrame, purpose: str, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize `rows` and, in the same job, count those matching `condition` (default: all)."""
    count_expr = count("*") if condition is None else count_if(condition)
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, count_expr.alias("rows")), purpose
    )
    return materialized_df, observation.get["rows"]
