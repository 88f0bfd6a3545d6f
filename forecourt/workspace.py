"""Materialize intermediate results in shared storage so that they survive executor loss."""

import re
import tempfile
import uuid
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

_BYTE_UNITS = {
    "": 1,
    "k": 1 << 10,
    "m": 1 << 20,
    "g": 1 << 30,
    "t": 1 << 40,
    "p": 1 << 50,
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder below ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder that lasts as long as the
    program does.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or _get_temporary_folder().name)
    return sc.getCheckpointDir()


@cache
def _get_temporary_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="forecourt-", ignore_cleanup_errors=True)


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize ``df`` and compute numeric aggregates in the same pass. Each metric is 0 for empty input."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    )
    return materialized_df, {
        name: value or 0 for name, value in observation.get.items()
    }


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Materialize ``df`` and compute a single count or sum in the same pass."""
    materialized_df, metrics = materialize_with_metrics(df, measure=metric)
    return materialized_df, metrics["measure"]


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows in the same pass."""
    return materialize_with_metric(df, count("*"))


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a size config value such as ``128m`` in bytes."""
    number, unit = re.match(
        r"(-?\d+)([kmgtp]?)", spark.conf.get(key).strip().lower()
    ).groups()
    return int(number) * _BYTE_UNITS[unit]
