"""Persist intermediate results to shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every machine of the cluster can reach, named by ``spark.checkpoint.dir``.

    A single-machine session without that setting gets a temporary folder, which is removed when
    Python exits. On a cluster there is no safe guess, so the setting is required.
    """
    sc = spark.sparkContext
    with _setup_lock:
        configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _create_temporary_folder(sc.master))
        return configured_dir or sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_measure(
    df: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and compute aggregate metrics in the same pass."""
    observed_df, observation = measure(df, **metrics)
    return checkpoint(observed_df), observation.get


def measure(df: DataFrame, **metrics: str) -> tuple[DataFrame, Observation]:
    """Attach an observation to ``df`` that computes named aggregates during the next action."""
    observation = Observation()
    columns = [F.expr(f"{metric} AS {name}") for name, metric in metrics.items()]
    return df.observe(observation, *columns), observation


def _create_temporary_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    folder = tempfile.mkdtemp(prefix="firstlook-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
