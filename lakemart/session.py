"""Where jobs keep intermediate and output tables.

Jobs cut lineage and stage tables under the shared folder the cluster names
in ``spark.checkpoint.dir``.  That setting is read from the session; only a
local session without it gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, making sure ``DataFrame.checkpoint`` can use it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running lakemart jobs")
        configured = tempfile.mkdtemp(prefix="lakemart-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/lakemart/{purpose}-{uuid.uuid4().hex[:12]}"


def table_path(sf_dir: str, name: str) -> str:
    """Path of a raw input table in a folder of Parquet tables."""
    return f"{sf_dir.rstrip('/')}/{name}.parquet"


def run_together(*steps: Callable[[], object]) -> list:
    """Run independent Spark actions at the same time and return their results in order.

    Each step submits its own jobs from a separate driver thread; the
    scheduler interleaves their tasks, so small jobs no longer wait for each
    other.  The first failure is raised after all steps have finished.
    """
    if len(steps) <= 1:
        return [step() for step in steps]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [future.result() for future in futures]
