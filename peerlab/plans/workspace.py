"""Scratch locations for jobs that write: a fresh folder per run under the
session's shared checkpoint folder (``spark.checkpoint.dir``)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from peerlab.functions.iteration import ensure_checkpoint_dir


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job``; never an existing path."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/peerlab-runs/{job}/{uuid.uuid4().hex}"
