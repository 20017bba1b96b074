"""Fresh folders for the tables that a run writes."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession

from lexicor.session import output_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the session's shared output folder that no other run uses."""
    return output_dir(spark, f"{name}-{uuid4().hex}")
