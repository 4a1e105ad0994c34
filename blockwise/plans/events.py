"""Queries over ``events`` (event_id, ts, user_id, event_type, value, props)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blockwise.operators.fields import json_fields
from blockwise.session import table


def event_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Which fields the events' JSON holds, with their types and how often."""
    return json_fields(table(spark, folder, "events"), "props")
