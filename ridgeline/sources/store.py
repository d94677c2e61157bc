"""Stored tables that change together, in one step.

Every write goes to new folders. A numbered state, a small JSON text, names the
folders that make up each table, and an empty marker file makes it the current
one. Readers therefore see all tables as one run left them: a run that stops
midway, or is repeated, never shows. Folders that no state in use names any more
can be deleted whenever no reader is left on them; nothing here deletes any.

One run at a time may change a store. Of two that start from the same state, the
one that ends later is refused.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from ridgeline.sources.tables import create_marker, file_names


def read_state(spark: SparkSession, store: str) -> dict:
    """The current state, with its ``number``; that of a store without any is empty and has number 0."""
    marked = file_names(spark, f"{store}/current")
    if not marked:
        return {"number": 0}
    text = spark.read.text(f"{store}/states/{marked[-1]}", wholetext=True).first()[0]
    return json.loads(text) | {"number": int(marked[-1])}


def publish_state(spark: SparkSession, store: str, state: dict) -> None:
    """Make ``state``, changed from what :func:`read_state` gave, the current one."""
    name = f"{int(max(file_names(spark, f'{store}/states'), default='0')) + 1:09d}"
    text = spark.createDataFrame([(json.dumps(state, sort_keys=True),)], "value string")
    text.coalesce(1).write.text(f"{store}/states/{name}")
    if int(max(file_names(spark, f"{store}/current"), default="0")) != state["number"]:
        raise RuntimeError(f"another run has changed {store} in the meantime")
    create_marker(spark, f"{store}/current/{name}")
