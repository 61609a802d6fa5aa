"""Cut the lineage of intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from formcast.session import checkpoint_root


def checkpointed(table: DataFrame) -> DataFrame:
    """The table, written once to the shared checkpoint folder.

    Later reads, also after an executor is lost, take it from there. Start the
    session with ``spark.cleaner.referenceTracking.cleanCheckpoints=true`` to
    have the files removed once nothing refers to the table.
    """
    checkpoint_root(table.sparkSession)
    return table.checkpoint()
