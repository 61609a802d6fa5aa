"""Table folders that micro-batches own."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch to its own folder of the table at ``path``.

    A replayed batch rewrites its own folder only, so a write that stops
    halfway never touches what earlier batches stored.
    """
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
