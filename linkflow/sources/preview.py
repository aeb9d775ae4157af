"""Console previews of running aggregates, written batches and answers."""

from __future__ import annotations

from pyspark.sql import DataFrame

PREVIEW_ROWS = 20


def preview(df: DataFrame, rows: int = PREVIEW_ROWS, title: str | None = None) -> None:
    """Print the first ``rows`` rows; only those rows reach the driver."""
    if title:
        print(title)
    df.show(rows, truncate=False)


def preview_batch(rows: int = PREVIEW_ROWS):
    """A ``foreachBatch`` callback that prints each micro-batch."""

    def show(batch: DataFrame, batch_id: int) -> None:
        preview(batch, rows, f"batch {batch_id}")

    return show
