"""Cutting lineage through the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from larder.session import ensure_checkpoint_dir, run_token


def keep(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and store it in the shared checkpoint folder.

    Later stages read the stored rows, so a lost executor costs no recomputation of
    what came before.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def keep_table(df: DataFrame, name: str) -> DataFrame:
    """Like ``keep``, as a compressed table in a new folder: smaller, for results with many rows.

    The folder stays until the shared checkpoint folder is cleaned.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/{name}-{run_token()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
