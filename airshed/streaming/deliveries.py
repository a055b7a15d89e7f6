"""Streaming ingestion of delivered CSV files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from airshed.jobs.workspace import Workspace
from airshed.session import run_concurrently
from airshed.sources.deliveries import KINDS, Deliveries
from airshed.streaming.inbox import for_each_batch

LEDGER_TABLE = "delivery_ledger"


def stream_deliveries(files_df: DataFrame, workspace: Workspace) -> DataStreamWriter:
    """Append each file's records to the raw table for its kind, and its load status to a ledger.

    Each micro-batch writes one partition per table and a retry overwrites it, so every file is
    ingested exactly once. The ledger is written last, so any file it lists is fully loaded.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        records = Deliveries(batch_df).parse()
        tables = {
            **{f"raw_{kind}": records.accepted(kind) for kind in KINDS},
            "quarantine/refused_files": records.refused_files(),
            "quarantine/malformed_records": records.malformed(),
        }
        writes = (
            partial(workspace.table(name).append, df, batch_id)
            for name, df in tables.items()
        )
        run_concurrently(workspace.spark, *writes)
        workspace.table(LEDGER_TABLE).append(records.ledger(), batch_id)

    return for_each_batch(files_df, workspace, LEDGER_TABLE, process_batch)
