"""Landed text files into the stored warehouse: choose, copy, load, and record them last.

The load record of the warehouse holds each file's path, size and modification
time. A file is loaded once for each such version; one that was written anew
loads again with the next batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.plans import load
from roadpulse.plans.load import StoredWarehouse
from roadpulse.plans.model import materialise
from roadpulse.sources import landed
from roadpulse.sources.files import files_of_years, new_files, qualifying_files


def load_new_files(wh: StoredWarehouse, lines: DataFrame, listing: DataFrame, log: DataFrame | None,
                   batch_id: str, run_ts: dt.datetime) -> DataFrame:
    """Load as one batch every landed file that neither ``log`` nor the warehouse records.

    ``lines`` holds the text of landed files (see :func:`landed.read_text_lines`); a
    file without text there waits for a later run. Returns the files loaded.
    """
    recorded = wh.read("loaded_files").where("size_bytes is not null").select(
        F.col("file_name").alias("file_path"), "size_bytes", "modified_at", F.lit("LOADED").alias("status"))
    if log is not None:
        recorded = recorded.unionByName(log.select(*recorded.columns))
    return load_files(wh, lines, new_files(listing, recorded), batch_id, run_ts)


def load_years(wh: StoredWarehouse, lines: DataFrame, listing: DataFrame, years, batch_id: str,
               run_ts: dt.datetime) -> DataFrame:
    """Load as one batch every landed file of the requested years, recorded before or not."""
    wanted = files_of_years(wh.spark, listing, years).select("path")
    return load_files(wh, lines, qualifying_files(listing).join(wanted, "path", "left_semi"), batch_id, run_ts)


def load_files(wh: StoredWarehouse, lines: DataFrame, files: DataFrame, batch_id: str, run_ts: dt.datetime) -> DataFrame:
    """Copy the text of ``files`` to the raw tables and run the load for it; rejected lines are kept aside.

    The files are recorded after the rollup, so a run that died is started again
    with the same batch id and finds the same files.
    """
    files = materialise(files.select("path", "size_bytes", "modified_at").join(
        lines.select(F.col("file_name").alias("path")).distinct(), "path", "left_semi"))
    if files.isEmpty():
        return files
    text = lines.join(files.select(F.col("path").alias("file_name")), "file_name", "left_semi")
    readings, bad_readings = landed.parse_hourly_lines(text, batch_id, run_ts)
    metadata, bad_metadata = landed.parse_meta_lines(text, batch_id, run_ts)
    wh.replace("quarantine", bad_readings.unionByName(bad_metadata).withColumn("ingest_batch_id", F.lit(batch_id)))
    raw, meta = load.stage_raw(wh, readings, one_batch=True), load.stage_raw(wh, metadata, "raw_meta", one_batch=True)
    load.run_batch(wh, raw, batch_id, run_ts, meta, listing=files)
    return files
