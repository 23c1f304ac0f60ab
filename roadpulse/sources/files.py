"""The landing-area listing and the load record: which files to load next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.calendar import parse_years
from roadpulse.sources.landed import file_kind, file_year

LOADED_STATUSES = ("LOADED", "PARTIALLY_LOADED")


def qualifying_files(listing: DataFrame) -> DataFrame:
    """Listing rows of hourly and metadata files with ``kind`` and ``year``."""
    return (listing.select("*", file_kind(F.col("path")).alias("kind"),
                           file_year(F.col("path")).alias("year"))
            .filter(F.col("kind").isNotNull()))


def file_inventory(listing: DataFrame) -> DataFrame:
    """Files and bytes per kind and year."""
    return (qualifying_files(listing).groupBy("kind", "year")
            .agg(F.countDistinct("path").alias("files"),
                 F.sum("size_bytes").cast("bigint").alias("total_bytes")))


def files_of_years(spark: SparkSession, listing: DataFrame, years="all") -> DataFrame:
    """Qualifying files of the requested years (a list of years and 'YYYY-YYYY' ranges, or 'all')."""
    wanted = parse_years(years)
    files = qualifying_files(listing)
    if wanted is not None:
        files = files.filter(F.col("year").isin(wanted))
    return files.select("path", "kind", "year", "size_bytes")


def new_files(listing: DataFrame, log: DataFrame) -> DataFrame:
    """Qualifying files not yet loaded under their current identity, with a reason.

    Identity is (path, size, modification time). A file whose identity was
    loaded (fully or partly) is skipped at any age; 'failed' marks an identity
    that only failed, 'changed' a path loaded under another identity.
    """
    ident = (log.groupBy("file_path", "size_bytes", "modified_at")
             .agg(F.max(F.col("status").isin(*LOADED_STATUSES)).alias("_loaded"),
                  F.max(F.col("status") == "LOAD_FAILED").alias("_failed")))
    paths = log.select(F.col("file_path").alias("path")).distinct().withColumn("_seen", F.lit(True))
    files = qualifying_files(listing)
    joined = (files.join(ident, (files.path == ident.file_path)
                         & (files.size_bytes == ident.size_bytes)
                         & (files.modified_at == ident.modified_at), "left")
              .select(files["*"], "_loaded", "_failed")
              .join(paths, "path", "left"))
    reason = (F.when(F.col("_failed"), "failed").when(F.col("_seen"), "changed").otherwise("new"))
    return (joined.filter(~F.coalesce(F.col("_loaded"), F.lit(False)))
            .select("path", "size_bytes", "modified_at", "kind", reason.alias("reason")))


def list_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """The landing-area listing of a folder (any depth): path, size, modification time.

    The binary-file source is asked for metadata columns only, so no file
    content is read.
    """
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
               .select(F.col("path"), F.col("length").alias("size_bytes"),
                       F.col("modificationTime").cast("timestamp_ntz").alias("modified_at")))
    return listing
