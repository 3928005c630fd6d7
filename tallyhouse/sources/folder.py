"""Read a folder of input files as a DataFrame with one row per file.

Each DataFrame has `file_path`, `modified_at`, `size` and the declared `charset`, which is
nullable. The content is either inline in a `file_bytes` column, or fetched later by the executors
from `folder`/`stored_as`.
"""

from __future__ import annotations

from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.runtime import ensure_min_parallelism
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.paths import HadoopPath
from tallyhouse.storage.scratch import new_temporary_folder

CSV, XLSX, XLS = "csv", "xlsx", "xls"
FORMATS = (CSV, XLSX, XLS)
FILES_PER_PAGE = 100_000

_LISTING_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "size": pa.int64(),
    }
)


def file_extension(path: Column | str = "file_path") -> Column:
    return F.regexp_extract(path, r"\.([^./]*)\z", 1)


def stem(path: Column | str = "file_path") -> Column:
    """Return the path without its last extension."""
    return F.regexp_replace(path, r"\.[^./]*\z", "")


def files_from_archive(archive_df: DataFrame) -> DataFrame:
    """Build a files DataFrame from (file_path, modified_at, file_bytes) rows; `charset` is optional."""
    if "charset" not in archive_df.columns:
        archive_df = archive_df.withColumn("charset", F.lit(None).cast("string"))
    return ensure_min_parallelism(archive_df, "file_path").withColumn(
        "size", F.length("file_bytes").cast("long")
    )


def read_raw_files(spark: SparkSession, source: str) -> DataFrame:
    """Read the raw files archived in the source table `raw_files`."""
    return files_from_archive(read_table(spark, source, "raw_files"))


def list_folder(
    spark: SparkSession, folder: str, charset: str | None = None
) -> DataFrame:
    """List the files in a filesystem folder non-recursively, without reading their content.

    Spark's `binaryFile` source would skip empty files and names that start with `_` or `.`,
    which the cleaning report must include. Full pages of the listing are spilled to shared
    storage, so only one page is in memory at a time.
    """
    folder_path = HadoopPath(spark, folder)
    spill_path = None
    entries = folder_path.files()
    while True:
        page = [
            dict(zip(_LISTING_SCHEMA.names, entry))
            for entry in islice(entries, FILES_PER_PAGE)
        ]
        listing = spark.createDataFrame(pa.Table.from_pylist(page, _LISTING_SCHEMA))
        if len(page) < FILES_PER_PAGE:
            break
        spill_path = spill_path or str(new_temporary_folder(spark))
        listing.write.mode("append").parquet(spill_path)
    if spill_path:
        listing = listing.unionByName(spark.read.parquet(spill_path))
    location_columns = {
        "folder": F.lit(folder_path.uri),
        "stored_as": F.col("file_path"),
    }
    return listing.withColumns(
        {**location_columns, "charset": F.lit(charset).cast("string")}
    )


def select_files(files: DataFrame, *formats: str) -> DataFrame:
    """Filter to top-level files with one of the given extensions (case-sensitive)."""
    return files.filter(
        ~F.col("file_path").contains("/") & file_extension().isin(*formats or FORMATS)
    )
