"""Batch and streaming I/O for Parquet tables."""

import re
from collections.abc import Sequence
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cambista import schemas, settings
from cambista.sources.files import Location, UniqueFolder


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table under `data_dir`. It may be a file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def parquet_scan(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet table by path. For streaming sink output, only committed files are read."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND" and _promote_staged_table(
            Location(spark, path)
        ):
            return reader.parquet(path)
        raise


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Parquet file, or the files in a directory as they arrive, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Location(spark, path).is_file():
        # The file source requires a directory or a glob, so turn the file name into a glob.
        path = re.sub(r"([^/]+)$", r"{\1}", path)
    return reader.parquet(path)


def landed_rows(spark: SparkSession, source: str, schema: str) -> DataFrame:
    """Stream a landing directory, processing any backlog in batches of the configured size."""
    return read_parquet_stream(
        spark, source, schema, settings.get_files_per_batch(spark)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from `data_dir` using its declared schema."""
    return parquet_scan(spark, table_path(data_dir, name), schemas.TABLE_SCHEMAS[name])


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` as a Parquet table at `path`, replacing any existing table, and read it back.

    Nothing is deleted. The old table stays readable until the new one is complete, and is then
    moved to a sibling ``_replaced-...`` directory, which Spark's readers ignore. If a run is
    interrupted between the two renames, the next read or write completes the swap.
    """
    target = Location(df.sparkSession, path)
    _finish_swap(target)
    writer = df.write.partitionBy(*partition_by)
    if target.exists():
        _validate_table_folder(target)
        temp_dir = UniqueFolder(target.parent, "_draft")
        writer.parquet(temp_dir.path)
        temp_dir.move_to(_staging_location(target))
        _finish_swap(target)
    else:
        writer.parquet(path)
    return parquet_scan(df.sparkSession, path, df.schema)


def _staging_location(table: Location) -> Location:
    """Return the staging path for a fully written table version awaiting promotion."""
    return table.parent / f".next-{table.name}"


def _finish_swap(table: Location) -> None:
    """If a staged version exists, back up the current table and promote the staged one."""
    if _staging_location(table).exists():
        if table.exists():
            backup_dir = UniqueFolder(table.parent, "_replaced")
            backup_dir.make_folder()
            table.move_to(backup_dir / table.name)
        _promote_staged_table(table)


def _promote_staged_table(table: Location) -> bool:
    """Promote any staged version if the table is missing. Return whether the table now exists."""
    staging_dir = _staging_location(table)
    if staging_dir.exists():
        # A reader and the writer may race to promote the table; either can safely win.
        with suppress(FileExistsError):
            staging_dir.move_to(table)
    return table.exists()


def _validate_table_folder(table_dir: Location) -> None:
    """Raise unless the directory contains only batch-written data files and partitions."""
    is_table = all(
        name.startswith("part-") or "=" in name for name in table_dir.names()
    )
    if not is_table or (table_dir / "_spark_metadata").exists():
        raise FileExistsError(
            f"{table_dir.path} is not a table that a batch job has written"
        )
