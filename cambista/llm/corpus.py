"""Helpers for processing documents in bounded chunks and materializing intermediate results."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cambista import settings
from cambista.llm.arrays import lengths_to_offsets, run_offsets
from cambista.operators.lookup import fits_broadcast, null_safe_join
from cambista.sources.tables import write_table
from cambista.sources.workspace import new_work_folder

CHUNK_BYTES = 2 << 20
_TASKS_PER_FILE = 32

Columns = Sequence[np.ndarray | pa.Array | list]


def text_or_empty() -> Column:
    """Return the ``text`` column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid column name collisions."""
    return F.struct("*").alias("row")


def deduplicate_by_id(
    df: DataFrame, *columns: Column | str, id_column: str = "doc_id"
) -> DataFrame:
    """Select the ID as a long and `columns`, deduplicated for operators that need unique IDs.

    Rows with a null ID are dropped, and the maximum row is kept for each duplicate ID. The other
    columns are shuffled only if duplicates exist.
    """
    df = df.select(F.col(id_column).cast("long"), *columns).dropna(subset=id_column)
    if df.groupBy(id_column).count().where("count > 1").isEmpty():
        return df
    # Compare row structs as JSON, since they may contain non-orderable types.
    order_cols = (F.to_json(name) if name == "row" else name for name in df.columns)
    max_row = F.max_by(F.struct(df.columns[1:]), F.struct(*order_cols))
    deduplicated_df = df.groupBy(id_column).agg(max_row.alias("row"))
    return stored(
        deduplicated_df.select(id_column, "row.*"), "distinct-rows", is_bulky=True
    )


def stored(df: DataFrame, purpose: str, is_bulky: bool = False) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared folder so that it survives executor loss.

    Partitions are sized for text, so a narrow table of IDs and counts is repartitioned first to
    avoid writing many small files. Set `is_bulky` to write with the existing partitioning.
    """
    spark = df.sparkSession
    if not is_bulky:
        n_files = settings.get_shuffle_partitions(spark) // _TASKS_PER_FILE
        df = df.repartition(max(n_files, spark.sparkContext.defaultParallelism))
    return write_table(df, new_work_folder(spark, purpose))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the materialized table is small enough, else a sort-merge join."""
    return F.broadcast(df) if fits_broadcast(df) else df.hint("merge")


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Convert NumPy, Arrow or list columns to a record batch with the given schema."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to each partition's record batches. It must yield columns matching `schema`."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield to_record_batch(columns, arrow_schema)
        # Python workers are reused, and Arrow's pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def iter_chunks(
    batch: pa.RecordBatch, sizes: pa.Array, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices whose total size, excluding the last row, is under `limit`."""
    offsets = run_offsets(
        lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1] // limit
    )
    return (batch.slice(start, end - start) for start, end in zip(offsets, offsets[1:]))


def map_chunks(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: StructType | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to chunks of rows, each with at most `chunk_bytes` of text plus one document."""

    def process_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield from map(
                func, iter_chunks(batch, pc.binary_length(batch["text"]), chunk_bytes)
            )

    return map_batches(docs, process_chunks, schema)


def annotate_documents(
    docs: DataFrame,
    annotate: Callable[[pa.Array], Columns],
    schema: str,
    keep_cols: Sequence[str],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return `keep_cols` plus the columns that `annotate` computes from each chunk of texts.

    Produces one row per input row without a shuffle. New columns replace any of the same name.
    """
    annotation_schema = StructType.fromDDL(schema)
    passthrough_cols = [
        name for name in keep_cols if name.lower() not in annotation_schema.names
    ]
    input_df = docs.select(
        *(name for name in passthrough_cols if name != "text"), text_or_empty()
    )
    return map_chunks(
        input_df,
        lambda chunk: [
            *(chunk[name] for name in passthrough_cols),
            *annotate(chunk["text"]),
        ],
        StructType([*input_df.select(*passthrough_cols).schema, *annotation_schema]),
        chunk_bytes,
    )


def collect_training_sample(
    docs: DataFrame, label_cols: Sequence[str], max_rows: int, max_bytes: int
) -> pa.Table:
    """Collect a deterministic sample of labels and full texts within `max_rows` and `max_bytes`.

    The sample is deduplicated and stratified: each label combination contributes about the same
    number of rows, or all its rows if it has fewer, so that rare classes are represented.
    """
    keyed_df = docs.select(*label_cols, text_or_empty()).withColumn(
        "key", F.xxhash64("text", *label_cols)
    )
    sizes_df = keyed_df.select(
        *label_cols, "key", F.octet_length("text").alias("n_bytes")
    ).distinct()
    sizes_df = stored(sizes_df, "sample-frame")
    class_counts_df = stored(sizes_df.groupBy(*label_cols).count(), "sample-classes")
    expected_rank = (F.col("key") / 2.0**64 + 0.5) * F.col("count")
    ranked_df = null_safe_join(
        sizes_df, broadcast_if_small(class_counts_df), label_cols
    ).orderBy(expected_rank, "key")
    keys, remaining_bytes = [], max_bytes
    for row in ranked_df.select("key", "n_bytes").take(max_rows):
        if row.n_bytes <= remaining_bytes:
            keys.append(row.key)
            remaining_bytes -= row.n_bytes
    sample_keys_df = docs.sparkSession.createDataFrame(
        pa.table({"key": pa.array(keys, pa.int64())})
    )
    sample = (
        keyed_df.join(F.broadcast(sample_keys_df), "key", "semi").distinct().toArrow()
    )
    return sample.sort_by("key").drop_columns("key")
