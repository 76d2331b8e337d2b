"""Helpers for applying batch functions to DataFrame text and building document join keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dealtally.llm.arrays import offsets, runs
from dealtally.runtime import estimated_bytes, session_settings, snapshot

# Takes a list of texts plus one Arrow array per additional input, and returns the output columns.
BatchFunction = Callable[..., Sequence]

# Join and sort key of a document: its id and a 64-bit hash of id and text. The hash distinguishes
# texts that share an id, and as a salt it spreads both duplicate ids and duplicate texts.
KEY_COLUMNS = ["doc", "version"]
KEY_SCHEMA = "doc long, version long"
_MAX_DOC_ID = 2**63 - 1

# Texts are processed in slices of about this size so that working arrays fit in the CPU cache.
_SLICE_BYTES = 1 << 18
_SMALL_TABLE_BYTES = 1 << 27


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_bytes(text: str = "text") -> Column:
    """Cast a column to UTF-8 bytes aliased as ``text``, replacing nulls with empty bytes."""
    return coalesce(col(text).cast("string").cast("binary"), lit(b"")).alias("text")


def add_document_key(documents: DataFrame) -> DataFrame:
    """Return the non-null :data:`KEY_COLUMNS`, plus the original columns in the struct ``row``."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID))
    return documents.select(
        doc_id.alias("doc"),
        xxhash64(doc_id, text_bytes()).alias("version"),
        struct("*").alias("row"),
    )


def add_batch_columns(
    df: DataFrame,
    batch_fn: BatchFunction,
    schema: str,
    *inputs: Column | str,
    within: str | None = None,
    slice_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, for each of which ``batch_fn`` returns one value per row.

    The first input must be binary and non-null. Only ``inputs`` are serialised to Python. If
    ``within`` is set, that struct's fields are passed through instead of the columns of ``df``.
    """
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in iter_text_slices(batch.flatten(), slice_bytes):
                yield to_record_batch(
                    batch_fn(*columns), arrow_schema
                ).to_struct_array()

    result = arrow_udf(process_batches, result_type)(struct(*inputs))
    prefix = f"{within}." if within else ""
    passthrough_columns = df.select(f"{prefix}*").drop(*result_type.names).columns
    quoted_columns = [
        prefix + "`{}`".format(name.replace("`", "``")) for name in passthrough_columns
    ]
    # Wrap the UDF in a generator expression so it runs only once, even if a filter uses its result.
    return repartition_if_small(df).select(*quoted_columns, inline(array(result)))


def flat_map_batches(
    df: DataFrame,
    batch_fn: BatchFunction,
    schema: str,
    *inputs: Column | str,
    slice_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Like :func:`add_batch_columns`, but return only ``batch_fn`` output, with any row count."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in iter_text_slices(batch.columns, slice_bytes):
                yield to_record_batch(batch_fn(*columns), arrow_schema)

    return repartition_if_small(df).select(*inputs).mapInArrow(process_batches, schema)


def iter_text_slices(
    columns: Sequence[pa.Array], slice_bytes: int = _SLICE_BYTES
) -> Iterator[list]:
    """Slice columns by the byte size of the first column, which is yielded as a list of bytes."""
    texts, *other_columns = columns
    byte_offsets = offsets(pc.binary_length(texts).to_numpy())[:-1]
    for start, count in zip(*runs(byte_offsets // slice_bytes)):
        yield [
            texts.slice(start, count).to_pylist(),
            *(c.slice(start, count) for c in other_columns),
        ]


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def unnest(lists: pa.ListArray) -> list[np.ndarray]:
    """Flatten lists of integer structs into parent row indices followed by one array per field."""
    fields = [field.to_numpy().astype(np.int64) for field in lists.flatten().flatten()]
    return [
        np.arange(len(lists)).repeat(lists.value_lengths().fill_null(0).to_numpy()),
        *fields,
    ]


def nest(row_count: int, row_indices: np.ndarray, **fields: np.ndarray) -> pa.ListArray:
    """Build lists of structs, inverting :func:`unnest`. ``row_indices`` must be sorted."""
    elements = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
    list_offsets = np.searchsorted(row_indices, np.arange(row_count + 1))
    return pa.ListArray.from_arrays(pa.array(list_offsets, pa.int32()), elements)


def stage(df: DataFrame, codec: str = "snappy") -> DataFrame:
    """Materialise a snapshot and remove its upstream shuffle files as soon as it is written."""
    compression_conf = {"spark.sql.parquet.compression.codec": codec}
    with shuffle_cleanup(df.sparkSession), session_settings(
        df.sparkSession, compression_conf
    ):
        return snapshot(df)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager in which actions remove their shuffle files on completion."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return session_settings(spark, {conf_key: True})


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table whose few row groups would otherwise leave most cores idle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        not df.isStreaming and _SLICE_BYTES < estimated_bytes(df) < _SMALL_TABLE_BYTES
    )
    return (
        df.repartition(parallelism)
        if is_small and len(df.inputFiles()) < parallelism
        else df
    )
