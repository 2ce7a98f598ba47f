"""DataFrame helpers for applying text functions to a corpus in blocks of rows."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldlake.llm.arrays import run_offsets
from fieldlake.llm.texts import Texts
from fieldlake.session import set_defaults, temporary_defaults
from fieldlake.sources.folders import ScratchFolder

# Texts are processed in blocks of about this size to keep each task's arrays small.
BLOCK_BYTES = 1 << 19
_BYTES_PER_ROW = 512

# Keep Arrow batches small: each is copied several times on its way to Python, outside Spark-managed memory.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

# Ranges of word indices within a text; the end is exclusive.
WORD_SPANS_TYPE = "array<struct<first: int, end: int>>"

Columns = Mapping[str, object]


class Workspace(ScratchFolder):
    """Shared scratch storage for intermediate tables. Saving one frees its upstream shuffle files."""

    def save(self, df: DataFrame) -> DataFrame:
        cleanup_conf = {
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
        }
        with temporary_defaults(self.spark, cleanup_conf):
            return super().save(df)


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[f.name], f.type) for f in schema], schema=schema
    )


def iter_block_slices(column: pa.Array) -> Iterator[slice]:
    """Yield row slices that split a text column into blocks of about ``BLOCK_BYTES``."""
    row_bytes = (
        pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
        + _BYTES_PER_ROW
    )
    for start, end in pairwise(run_offsets(np.cumsum(row_bytes) // BLOCK_BYTES)):
        yield slice(start, end)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[Texts, pa.RecordBatch]]:
    """Split record batches into blocks, yielding each block's unpacked ``text`` column and its rows."""
    for batch in batches:
        for row_slice in iter_block_slices(batch["text"]):
            yield Texts(batch["text"][row_slice]), batch[row_slice]


def annotate(
    docs: DataFrame, block_fn: Callable[..., Columns], schema: str, *input_cols
) -> DataFrame:
    """Add the columns in ``schema`` by calling ``block_fn(texts, *input_cols)`` on each block of rows."""
    set_defaults(docs.sparkSession, _SMALL_BATCH_CONF)
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        text, *extra_cols = columns
        results = [
            to_record_batch(
                block_fn(
                    Texts(text[row_slice]), *(col[row_slice] for col in extra_cols)
                ),
                arrow_schema,
            )
            for row_slice in iter_block_slices(text)
        ]
        return pa.concat_batches(results).to_struct_array()

    results = F.arrow_udf(process_batch, schema)(F.make_valid_utf8("text"), *input_cols)
    # Wrap the UDF in a generator so that a filter on its results cannot make Spark evaluate it twice.
    return docs.select(
        *columns_except(docs, arrow_schema.names), F.inline(F.array(results))
    )


def flat_map_blocks(
    df: DataFrame, block_fn: Callable[[Texts, pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Map each block to zero or more rows of ``schema`` using ``block_fn(texts, block)``."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_partition(batches):
        for texts, block in iter_text_blocks(batches):
            yield to_record_batch(block_fn(texts, block), arrow_schema)

    return with_valid_utf8(df).mapInArrow(process_partition, schema)


def with_valid_utf8(df: DataFrame) -> DataFrame:
    """Prepare ``text`` for transfer to Python by replacing invalid UTF-8, which Arrow rejects."""
    set_defaults(df.sparkSession, _SMALL_BATCH_CONF)
    return df.withColumn("text", F.make_valid_utf8("text"))


def quoted_column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def columns_except(docs: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of ``docs`` that are not in ``names``, ignoring case."""
    excluded = {name.lower() for name in names}
    return [
        quoted_column(name) for name in docs.columns if name.lower() not in excluded
    ]


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"helper_{uuid.uuid4().hex}"


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one binary ``label`` per ``doc_id``, dropping nulls and resolving conflicts to 1."""
    non_null_labels = labels.select("doc_id", F.col("label").cast("int")).dropna()
    return non_null_labels.groupBy("doc_id").agg(
        (F.max("label") > 0).cast("int").alias("label")
    )
