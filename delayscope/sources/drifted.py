"""Reading Parquet files whose column types drift from file to file.

Files written from data frames without a declared schema store a whole-number
column as 64-bit integers in one file, as doubles in the next, where a value was
missing, and with no type at all where every value was. Spark needs one type a
column, so each file is opened with its own schema and its columns are cast to
the declared ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Files handed to a Python task at once. Each is held as bytes and decoded in steps.
FILES_AT_ONCE = 4
ROWS_AT_ONCE = 50_000


def _cast(column: pa.Array, kind: pa.DataType) -> pa.Array:
    """The column with the declared type. A value that doesn't fit is an error, never changed."""
    if column.null_count == len(column):
        return pa.nulls(len(column), kind)
    if pa.types.is_floating(column.type) and pa.types.is_integer(kind):
        column = pc.if_else(pc.is_nan(column), pa.scalar(None, column.type), column)
    return column.cast(kind)


def read_drifted_files(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Rows of all Parquet files under ``folder`` with the declared schema.

    Columns are found by name, and one that a file lacks is NULL. A file is read
    whole by one task and may have up to 2 GB, the most Spark passes as one value.
    """
    wanted = to_arrow_schema(schema)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                file = pq.ParquetFile(pa.BufferReader(content.as_buffer()))
                for part in file.iter_batches(ROWS_AT_ONCE):
                    try:
                        columns = [
                            _cast(part.column(f.name), f.type) if f.name in part.schema.names else pa.nulls(part.num_rows, f.type)
                            for f in wanted
                        ]
                    except pa.ArrowInvalid as err:
                        raise ValueError(f"{path}: {err}") from err
                    yield pa.RecordBatch.from_arrays(columns, schema=wanted)

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(FILES_AT_ONCE))
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(folder)
    return files.select("path", "content").mapInArrow(rows, schema)
