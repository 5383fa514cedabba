"""DataFrame helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from crowdtone.llm.batches import flatten, row_slices


def whole_text(column: str = "text") -> Column:
    """Return a column as valid UTF-8, replacing nulls with "" and malformed bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def text_udf(
    kernel: Callable[[pa.Array], pa.Array], return_type: str, slice_bytes: int = 2**20
) -> Callable[[Column], Column]:
    """Wrap a kernel over non-null strings as an Arrow UDF.

    To bound memory use, each kernel call receives about `slice_bytes` of text, or one longer text.
    """

    def apply_kernel(texts: pa.Array) -> pa.Array:
        slices = list(row_slices(flatten(texts)[1], slice_bytes)) or [slice(0)]
        return pa.concat_arrays([kernel(texts[row_slice]) for row_slice in slices])

    return arrow_udf(apply_kernel, return_type)


def temp_column_name() -> str:
    """Generate a unique temporary column name to avoid collisions with existing columns."""
    return f"_{uuid.uuid4().hex}"


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any of the same name."""
    temp_col = temp_column_name()
    staged_df = df.withColumn(temp_col, struct)
    fields = staged_df.schema[temp_col].dataType.names
    return staged_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)
