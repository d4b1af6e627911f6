"""Apply vectorized kernels to a DataFrame in size-bounded blocks."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.llm.arrays import batch_ranges

# Vectorized kernels need a few dozen bytes of memory per byte of text.
BLOCK_SIZE = 4 * 2**20
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 8_000_000

Kernel = Callable[[pa.RecordBatch], Sequence]


def map_blocks(
    df: DataFrame,
    kernel: Kernel,
    schema: str | StructType,
    sized_by: str = "text",
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Apply ``kernel`` to consecutive blocks of rows. It must return the columns of ``schema``.

    Each block has at most ``block_size`` bytes or list elements in the ``sized_by`` column; an
    oversized row gets its own block. No shuffle is required.
    """
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch[sized_by]
            length_fn = (
                pc.list_value_length
                if pa.types.is_list(column.type)
                else pc.binary_length
            )
            for start, end in batch_ranges(
                length_fn(column).fill_null(0).to_numpy(), block_size
            ):
                columns = kernel(batch.slice(start, end - start))
                yield pa.record_batch(list(columns), names=arrow_schema.names).cast(
                    arrow_schema
                )
            # Python workers are reused and would otherwise hold this memory through later stages.
            for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
                pool.release_unused()

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_batches, spark_schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about two blocks, unless the session already sets a limit.

    Several copies of each batch are held off-heap, and the default limit is 64 MiB.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)
