"""Size thresholds for choosing between a broadcast and a shuffle, configurable per Spark session."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, BinaryType, StringType


@dataclass(frozen=True)
class Limit:
    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum broadcast size for one side of a join or one block of vectors.
BROADCAST_BYTES = Limit("spark.undertone.broadcastBytes", 64 << 20)

# Maximum number of rows per key, or entries per matrix block, assigned to a single task.
TASK_ROWS = Limit("spark.undertone.taskRows", 2_000_000)

# Estimated size of a row in a broadcast hash table, excluding its strings and arrays.
ROW_BYTES = 64


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row. Supports scalars, strings and numeric arrays."""
    size_exprs = [f"{ROW_BYTES}L"]
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif isinstance(field.dataType, ArrayType):
            size_exprs.append(f"8L * coalesce(array_size(`{field.name}`), 0)")
    return expr(" + ".join(size_exprs))
