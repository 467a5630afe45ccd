"""Lists of vehicle ids in arrival order, such as ``[7-3-7]``.

Lists are built by two-stage aggregation. Buckets of consecutive arrivals are sorted and formatted
as text in parallel, then the partial strings are concatenated into one row. The result is a single
Spark string, which is limited to 2 GB.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# ``seq`` is unique, so a bucket of integer ``seq`` values holds at most 2**22 reports.
_SEQ_BUCKET_BITS = 22


def arrival_bucket(reports: DataFrame) -> Column:
    """Return a grouping key that splits arrivals into consecutive buckets of bounded size."""
    if isinstance(reports.schema["seq"].dataType, StructType):
        return F.col("seq").dropFields("row").alias("stretch")
    return F.shiftright("seq", _SEQ_BUCKET_BITS).alias("stretch")


def concat_in_arrival_order(col_name: str) -> Column:
    """Aggregate ids or partial lists into a hyphen-separated string ordered by ``seq``."""
    arrivals = F.sort_array(F.collect_list(F.struct("seq", col_name)))
    return F.array_join(arrivals[col_name], "-").alias(col_name)


def wrap_in_brackets(col_name: str) -> Column:
    """Wrap a concatenated list in square brackets."""
    return F.concat(F.lit("["), col_name, F.lit("]"))
