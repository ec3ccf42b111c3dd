"""Money and probability columns in the stored decimal layouts.

Amounts round half up from the double (Spark's ``round``) and are cast with
``try_cast``, so a value beyond the decimal's range becomes NULL instead of
failing the job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_decimal(col: Column, precision: int, scale: int) -> Column:
    return F.round(col, scale).try_cast(f"decimal({precision},{scale})")


def money(col: Column) -> Column:
    """DECIMAL(10,2), rounded half up."""
    return to_decimal(col, 10, 2)
