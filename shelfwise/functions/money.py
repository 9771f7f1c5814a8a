"""Late-fee pricing."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

DAILY_RATE = Decimal("0.50")
DEFAULT_LOAN_DAYS = 14
QUOTA = 5


def days_late(due: Column, end: Column) -> Column:
    """Days from due date to end date, floored at zero; 0 when the due date is
    null (Spark's ``greatest`` would skip a null)."""
    return F.when(due.isNull(), F.lit(0)).otherwise(F.greatest(F.datediff(end, due), F.lit(0)))


def fee_for(days: Column, rate: Decimal | float | str = DAILY_RATE) -> Column:
    """Fee for a number of late days, as decimal(8,2)."""
    return (days.cast("decimal(10,0)") * F.lit(Decimal(str(rate)))).cast("decimal(8,2)")
