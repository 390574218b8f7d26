"""Tables stored by month, so that a change to some months rewrites only those.

Orders lie in the month of their date and lines in that of their order, so a window of
orders and all of its lines are in the same few parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import utc_date, utc_datetime
from orderlake.sources.lake import Lake

# The part of rows without a date, and of lines whose order does not exist.
UNDATED = "undated"


def month_of(date: str | Column) -> Column:
    """The part of a row, such as '2025-06'."""
    return F.coalesce(F.date_format(utc_date(date), "yyyy-MM"), F.lit(UNDATED))


def months_between(start, end) -> list[str]:
    """The months that a closed window touches."""
    first, last = utc_datetime(start), utc_datetime(end)
    numbers = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    return [f"{n // 12:04d}-{n % 12 + 1:02d}" for n in numbers]


def parts_of_months(parts: dict[str, str], months: list[str]) -> tuple[list[str], dict[str, str]] | None:
    """Names of the parts that hold the months, and all other parts with their folders;
    None if some part holds rows of any month."""
    by_month = {name: name.partition("+")[0] for name in parts}
    if not parts or any(len(m) != 7 and m != UNDATED for m in by_month.values()):
        return None
    touched = [name for name, month in by_month.items() if month in months]
    return touched, {name: folder for name, folder in parts.items() if name not in touched}


class Months:
    """The part of a table that a change touches.

    ``rows`` are those of the months, or all rows (``whole``) where the table is not stored
    by month; ``replace`` writes their next state and leaves the other months' files as
    they are.
    """

    def __init__(self, lake: Lake, layer: str, name: str, months: list[str], whole: DataFrame, by_month: bool = True):
        self.lake, self.layer, self.name = lake, layer, name
        found = parts_of_months(lake.parts(layer, name), months) if by_month else None
        self.kept = found[1] if found else {}
        self.rows = lake.read_parts(layer, name, found[0]) if found else whole

    def replace(self, rows: DataFrame, month: Column, tag: str = "") -> DataFrame:
        """Write the rows' next state; returns the whole table."""
        return self.lake.replace_parts(self.layer, self.name, rows, month, self.kept, tag)

    def replace_lines(self, rows: DataFrame, orders: DataFrame) -> DataFrame:
        """Write the next state of order lines in the months of their ``orders``, which
        hold at least the orders of the months touched."""
        month = orders.select(F.col("id").alias("order_id"), month_of("order_date").alias("_part"))
        placed = rows.join(month, "order_id", "left").select(*rows.columns, F.coalesce("_part", F.lit(UNDATED)).alias("_part"))
        return self.replace(placed, F.col("_part"))
