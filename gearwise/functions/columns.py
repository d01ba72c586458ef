"""Column expressions shared by the staging, metric and report plans.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal(value) -> Column:
    """A literal; dates and times become a date or a timestamp without time zone.

    Timestamps are written out as text and cast, so neither the Python
    process's zone nor the session zone can shift them.
    """
    if isinstance(value, dt.datetime):
        return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
    if isinstance(value, dt.date):
        return F.lit(value.isoformat()).cast("date")
    return F.lit(value)


def parse_iso_date(c: str | Column) -> Column:
    """Text written exactly as ``YYYY-MM-DD`` and a real calendar day, else null."""
    text = col(c)
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def parse_integer_text(c: str | Column) -> Column:
    """The integer written in a text when the whole text is one, else null."""
    text = col(c)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def year_month(ts: str | Column) -> Column:
    """``YYYY-MM`` of a timestamp or date."""
    return F.date_format(col(ts), "yyyy-MM")


def month_index(ts: str | Column) -> Column:
    """Months since year 0: the difference of two counts month boundaries."""
    t = col(ts)
    return F.year(t) * 12 + F.month(t)


def days_between(start: str | Column, end: str | Column) -> Column:
    """Whole days from the calendar date of ``start`` to that of ``end``."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start)))


def ratio(num: str | Column, den: str | Column) -> Column:
    """Floating division that gives null for a zero or null divisor."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def round2(x: str | Column) -> Column:
    """Round to 2 decimals, half to even, on the double value (1.015 -> 1.01)."""
    return F.rint(col(x) * 100) / 100


# Money is carried as exact decimals from the order line to the final sum and
# only turned into double on output, so totals, ties in rankings and
# half-to-even rounding do not depend on how Spark partitions the rows.
QUANTITY_TYPE = "decimal(10,0)"
PRICE_TYPE = "decimal(12,4)"
RATE_TYPE = "decimal(13,8)"
AMOUNT_TYPE = "decimal(27,8)"


def gross_amount(q: str | Column = "quantity", p: str | Column = "list_price") -> Column:
    """Exact quantity * unit price."""
    return (col(q).cast(QUANTITY_TYPE) * col(p).cast(PRICE_TYPE)).cast(AMOUNT_TYPE)


def discount_amount(q: str | Column = "quantity", p: str | Column = "list_price",
                    d: str | Column = "discount") -> Column:
    """Exact quantity * unit price * discount."""
    return (col(q).cast(QUANTITY_TYPE) * col(p).cast(PRICE_TYPE)
            * col(d).cast(RATE_TYPE)).cast(AMOUNT_TYPE)


def net_amount(q: str | Column = "quantity", p: str | Column = "list_price",
               d: str | Column = "discount") -> Column:
    """Exact quantity * unit price * (1 - discount)."""
    gross = col(q).cast(QUANTITY_TYPE) * col(p).cast(PRICE_TYPE)
    return (gross - gross * col(d).cast(RATE_TYPE)).cast(AMOUNT_TYPE)


def money(x: str | Column) -> Column:
    """A decimal money amount as double, for output."""
    return col(x).cast("double")


def full_name(first: str | Column, last: str | Column) -> Column:
    """First and last name joined by a space; null when either is null."""
    return F.concat(col(first), F.lit(" "), col(last))


def with_audit(df, run_ts, producer: str = "gearwise"):
    """Add the audit columns of a stored mart: when and by what it was produced."""
    return df.withColumn("created_at", F.lit(run_ts).cast("timestamp_ntz")) \
        .withColumn("created_by", F.lit(producer))
