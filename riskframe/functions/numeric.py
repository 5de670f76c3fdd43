"""Missing-value and division rules, written once.

The source data treats a missing value as "absent": comparisons with it are
false, flags built from it are 0, and aggregates skip it.  Division follows
IEEE rules before aggregation (x/0 is an infinity, 0/0 is missing), and
infinities are cleared to missing only in final results.  Spark runs with ANSI
mode on, where a bare ``/`` by zero raises, so every division goes through the
helpers below.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def ieee_divide(a, b) -> Column:
    """``a / b`` as IEEE doubles: non-zero over zero is +inf or -inf by the sign
    of ``a``; 0/0 and a missing operand give null."""
    a, b = _c(a).cast("double"), _c(b).cast("double")
    return (F.when(a.isNull() | b.isNull(), F.lit(None).cast("double"))
            .when(b == 0, F.when(a == 0, F.lit(None).cast("double"))
                  .otherwise(F.signum(a) * F.lit(INF)))
            .otherwise(F.try_divide(a, b)))


def safe_divide(a, b) -> Column:
    """``a / b`` for final ratios: null when an operand is missing, the
    denominator is zero, or the result is not finite."""
    return finite_or_null(F.try_divide(_c(a).cast("double"), _c(b).cast("double")))


def finite_or_null(x) -> Column:
    """Clear NaN and infinities to null (other values unchanged)."""
    x = _c(x)
    return F.when(F.abs(x) < F.lit(INF), x)  # NaN counts as larger than any number


def finite_sql(x: str) -> str:
    """``finite_or_null`` as SQL text, for tables with hundreds of columns."""
    return f"case when abs({x}) < double('infinity') then {x} end"


def quoted(name: str) -> str:
    """A column name in SQL text."""
    return "`" + name.replace("`", "``") + "`"


def flag(cond: Column) -> Column:
    """1 where ``cond`` holds, else 0; a missing operand gives 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def clip_at_zero(x) -> Column:
    """Raise values at or below 0 to 0, keeping missing values missing."""
    x = _c(x)
    return F.when(x <= 0, F.lit(0.0)).otherwise(x.cast("double"))


def null_if(x, sentinel) -> Column:
    """Turn a placeholder value into null."""
    x = _c(x)
    return F.when(x == F.lit(sentinel), F.lit(None)).otherwise(x)
