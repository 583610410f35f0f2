"""Money measures, names, labels and exact rounding as Spark column expressions.

All money arithmetic stays in exact decimals: a line's net revenue is ``decimal(27,4)`` and its sum
``decimal(38,4)``, so results do not depend on partitioning or summation order. Ratios are rounded
half away from zero in integer arithmetic, which avoids double rounding of decimal quotients.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokewise.schema import STATUS_LABELS

SUM_MONEY = "decimal(38,4)"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def gross(price: str | Column = "list_price", quantity: str | Column = "quantity") -> Column:
    """Price times quantity of one line; null when a term is null."""
    return _c(price) * _c(quantity)


def disc(
    price: str | Column = "list_price",
    quantity: str | Column = "quantity",
    discount: str | Column = "discount",
) -> Column:
    """Discount given on one line: price x quantity x discount."""
    return _c(price) * _c(quantity) * _c(discount)


def net(
    price: str | Column = "list_price",
    quantity: str | Column = "quantity",
    discount: str | Column = "discount",
) -> Column:
    """Net revenue of one line: price x quantity x (1 - discount), exact ``decimal(27,4)``."""
    return _c(price) * _c(quantity) * (F.lit(1) - _c(discount))


def money_sum(col: str | Column) -> Column:
    """Exact sum of a money column as ``decimal(38,4)``; null over no non-null value."""
    return F.sum(_c(col)).cast(SUM_MONEY)


def rounded_money(col: str | Column, places: int = 2) -> Column:
    """A decimal rounded half away from zero to ``places`` decimals, typed ``decimal(38,places)``."""
    return F.round(_c(col), places).cast(f"decimal(38,{places})")


def rounded_ratio(num: str | Column, den: str | Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, exactly.

    Both operands must be integral (longs, or decimals holding whole numbers). The quotient is
    ``(2|num| 10^places + |den|) div (2|den|)`` with the sign restored, so no intermediate value is
    rounded. Null when either operand is null or ``den`` is 0.
    """
    n = _c(num).cast("decimal(34,0)")
    d = _c(den).cast("decimal(34,0)")
    scale = 10**places
    numerator = F.abs(n) * F.lit(2 * scale) + F.abs(d)
    denominator = F.abs(d) * F.lit(2)
    quotient = F.when(d != 0, F.call_function("div", numerator, denominator))
    signed = quotient * F.signum(n).cast("long") * F.signum(d).cast("long")
    return (signed.cast("decimal(38,0)") / F.lit(scale)).cast(f"decimal(38,{places})")


def pct_of(part: str | Column, whole: str | Column, places: int) -> Column:
    """100 x part / whole for integral operands, rounded half away from zero."""
    return rounded_ratio(_c(part).cast("decimal(31,0)") * F.lit(100), whole, places)


def avg_discount_pct(places: int | None, discount: str = "discount") -> Column:
    """Aggregate: 100 x the unweighted mean of non-null line discounts.

    With ``places`` the mean is rounded half away from zero exactly and typed
    ``decimal(38,places)``; with ``None`` it is an unrounded double. Null when no discount is known.
    """
    return discount_pct_of(F.sum(F.col(discount) * F.lit(100)).cast("long"), F.count(discount), places)


def discount_pct_of(cents: str | Column, n: str | Column, places: int | None) -> Column:
    """100 x mean discount from a total of discount hundredths and a count of known discounts.

    The additive form of ``avg_discount_pct``, for means taken over rollups; same rounding.
    """
    cents, n = _c(cents), _c(n)
    if places is None:
        return (cents.cast("double") / F.when(n > 0, n)).alias("avg_discount_pct")
    return rounded_ratio(cents, n, places)


def full_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """First name, one space, last name, exactly as stored; null if either part is null."""
    return F.concat(_c(first), F.lit(" "), _c(last))


def status_label(code: str | Column = "order_status") -> Column:
    """Label of an order status code: Pending, Processing, Rejected, Completed; else null."""
    expr = None
    for value, label in STATUS_LABELS.items():
        expr = (F.when(_c(code) == value, label) if expr is None else expr.when(_c(code) == value, label))
    return expr


def shipment_status(
    shipped: str | Column = "shipped_date", required: str | Column = "required_date"
) -> Column:
    """'Not Shipped' with no ship date, 'Delayed' when shipped after the required date, else 'On Time'."""
    return (
        F.when(_c(shipped).isNull(), "Not Shipped")
        .when(_c(shipped) > _c(required), "Delayed")
        .otherwise("On Time")
    )


# Stock bands of the SQL inventory reports: (upper bound exclusive, label), after 0 is Out of Stock.
SQL_STOCK_BANDS = ((5, "Critical"), (10, "Low"))
SQL_STOCK_TOP = "Adequate"
# Stock bands of the notebook analysis.
NOTEBOOK_STOCK_BANDS = ((5, "Low Stock"), (20, "Moderate"))
NOTEBOOK_STOCK_TOP = "Well Stocked"


def stock_band(quantity: str | Column = "quantity", scale: str = "sql") -> Column:
    """Four-band stock status of a quantity.

    ``scale='sql'``: Out of Stock at 0, Critical below 5 (negatives included), Low 5 to 9,
    Adequate from 10 or when null. ``scale='notebook'``: Out of Stock at 0, Low Stock below 5
    (negatives included), Moderate 5 to 19, Well Stocked from 20 or when null.
    """
    bands, top = (SQL_STOCK_BANDS, SQL_STOCK_TOP) if scale == "sql" else (
        NOTEBOOK_STOCK_BANDS,
        NOTEBOOK_STOCK_TOP,
    )
    q = _c(quantity)
    expr = F.when(q == 0, "Out of Stock")
    for bound, label in bands:
        expr = expr.when(q < bound, label)
    return expr.otherwise(top)
