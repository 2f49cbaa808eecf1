"""Business metrics shared across reports, defined as SQL aggregate expressions."""

from __future__ import annotations

# Orders with a null id are excluded from the order count but still contribute to revenue.
ORDER_COUNT = "count(id)"
REVENUE = "sum(original_price)"

# Spark's avg() would round a mean of decimals to six places.
MEAN_PRICE = "CAST(sum(original_price) AS DOUBLE) / nullif(count(original_price), 0)"

# Threshold above which a merchant's daily revenue in a city is classified as high.
HIGH_REVENUE = 10_000


def sum_amounts_sql(amount_expr: str) -> str:
    """Return a SQL expression that sums pre-aggregated amounts without widening their decimal type."""
    return f"CAST(sum({amount_expr}) AS DECIMAL(28,2))"
