"""Stock status classification."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from tallyhouse.functions import ColumnOrName, as_column
from tallyhouse.functions.money import safe_divide

# Status labels, most severe first. Thresholds are exclusive upper bounds on remaining / opening.
OUT_OF_STOCK = "Out of Stock"
LOW_STOCK = "Low Stock"
WATCH_OUT = "Watch out"
HEALTHY = "Healthy"
LOW_STOCK_THRESHOLD = 0.20
WATCH_OUT_THRESHOLD = 0.50


def stock_status(remaining_stock: ColumnOrName, opening_stock: ColumnOrName) -> Column:
    """Classify a product by the fraction of its opening stock that remains.

    Thresholds are exclusive: exactly 20% remaining is "Watch out" and exactly 50% is "Healthy".
    """
    remaining_ratio = safe_divide(remaining_stock, opening_stock)
    return (
        when(as_column(remaining_stock) <= 0, OUT_OF_STOCK)
        .when(remaining_ratio < LOW_STOCK_THRESHOLD, LOW_STOCK)
        .when(remaining_ratio < WATCH_OUT_THRESHOLD, WATCH_OUT)
        .otherwise(HEALTHY)
    )
