"""Return and risk metrics from daily share price files, with one stock per file."""

from pyspark.sql import DataFrame

from firstlook.functions.sql import CUMULATIVE_FRAME, over
from firstlook.operators.reshape import aggregate


def summarize_share_prices(daily_prices: DataFrame) -> DataFrame:
    """Compute coverage, total return, volatility, worst daily return and max drawdown per file.

    ``daily_prices`` has one row per ``file_name`` and ``Date``. A price is valid if ``Adj Close``
    is positive, and daily returns are computed against the previous valid price.
    """
    prices = daily_prices.selectExpr(
        "file_name", "Date AS date", "if(`Adj Close` > 0, `Adj Close`, NULL) AS price"
    )
    daily_returns = prices.selectExpr(
        "*",
        "if(price IS NULL, NULL, date) AS priced_date",
        f"price / lag(price) IGNORE NULLS {over(['file_name'], ['date'])} - 1 AS change",
        f"1 - price / max(price) {over(['file_name'], ['date'], CUMULATIVE_FRAME)} AS drawdown",
    )
    return aggregate(
        daily_returns,
        ["file_name"],
        "count(*) AS n_days",
        "count(price) AS n_priced",
        "min(priced_date) AS first_date",
        "max(priced_date) AS last_date",
        "max_by(price, priced_date) / min_by(price, priced_date) - 1 AS total_return",
        "stddev_samp(change) AS volatility",
        "min(change) AS worst_return",
        "min(if(change IS NULL, NULL, struct(change, date))).date AS worst_date",
        "max(drawdown) AS max_drawdown",
    )
