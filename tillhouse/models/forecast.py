"""Daily revenue forecasts per category.

Categories are too noisy to model individually, so total revenue is forecast and allocated top-down:
forecast = total revenue trend x weekday seasonal factor x the category's recent share.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    datediff,
    expr,
    inline,
    lit,
    median,
    struct,
    try_divide,
    weekday,
    when,
)

from tillhouse.functions import money
from tillhouse.operators.frames import join_summary
from tillhouse.session import checkpoint

HORIZON = timedelta(days=14)

# Half-life of the exponential decay that down-weights older days in the fit.
HALF_LIFE_DAYS = 28

# Ridge penalty on the slope, in squared days. One week of data cannot separate trend from weekly
# seasonality, so its slope shrinks to an eighth; two weeks retain half, and two months nearly all.
SLOPE_PENALTY = 200.0


def backtest(daily_revenue: DataFrame, horizon: timedelta = HORIZON) -> DataFrame:
    """Forecast the final ``horizon`` from earlier data and return it alongside actual revenue.

    ``daily_revenue`` has each category's ``net_revenue`` per day. A day with no rows was not
    loaded: it is treated as missing rather than zero, and excluded from training and forecasting.
    """
    daily_revenue = checkpoint(daily_revenue)
    cutoff = (daily_revenue.agg(F.max("full_date")).first()[0] or date.max) - horizon
    holdout = daily_revenue.filter(col("full_date") > cutoff)
    predictions = forecast(
        daily_revenue, cutoff, holdout.select("full_date").distinct()
    )
    return join_summary(predictions, holdout, ["category", "full_date"], "left").select(
        "category",
        "full_date",
        money.amount_or_zero("net_revenue").alias("actual_revenue"),
        "forecast",
    )


def forecast(daily_revenue: DataFrame, cutoff: date, dates: DataFrame) -> DataFrame:
    """Return a ``forecast`` for each of ``dates`` and each category with sales up to ``cutoff``."""
    time_features = {
        "t": datediff("full_date", lit(cutoff)),
        "weekday": weekday("full_date"),
    }
    train = (
        daily_revenue.filter(col("full_date") <= cutoff)
        .withColumns(time_features | {"revenue": col("net_revenue").cast("double")})
        .withColumn("weight", F.pow(lit(2), col("t") / HALF_LIFE_DAYS))
    )
    daily_totals = train.groupBy("t", "weekday", "weight").agg(
        F.sum("revenue").alias("total")
    )

    intercept, slope = _fit_weighted_trend(daily_totals)
    trend = lit(intercept) + col("t") * slope
    # Use the median so that a single sales spike does not distort its weekday's factor.
    seasonality = daily_totals.groupBy("weekday").agg(
        median(when(trend > 0, col("total") / trend)).alias("factor")
    )
    daily_forecast = struct(
        "full_date", (trend * coalesce("factor", lit(1.0))).alias("total")
    )
    forecast_totals = (
        dates.withColumns(time_features)
        .join(seasonality, "weekday", "left")
        .agg(collect_list(daily_forecast))
    )

    weighted_revenue = expr("sum(revenue * weight)")
    share = coalesce(
        try_divide("earned", train.agg(weighted_revenue).scalar()), lit(0.0)
    )
    return (
        train.groupBy("category")
        .agg(weighted_revenue.alias("earned"))
        .withColumns({"share": share, "days": forecast_totals.scalar()})
        .select("category", "share", inline("days"))
        .selectExpr("category", "full_date", "total * share AS forecast")
    )


def _fit_weighted_trend(daily_totals: DataFrame) -> tuple[float, float]:
    """Fit a linear trend by weighted least squares; return (intercept at the cutoff, slope)."""
    mean_exprs = (
        f"coalesce(try_divide(sum(weight * {term}), sum(weight)), 0D)"
        for term in ("t", "total", "t * t", "t * total")
    )
    stats = daily_totals.selectExpr("coalesce(sum(weight), 0D)", *mean_exprs).first()
    total_weight, mean_t, mean_y, mean_tt, mean_ty = stats
    sum_squares_t = total_weight * (mean_tt - mean_t * mean_t)
    slope = total_weight * (mean_ty - mean_t * mean_y) / (sum_squares_t + SLOPE_PENALTY)
    return mean_y - slope * mean_t, slope
