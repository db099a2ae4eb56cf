"""Repeat purchase propensity model."""

from __future__ import annotations

import math
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    expr,
    lit,
    when,
)

from tillhouse.session import checkpoint

HORIZON = timedelta(days=28)

# The daily log-odds of ordering are linear in these features. Weights are regularised towards
# these priors, which assume a buyer keeps their historical order rate, slowing with inactivity.
FEATURES = {
    "1D": 0.0,
    "ln(orders / observed_days)": 1.0,
    "ln((recent_orders + 1) / recent_days) - ln((orders + 1) / observed_days)": 0.0,
    "ln(recency_days + 1)": -0.1,
}
PENALTY = 5.0

_MOST_STEPS, _TOLERANCE = 25, 1e-2
_OUTPUT_COLUMNS = ("customer_id", "recency_days", "orders", "bought_again")


def backtest_scores(purchases: DataFrame, horizon: timedelta = HORIZON) -> DataFrame:
    """Score buyers as of one horizon before the last purchase, alongside their actual outcomes."""
    purchases = checkpoint(purchases.select("customer_id", "order_id", "full_date"))
    last_day = purchases.agg(F.max("full_date")).first()[0] or date.max
    return predict_repeat_purchases(purchases, last_day - horizon, horizon)


def predict_repeat_purchases(
    purchases: DataFrame, cutoff: date, horizon: timedelta = HORIZON
) -> DataFrame:
    """Predict each buyer's ``probability`` of ordering within ``horizon`` after ``cutoff``.

    Training labels come from a window ending at the cutoff and features from the history before
    that window, so no later data leaks in. The label window is one horizon or a third of the
    history, whichever is shorter. To extrapolate to the full horizon, odds are assumed to be
    proportional to the window length, as they are when a buyer's order rate is uncertain.
    """
    history = purchases.filter(col("full_date") <= cutoff)
    first_day = history.agg(F.min("full_date")).first()[0] or cutoff
    label_window = timedelta(days=min(horizon.days, (cutoff - first_day).days // 3 + 1))
    weights = _fit(
        checkpoint(
            _build_purchase_histories(
                history, first_day, cutoff - label_window, label_window
            )
        ),
        label_window,
    )
    buyers = _build_purchase_histories(purchases, first_day, cutoff, label_window)
    return buyers.select(
        *_OUTPUT_COLUMNS, _predict_probability(weights, horizon).alias("probability")
    )


def _predict_probability(weights: np.ndarray, period: timedelta) -> Column:
    terms = (
        expr(sql) * weight
        for sql, weight in zip(FEATURES, weights.tolist(), strict=True)
    )
    return 1 / (1 + exp(-sum(terms, lit(math.log(period.days)))))


def _fit(examples: DataFrame, period: timedelta) -> np.ndarray:
    """Fit L2-regularised logistic regression by Newton's method, with one aggregation per step."""
    weights = prior = np.array(list(FEATURES.values()))
    gradient_exprs = [f"coalesce(sum(pull * ({sql})), 0D)" for sql in FEATURES]
    hessian_exprs = [
        f"coalesce(sum(bend * ({a}) * ({b})), 0D)" for a in FEATURES for b in FEATURES
    ]
    for _ in range(_MOST_STEPS):
        scored = examples.withColumn(
            "chance", _predict_probability(weights, period)
        ).selectExpr(
            "*", "int(bought_again) - chance AS pull", "chance * (1 - chance) AS bend"
        )
        sums = np.array(
            scored.selectExpr(*gradient_exprs, *hessian_exprs).first()
        ).reshape(-1, len(prior))
        hessian = sums[1:] + PENALTY * np.eye(len(prior))
        step = np.linalg.solve(hessian, sums[0] - PENALTY * (weights - prior))
        weights = weights + step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def _build_purchase_histories(
    purchases: DataFrame, first_day: date, cutoff: date, lookback: timedelta
) -> DataFrame:
    """Compute each buyer's features as of ``cutoff`` and whether they purchased again after it."""
    age_days = datediff(lit(cutoff), "full_date")
    orders = purchases.groupBy("customer_id", "order_id").agg(
        F.min(when(age_days >= 0, age_days)).alias("age"),
        bool_or(age_days < 0).alias("later"),
    )
    buyers = orders.groupBy("customer_id").agg(
        F.min("age").alias("recency_days"),
        count("age").alias("orders"),
        count_if(col("age") < lookback.days).alias("recent_orders"),
        bool_or("later").alias("bought_again"),
    )
    observed_days = max((cutoff - first_day).days + 1, 1)
    window_lengths = {
        "observed_days": lit(observed_days),
        "recent_days": lit(min(observed_days, lookback.days)),
    }
    return buyers.filter("orders > 0").withColumns(window_lengths)
