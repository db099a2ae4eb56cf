"""Test model invariants on every dataset and compare models with baselines on held-out data."""

import math
import string
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, expr, lit

from tests.support import awkward
from tests.support.plain_lake import group_rows
from tests.support.plain_star import read_joined_facts, revenue
from tests.support.tables import (
    assert_same_rows,
    read_rows,
    collect_rows,
    drop_columns,
    write_dataset,
)
from tillhouse.models import queries
from tillhouse.models.repeat_purchase import backtest_scores
from tillhouse.reports import customers
from tillhouse.sources.dataset import Dataset


def split(facts, holdout_days):
    """Return (cutoff, train facts, test facts), holding out the last `holdout_days` days."""
    cutoff = max((fact["full_date"] for fact in facts), default=date.max) - timedelta(
        days=holdout_days
    )
    train_facts = [fact for fact in facts if fact["full_date"] <= cutoff]
    return cutoff, train_facts, [fact for fact in facts if fact["full_date"] > cutoff]


def products_by_customer(facts):
    purchases = defaultdict(set)
    for fact in facts:
        purchases[fact["customer_id"]].add(fact["order_item_id"])
    return purchases


def build_customer_histories(facts, cutoff):
    return [
        {"customer_id": customer, "orders": len({fact["order_id"] for fact in group})}
        | {"recency_days": (cutoff - max(fact["full_date"] for fact in group)).days}
        | {"net_revenue": revenue(group)}
        for (customer,), group in group_rows(facts, "customer_id").items()
    ]


def area_under_curve(scores, labels):
    ranks = pd.Series(scores).rank()[labels]
    positives = sum(labels)
    return (ranks.sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def test_recommends_top_ten_unpurchased_products_by_score(spark, data_dir):
    purchases = products_by_customer(
        split(read_joined_facts(data_dir, "dim_customer", "dim_date"), 14)[1]
    )
    catalogue = set().union(*purchases.values())
    rows = collect_rows(queries.recommend_products(spark, data_dir).orderBy("place"))
    recommendations = group_rows(rows, "customer_id")
    assert {customer for (customer,) in recommendations} <= purchases.keys()
    for customer, purchased in purchases.items():
        customer_rows, candidates = recommendations[customer,], catalogue - purchased
        assert [row["place"] for row in customer_rows] == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert len({row["product_id"] for row in customer_rows} & candidates) == len(
            customer_rows
        )
        scores = [row["score"] for row in customer_rows]
        assert all(map(math.isfinite, scores)) and scores == sorted(
            scores, reverse=True
        )


def test_recommendations_beat_popularity_baseline(spark, large_dir):
    _, train_facts, test_facts = split(
        read_joined_facts(large_dir, "dim_customer", "dim_date"), 14
    )
    train_purchases = products_by_customer(train_facts)
    test_purchases = products_by_customer(test_facts)
    buyer_counts = Counter(
        product for purchased in train_purchases.values() for product in purchased
    )
    ranked = sorted(buyer_counts, key=lambda product: (-buyer_counts[product], product))
    baseline_hits = sum(
        len(
            test_purchases[customer]
            & set([product for product in ranked if product not in purchased][:10])
        )
        for customer, purchased in train_purchases.items()
    )
    rows = queries.recommend_products(spark, large_dir).collect()
    hits = sum(row.product_id in test_purchases[row.customer_id] for row in rows)
    assert hits > baseline_hits


def test_customers_with_identical_features_share_one_of_five_clusters(spark, data_dir):
    last_day, facts, _ = split(
        read_joined_facts(data_dir, "dim_customer", "dim_date"), 0
    )
    rows = collect_rows(queries.customer_behaviour_clusters(spark, data_dir))
    assert_same_rows(
        drop_columns(rows, "cluster"), build_customer_histories(facts, last_day)
    )
    assert {row["cluster"] for row in rows} <= set(range(5))
    for group in group_rows(rows, "recency_days", "orders", "net_revenue").values():
        assert len({row["cluster"] for row in group}) == 1


@pytest.mark.parametrize("scale", ["small_dir", "large_dir"])
def test_clusters_are_compact(spark, request, scale):
    clusters_pdf = queries.customer_behaviour_clusters(
        spark, request.getfixturevalue(scale)
    ).toPandas()
    points = np.log1p(
        clusters_pdf[["recency_days", "orders", "net_revenue"]]
        .astype(float)
        .clip(lower=0)
    )
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(clusters_pdf["cluster"]).mean().to_numpy()
    distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    nearest_centroid_rate = (distances.argmin(axis=1) == clusters_pdf["cluster"]).mean()
    within_cluster_variance = (
        distances[np.arange(len(points)), clusters_pdf["cluster"]].sum() / points.size
    )
    assert (
        len(centroids) == 5
        and nearest_centroid_rate >= 0.95
        and within_cluster_variance <= 0.5
    )


def test_customers_are_scored_as_of_cutoff(spark, data_dir):
    cutoff, train_facts, test_facts = split(
        read_joined_facts(data_dir, "dim_customer", "dim_date"), 28
    )
    holdout_buyers = {fact["customer_id"] for fact in test_facts}
    expected = [
        row | {"bought_again": row["customer_id"] in holdout_buyers}
        for row in build_customer_histories(train_facts, cutoff)
    ]
    rows = collect_rows(queries.repeat_purchase_scores(spark, data_dir))
    assert_same_rows(
        drop_columns(rows, "probability"), drop_columns(expected, "net_revenue")
    )
    assert all(0 <= row["probability"] <= 1 for row in rows)


def assert_meets_baselines(scores_pdf):
    labels = scores_pdf["bought_again"]
    model_auc, recency_auc = (
        area_under_curve(s, labels)
        for s in (scores_pdf.probability, -scores_pdf.recency_days)
    )
    model_brier = ((scores_pdf.probability - labels) ** 2).mean()
    baseline_brier = labels.var(ddof=0)
    assert model_auc >= recency_auc - 0.03 and model_brier <= baseline_brier


def test_repeat_purchase_scores_meet_auc_and_brier_baselines(spark, large_dir):
    scores_df = queries.repeat_purchase_scores(spark, large_dir)
    assert_meets_baselines(scores_df.toPandas())


@pytest.mark.parametrize("days", [40, 48, 55])
def test_repeat_purchase_model_trains_on_short_history(spark, large_dir, days):
    tables = Dataset(spark, large_dir).tables("fact_orders", "dim_customer", "dim_date")
    purchases_df = customers.aggregate_purchases(*tables)
    age_days = datediff(
        lit(purchases_df.agg(F.max("full_date")).first()[0]), "full_date"
    )
    recent_df = purchases_df.where(age_days < days)
    scores_pdf = backtest_scores(recent_df).toPandas()
    assert_meets_baselines(scores_pdf)

    # Adding customers who churned after the first few days lowers the others' mean probability.
    churned_df = recent_df.where(age_days >= days - 4).withColumn(
        "customer_id", expr("'x' || customer_id")
    )
    rescored_pdf = (
        backtest_scores(recent_df.union(churned_df))
        .where("customer_id NOT LIKE 'x%'")
        .toPandas()
    )
    assert rescored_pdf["probability"].mean() < scores_pdf["probability"].mean() - 0.01


def test_every_known_category_is_forecast_for_every_test_day(spark, data_dir):
    _, train_facts, test_facts = split(
        read_joined_facts(data_dir, "dim_product", "dim_date"), 14
    )
    actual = group_rows(test_facts, "category", "full_date")
    expected = [
        {
            "category": category,
            "full_date": day,
            "actual_revenue": revenue(actual[category, day]),
        }
        for category in {fact["category"] for fact in train_facts}
        for day in {fact["full_date"] for fact in test_facts}
    ]
    rows = collect_rows(queries.category_revenue_forecast(spark, data_dir))
    assert_same_rows(drop_columns(rows, "forecast"), expected)
    assert all(math.isfinite(row["forecast"]) for row in rows)


def test_forecasts_beat_trailing_mean_baseline(spark, large_dir):
    _, train_facts, _ = split(
        read_joined_facts(large_dir, "dim_product", "dim_date"), 14
    )
    window_start = sorted({fact["full_date"] for fact in train_facts})[-28]
    recent = group_rows(
        [fact for fact in train_facts if fact["full_date"] >= window_start], "category"
    )
    means = Counter(
        {category: float(revenue(group)) / 28 for (category,), group in recent.items()}
    )
    rows = queries.category_revenue_forecast(spark, large_dir).collect()
    model_error = sum(abs(float(row.actual_revenue) - row.forecast) for row in rows)
    baseline_error = sum(
        abs(float(row.actual_revenue) - means[row.category]) for row in rows
    )
    assert model_error < baseline_error


def test_every_product_gets_a_label_from_training_set(spark, data_dir):
    ascii_lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    expected = []
    for (product,), group in group_rows(
        read_rows(data_dir, "silver_products"), "product_id"
    ).items():
        latest_record = max(group, key=lambda row: row["ingestion_date"])
        label = (latest_record["category"] or "").strip(" ").translate(
            ascii_lower
        ) or None
        split_name = (
            "unlabelled" if label is None else "train" if product % 5 else "test"
        )
        expected.append({"product_id": product, "label": label, "split": split_name})
    rows = collect_rows(queries.product_category_fill(spark, data_dir))
    assert_same_rows(drop_columns(rows, "predicted_category"), expected)
    train_labels = {row["label"] for row in rows if row["split"] == "train"}
    assert {row["predicted_category"] for row in rows} <= train_labels


def test_category_classifier_halves_majority_class_baseline_errors(spark, large_dir):
    splits = group_rows(
        collect_rows(queries.product_category_fill(spark, large_dir)), "split"
    )
    ((majority_label, _),) = Counter(
        row["label"] for row in splits["train",]
    ).most_common(1)
    model_errors = sum(
        row["predicted_category"] != row["label"] for row in splits["test",]
    )
    baseline_errors = sum(majority_label != row["label"] for row in splits["test",])
    assert model_errors <= baseline_errors / 2


@pytest.mark.parametrize(
    ("query", "observed"),
    [
        (queries.recommend_products, []),
        (queries.repeat_purchase_scores, ["bought_again"]),
        (queries.category_revenue_forecast, ["actual_revenue"]),
    ],
    ids=["suggestions", "repeat scores", "forecast"],
)
def test_held_out_facts_do_not_leak_into_models(
    spark, awkward_dir, tmp_path, query, observed
):
    tables = awkward.tables()
    customer_key = tables["dim_customer"][0]["customer_key"]
    for fact in tables["fact_orders"]:
        if fact["order_date_key"] > 20241220:
            fact.update(
                customer_key=customer_key,
                order_item_id="new",
                net_amount=fact["net_amount"] * 9,
            )
    altered_df = query(spark, write_dataset(tmp_path, **tables)).drop(*observed)
    assert_same_rows(
        altered_df, collect_rows(query(spark, awkward_dir).drop(*observed))
    )
