"""Test physical plan properties that matter at scale but do not show in results on small data."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import lead

from tillhouse.operators import merge
from tillhouse.operators.sequences import with_bounded_window
from tillhouse.refine import queries as refine
from tillhouse.reports import queries as reports
from tillhouse.reports.revenue import daily_by_category_and_segment
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.queries import source_page_records

NO_BROADCASTS_AND_TINY_PARTITIONS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_report_prunes_columns_and_aggregates_facts_before_join(
    spark, awkward_dir, plan_of
):
    plan = plan_of(reports.revenue_by_category(spark, awkward_dir))
    assert "struct<product_key:bigint,quantity:int,net_amount:decimal(18,2)>" in plan
    assert plan.index("Join") < plan.index("HashAggregate(keys=[product_key")


def test_top_products_avoids_global_sort(spark, awkward_dir, plan_of):
    plan = plan_of(reports.top_products(spark, awkward_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize("query", [refine.refine_products, refine.refine_cart_lines])
def test_refine_parses_json_once_and_deduplicates_before_shuffle(
    spark, awkward_dir, plan_of, query
):
    plan = plan_of(query(spark, awkward_dir))
    assert plan.count("from_json(VariantType") == 1
    assert plan.count("Exchange") == 1 and "Python" not in plan
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)
    assert "EqualTo(entity," in plan


def test_page_bodies_are_not_shuffled(spark, awkward_dir, plan_of):
    assert "hashpartitioning" not in plan_of(source_page_records(spark, awkward_dir))


def test_skewed_customer_key_is_aggregated_before_dimension_join(
    spark, awkward_dir, plan_of
):
    table_names = ("fact_orders", "dim_product", "dim_customer", "dim_date")
    plan = plan_of(
        daily_by_category_and_segment(*Dataset(spark, awkward_dir).tables(*table_names))
    )
    assert plan.index("Join [customer_key") < plan.index(
        "HashAggregate(keys=[customer_key"
    )


def test_bounded_window_shuffles_only_partition_boundary_rows(spark, plan_of):
    df = spark.range(100).selectExpr("id % 10 AS name", "id")
    plan = plan_of(with_bounded_window(df, ["name"], ["id"], "next", lead("id").over))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*Filter[^\n]*_from_edge#\d+L? <= 2", plan, re.DOTALL)
