"""Referential integrity checks that find rows with orphaned foreign keys."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, isnull, struct, to_json, when

from tillhouse.operators.frames import checkpoint_with_size, union_by_name
from tillhouse.session import checkpoint, create_summary_df


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key. If ``dated``, the referenced row must have the same ingestion date."""

    name: str
    table: str
    column: str
    target_table: str
    target_column: str
    dated: bool = False

    def link(self, column: str) -> str:
        """Build a SQL struct for either side of this key, using a schema common to all keys."""
        date_sql = "ingestion_date" if self.dated else "DATE '1970-01-01'"
        return (
            f"struct('{self.name}' AS relation, {date_sql} AS day, {column} AS value)"
        )


FOREIGN_KEYS = (
    ForeignKey(
        "fact_customer", "fact_orders", "customer_key", "dim_customer", "customer_key"
    ),
    ForeignKey(
        "fact_product", "fact_orders", "product_key", "dim_product", "product_key"
    ),
    ForeignKey("fact_date", "fact_orders", "order_date_key", "dim_date", "date_key"),
    ForeignKey("line_cart", "cart_items", "cart_id", "carts", "cart_id", dated=True),
    ForeignKey(
        "line_product", "cart_items", "product_id", "products", "product_id", dated=True
    ),
    ForeignKey("cart_user", "carts", "user_id", "users", "user_id", dated=True),
)

_REFERENCE_KEY = ["relation", "day", "value"]
_ORPHANS_DDL = "relation string, value bigint, record string"


class ForeignKeyCheck:
    """Validate all foreign keys in the star schema and silver tables, keyed by table name.

    References and targets for each key value are counted in one aggregation over narrow rows,
    which avoids skew from hot keys. Full rows are fetched only for orphaned values.
    """

    def __init__(self, tables: Mapping[str, DataFrame]):
        self._tables = tables
        reference_dfs = (
            _extract_references(name, tables[name])
            for name in {key.table for key in FOREIGN_KEYS}
        )
        target_dfs = (
            tables[key.target_table]
            .selectExpr(f"{key.link(key.target_column)} AS link")
            .selectExpr("link.*", "0 AS uses", "true AS found")
            for key in FOREIGN_KEYS
        )
        orphan_key = when(
            F.expr("NOT found AND value IS NOT NULL"), struct(*_REFERENCE_KEY)
        )
        self._findings = checkpoint(
            union_by_name([*reference_dfs, *target_dfs])
            .groupBy(*_REFERENCE_KEY)
            .agg(F.sum("uses").alias("uses"), bool_or("found").alias("found"))
            .groupBy(
                "relation", isnull("value").alias("unset"), orphan_key.alias("lost")
            )
            .agg(F.sum("uses").alias("uses"))
        )

    def summary(self) -> DataFrame:
        """Return checked, null and orphan counts for each foreign key."""
        count_exprs = {
            "checked_rows": "sum(uses)",
            "null_rows": "sum(uses) FILTER (WHERE unset)",
            "orphan_rows": "sum(uses) FILTER (WHERE lost IS NOT NULL)",
            "orphan_values": "count(DISTINCT lost.value)",
        }
        counts_df = self._findings.groupBy("relation").agg(
            *(F.expr(expr).alias(name) for name, expr in count_exprs.items()),
            F.min("lost.value").alias("least_orphan"),
        )
        relation_names = [(key.name,) for key in FOREIGN_KEYS]
        relations_df = create_summary_df(
            counts_df.sparkSession, relation_names, "relation string"
        )
        return relations_df.join(counts_df, "relation", "left").fillna(
            0, list(count_exprs)
        )

    def orphans(self) -> DataFrame:
        """Return each orphan row as JSON, with its ``relation`` and unmatched key ``value``.

        Tables with no orphans are not rescanned.
        """
        orphan_keys = checkpoint_with_size(
            self._findings.filter("lost IS NOT NULL").select("lost.*")
        )
        violated_relations = {
            relation
            for (relation,) in orphan_keys.rows.select("relation").distinct().collect()
        }
        result_dfs = [
            create_summary_df(orphan_keys.rows.sparkSession, [], _ORPHANS_DDL)
        ]
        for key in FOREIGN_KEYS:
            if key.name in violated_relations:
                df = self._tables[key.table]
                references_df = df.selectExpr(
                    "struct(*) AS row", f"{key.link(key.column)} AS link"
                )
                orphans_df = references_df.select("row", "link.*").join(
                    orphan_keys.for_join, _REFERENCE_KEY, "left_semi"
                )
                result_dfs.append(
                    orphans_df.select(
                        "relation", "value", to_json("row").alias("record")
                    )
                )
        return union_by_name(result_dfs)


def _extract_references(table_name: str, df: DataFrame) -> DataFrame:
    """Explode each input row into one row per foreign key, in a single scan."""
    references_sql = ", ".join(
        key.link(key.column) for key in FOREIGN_KEYS if key.table == table_name
    )
    return df.selectExpr(
        f"inline(array({references_sql}))", "1 AS uses", "false AS found"
    )
