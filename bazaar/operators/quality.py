"""Data tests over the staged models. Each check returns its violating rows;
an empty result passes. ``quality_report`` runs all declared tests as one
table with failure counts and pass/fail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.frames import union_all
from bazaar.operators.customers import REVENUE_ITEMS_SQL
from bazaar.operators.staging_sql import (
    STG_DISTRIBUTION_CENTERS_CTE,
    STG_INVENTORY_ITEMS_CTE,
    STG_ORDER_ITEMS_CTE,
    STG_ORDERS_CTE,
    STG_PRODUCTS_CTE,
    STG_USERS_CTE,
)

# Item statuses the accepted-values test allows (compared exactly).
ACCEPTED_ITEM_STATUSES = ("Shipped", "Complete", "Returned", "Cancelled", "Processing")


def check_unique(df: DataFrame, col: str, model: str) -> DataFrame:
    """Non-NULL key values held by more than one row."""
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(F.lit(model).alias("model"), F.lit(col).alias("column_name"), "key_value", "occurrences")
    )


def check_not_null(df: DataFrame, col: str, model: str, row_key: str) -> DataFrame:
    """Rows whose column is NULL, identified by the row's key."""
    return df.filter(F.col(col).isNull()).select(
        F.lit(model).alias("model"), F.lit(col).alias("column_name"), F.col(row_key).alias("row_key")
    )


def check_relationships(
    child: DataFrame, col: str, parent: DataFrame, field: str, model: str, row_key: str
) -> DataFrame:
    """Non-NULL foreign keys with no parent row (a left anti join against the
    parent's distinct keys)."""
    keys = parent.select(F.col(field).alias("_parent")).filter(F.col("_parent").isNotNull()).distinct()
    c = child.filter(F.col(col).isNotNull()).select(F.col(col).alias("_fk"), F.col(row_key).alias("row_key"))
    orphans = c.join(keys, c["_fk"] == keys["_parent"], "left_anti")
    return orphans.select(
        F.lit(model).alias("model"), F.lit(col).alias("column_name"), F.col("_fk").alias("key_value"), "row_key"
    )


def check_accepted_values(df: DataFrame, col: str, values: tuple[str, ...] = ACCEPTED_ITEM_STATUSES) -> DataFrame:
    """Distinct non-NULL values outside ``values`` with their row counts."""
    return (
        df.filter(F.col(col).isNotNull() & ~F.col(col).isin(*values))
        .groupBy(F.col(col).alias("status_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def check_non_negative_revenue(customers: DataFrame) -> DataFrame:
    """Customer rows with lifetime revenue below zero (zero passes)."""
    return customers.filter(F.col("lifetime_revenue") < 0).select("user_id", "lifetime_revenue")


# Primary keys of the staged shop models.
MODEL_KEYS = [
    ("stg_users", "user_id"),
    ("stg_orders", "order_id"),
    ("stg_order_items", "order_item_id"),
    ("stg_products", "product_id"),
    ("stg_inventory_items", "inventory_item_id"),
    ("stg_distribution_centers", "dc_id"),
]

# Extra not-null tests beyond the keys.
EXTRA_NOT_NULL = [
    ("stg_users", "email"),
    ("stg_orders", "user_id"),
    ("stg_inventory_items", "product_id"),
]

# Referential tests: child model, column, parent model, parent column.
RELATIONSHIPS = [
    ("stg_orders", "user_id", "stg_users", "user_id"),
    ("stg_products", "dc_id", "stg_distribution_centers", "dc_id"),
    ("stg_inventory_items", "product_id", "stg_products", "product_id"),
]

_KEY_OF = dict(MODEL_KEYS)


def unique_keys_report(models: dict[str, DataFrame]) -> DataFrame:
    """Uniqueness test on every staged model's key, all models in one table."""
    return union_all(*[check_unique(models[m], k, m) for m, k in MODEL_KEYS])


def not_null_report(models: dict[str, DataFrame]) -> DataFrame:
    """All declared not-null tests in one table."""
    ordered = [
        ("stg_users", "user_id"), ("stg_users", "email"), ("stg_orders", "order_id"), ("stg_orders", "user_id"),
        ("stg_order_items", "order_item_id"), ("stg_products", "product_id"),
        ("stg_inventory_items", "inventory_item_id"), ("stg_inventory_items", "product_id"),
        ("stg_distribution_centers", "dc_id"),
    ]
    return union_all(*[check_not_null(models[m], c, m, _KEY_OF[m]) for m, c in ordered])


def relationships_report(models: dict[str, DataFrame]) -> DataFrame:
    """All declared referential tests in one table."""
    return union_all(
        *[check_relationships(models[c], col, models[p], f, c, _KEY_OF[c]) for c, col, p, f in RELATIONSHIPS]
    )


def _key_tests(models: dict[str, DataFrame], model: str) -> DataFrame:
    """Unique, not-null and referential tests on a model's key, from one grouping by it.

    The rows of other models that refer to the key are grouped along with the
    model's own: a key with references but no own row is missing.
    """
    key = _KEY_OF[model]
    extra = [c for m, c in EXTRA_NOT_NULL if m == model]
    children = [(c, col) for c, col, parent, _ in RELATIONSHIPS if parent == model and c in models]
    flags = ["_own", *[f"_null_{i}" for i in range(len(extra))], *[f"_from_{i}" for i in range(len(children))]]

    def rows(df: DataFrame, col: str, **counted) -> DataFrame:
        return df.select(F.col(col).alias("_key"), *[counted.get(flag, F.lit(0)).cast("long").alias(flag) for flag in flags])

    own = rows(models[model], key, _own=F.lit(1), **{f"_null_{i}": F.col(c).isNull() for i, c in enumerate(extra)})
    references = [rows(models[c], col, **{f"_from_{i}": F.lit(1)}) for i, (c, col) in enumerate(children)]
    keys = union_all(own, *references).groupBy("_key").agg(*[F.sum(flag).alias(flag) for flag in flags])
    known = F.col("_key").isNotNull()
    failures = [
        (model, key, "unique", F.count(F.when(known & (F.col("_own") > 1), 1))),
        (model, key, "not_null", F.sum(F.when(~known, F.col("_own")))),
        *[(model, c, "not_null", F.sum(f"_null_{i}")) for i, c in enumerate(extra)],
        *[(c, col, "relationships", F.sum(F.when(known & (F.col("_own") == 0), F.col(f"_from_{i}")))) for i, (c, col) in enumerate(children)],
    ]
    tests = keys.agg(F.array(*[
        F.struct(F.lit(m).alias("model"), F.lit(c).alias("column_name"), F.lit(check).alias("check_name"), F.coalesce(n, F.lit(0)).cast("long").alias("failures"))
        for m, c, check, n in failures]).alias("tests"))
    return tests.select(F.explode("tests").alias("test")).select("test.*")


def quality_report(models: dict[str, DataFrame], customers: DataFrame | None) -> DataFrame:
    """All twenty declared tests with failure counts and pass/fail.

    Failures count distinct duplicated values for ``unique``, distinct bad
    values for ``accepted_values`` and failing rows otherwise. Every test runs
    whatever the others find. Tests of models that are not given are left out.
    """
    parts = [_key_tests(models, m) for m, _ in MODEL_KEYS if m in models]
    if "stg_order_items" in models:
        bad = check_accepted_values(models["stg_order_items"], "item_status")
        parts.append(_count(bad, "stg_order_items", "item_status", "accepted_values"))
    if customers is not None:
        parts.append(_count(check_non_negative_revenue(customers), "int_customer_orders", "lifetime_revenue", "non_negative"))
    if not parts:
        raise ValueError("no model to test")
    return union_all(*parts).withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def _count(violations: DataFrame, model: str, column: str, check: str) -> DataFrame:
    return violations.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit(check).alias("check_name"),
        "failures",
    )


def _sql_unique(model: str, col: str) -> str:
    return (
        f"SELECT '{model}' AS model, '{col}' AS column_name, {col} AS key_value, count(*)::BIGINT AS occurrences "
        f"FROM {model} WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1"
    )


def _sql_not_null(model: str, col: str) -> str:
    return f"SELECT '{model}' AS model, '{col}' AS column_name, {_KEY_OF[model]} AS row_key FROM {model} WHERE {col} IS NULL"


def _sql_relationship(child: str, col: str, parent: str, field: str) -> str:
    return (
        f"SELECT '{child}' AS model, '{col}' AS column_name, c.{col} AS key_value, c.{_KEY_OF[child]} AS row_key "
        f"FROM {child} c WHERE c.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{field} = c.{col})"
    )


def _staged_ctes() -> str:
    return ", ".join(
        [STG_USERS_CTE, STG_ORDERS_CTE, STG_ORDER_ITEMS_CTE, STG_PRODUCTS_CTE, STG_INVENTORY_ITEMS_CTE,
         STG_DISTRIBUTION_CENTERS_CTE]
    )


_NOT_NULL_ORDER = [
    ("stg_users", "user_id"), ("stg_users", "email"), ("stg_orders", "order_id"), ("stg_orders", "user_id"),
    ("stg_order_items", "order_item_id"), ("stg_products", "product_id"),
    ("stg_inventory_items", "inventory_item_id"), ("stg_inventory_items", "product_id"),
    ("stg_distribution_centers", "dc_id"),
]

CHECK_UNIQUE_KEYS_SQL = f"WITH {_staged_ctes()} " + " UNION ALL ".join(_sql_unique(m, k) for m, k in MODEL_KEYS)

CHECK_NOT_NULL_SQL = f"WITH {_staged_ctes()} " + " UNION ALL ".join(_sql_not_null(m, c) for m, c in _NOT_NULL_ORDER)

CHECK_RELATIONSHIPS_SQL = f"WITH {_staged_ctes()} " + " UNION ALL ".join(
    _sql_relationship(c, col, p, f) for c, col, p, f in RELATIONSHIPS
)

CHECK_ACCEPTED_VALUES_SQL = f"""WITH {_staged_ctes()}
SELECT item_status AS status_value, count(*)::BIGINT AS occurrences FROM stg_order_items
WHERE item_status IS NOT NULL AND item_status NOT IN ('Shipped', 'Complete', 'Returned', 'Cancelled', 'Processing')
GROUP BY 1"""


CHECK_NON_NEGATIVE_REVENUE_SQL = f"""WITH {STG_USERS_CTE},
totals AS (SELECT user_id, sum(sale_price::DECIMAL(38,12))::DOUBLE AS lifetime_revenue FROM ({REVENUE_ITEMS_SQL}) i GROUP BY user_id)
SELECT user_id, lifetime_revenue FROM stg_users JOIN totals USING (user_id) WHERE lifetime_revenue < 0"""


def _report_sql() -> str:
    parts = []
    for m, k in MODEL_KEYS:
        parts.append(f"SELECT '{m}' AS model, '{k}' AS column_name, 'unique' AS check_name, "
                     f"(SELECT count(*) FROM ({_sql_unique(m, k)}))::BIGINT AS failures")
        parts.append(f"SELECT '{m}', '{k}', 'not_null', (SELECT count(*) FROM ({_sql_not_null(m, k)}))::BIGINT")
    for m, c in EXTRA_NOT_NULL:
        parts.append(f"SELECT '{m}', '{c}', 'not_null', (SELECT count(*) FROM ({_sql_not_null(m, c)}))::BIGINT")
    for c, col, p, f in RELATIONSHIPS:
        parts.append(
            f"SELECT '{c}', '{col}', 'relationships', (SELECT count(*) FROM ({_sql_relationship(c, col, p, f)}))::BIGINT"
        )
    parts.append(
        "SELECT 'stg_order_items', 'item_status', 'accepted_values', (SELECT count(DISTINCT item_status) FROM "
        "stg_order_items WHERE item_status IS NOT NULL AND item_status NOT IN "
        "('Shipped', 'Complete', 'Returned', 'Cancelled', 'Processing'))::BIGINT"
    )
    parts.append(
        "SELECT 'int_customer_orders', 'lifetime_revenue', 'non_negative', (SELECT count(*) FROM ("
        f"{CHECK_NON_NEGATIVE_REVENUE_SQL}) c)::BIGINT"
    )
    body = " UNION ALL ".join(parts)
    return (
        f"WITH {_staged_ctes()}, r AS ({body}) "
        "SELECT model, column_name, check_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM r"
    )


DATA_QUALITY_REPORT_SQL = _report_sql()
