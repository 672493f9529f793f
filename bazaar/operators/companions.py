"""Products that are bought by the same customers, for recommendations.

Most customers bought few products, and each of their baskets gives its pairs directly. A
customer with a very large basket, such as a reseller, would give a pair for nearly any two
products. So products that were bought by exactly the same large baskets form one class. Shared
large baskets are counted once for two classes, and of each class only its best products
can become companions by large baskets alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.operators.staging_sql import STG_ORDER_ITEMS_CTE

COMPANIONS = 10
#: Customers who have to have bought both products.
LEAST_SHARED = 2
#: Products in a basket from which on it counts as large; no effect on results.
LARGE_BASKET = 100


def baskets(revenue: DataFrame) -> DataFrame:
    """Distinct products that each known customer bought, over all orders: ``user_id, product_id``."""
    return revenue.filter("user_id is not null and product_id is not null").select("user_id", "product_id").distinct()


def _best(rows: DataFrame, of: str, k: int) -> DataFrame:
    """The ``k`` first rows of each ``of``: most shared buyers, then fewest buyers, then the smaller id."""
    order: list[Column] = [F.desc("shared_buyers"), F.asc("buyers"), F.asc("companion_id")]
    return rows.withColumn("companion_rank", F.row_number().over(Window.partitionBy(of).orderBy(*order))).filter(F.col("companion_rank") <= k)


def _pairs(rows: DataFrame, member: str) -> DataFrame:
    """For two members, one and the same included, the customers that have both."""
    other = rows.select("user_id", F.col(member).alias("other"))
    return rows.select("user_id", member).join(other, "user_id").groupBy(member, "other").agg(F.count("*").alias("shared"))


def also_bought(bought: DataFrame, k: int = COMPANIONS, large_basket: int = LARGE_BASKET) -> DataFrame:
    """Per product, the ``k`` other products that most of its buyers also bought.

    ``bought`` holds :func:`baskets`; it is read several times, so pass a stored table. Equal
    numbers of shared buyers go to the companion with fewer buyers, then to the smaller id.
    """
    sizes = bought.groupBy("user_id").agg(F.count("*").alias("size"))
    sized = bought.join(sizes.filter("size > 1"), "user_id")
    small, large = sized.filter(F.col("size") <= large_basket), sized.filter(F.col("size") > large_basket)
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers"))

    # two independent sums over hashes of its large baskets name a product's class
    classes = large.groupBy("product_id").agg(F.struct(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("user_id")).alias("a"), F.bit_xor(F.xxhash64("user_id", F.lit(1))).alias("b")).alias("class"))
    classes = classes.join(buyers, "product_id").checkpoint()
    of_class = classes.groupBy("class").agg(F.min("product_id").alias("product_id"))
    by_class = _pairs(large.select("user_id", "product_id").join(of_class, "product_id"), "class").checkpoint()

    met = _pairs(small, "product_id").filter("product_id != other").withColumnRenamed("other", "companion_id")
    class_of = lambda name, label: classes.select(F.col("product_id").alias(name), F.col("class").alias(label))
    met = met.join(class_of("product_id", "class"), "product_id", "left").join(class_of("companion_id", "other"), "companion_id", "left")
    met = met.join(by_class.withColumnRenamed("shared", "in_large"), ["class", "other"], "left").join(
        buyers.withColumnRenamed("product_id", "companion_id"), "companion_id")
    met = met.select("product_id", "companion_id", (F.col("shared") + F.coalesce("in_large", F.lit(0))).alias("shared_buyers"), "buyers")

    # one more than k, as a product is no companion of its own
    members = classes.select(F.col("class").alias("other"), F.col("product_id").alias("companion_id"), "buyers", F.lit(0).alias("shared_buyers"))
    leading = _best(members, "other", k + 1).drop("shared_buyers", "companion_rank")
    for_class = _best(by_class.join(leading, "other").withColumnRenamed("shared", "shared_buyers"), "class", k + 1)
    alone = classes.select("product_id", "class").join(for_class.select("class", "companion_id", "shared_buyers", "buyers"), "class")
    alone = alone.filter("product_id != companion_id").select(*met.columns)

    # a pair may come from both sides; the count that includes small baskets is the full one
    found = met.unionByName(alone).groupBy("product_id", "companion_id").agg(F.max("shared_buyers").alias("shared_buyers"), F.max("buyers").alias("buyers"))
    return _best(found.filter(F.col("shared_buyers") >= LEAST_SHARED), "product_id", k).select("product_id", "companion_rank", "companion_id", "shared_buyers")


# All pairs of every basket.
ALSO_BOUGHT_SQL = f"""WITH {STG_ORDER_ITEMS_CTE},
bought AS (SELECT DISTINCT user_id, product_id FROM stg_order_items
           WHERE item_status NOT IN ('Cancelled', 'Returned') AND user_id IS NOT NULL AND product_id IS NOT NULL),
buyers AS (SELECT product_id, count(*) AS buyers FROM bought GROUP BY product_id),
pairs AS (SELECT a.product_id, b.product_id AS companion_id, count(*) AS shared_buyers
          FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.product_id != b.product_id GROUP BY ALL HAVING count(*) >= 2)
SELECT p.product_id, row_number() OVER (PARTITION BY p.product_id ORDER BY shared_buyers DESC, buyers, companion_id)::INT AS companion_rank, companion_id, shared_buyers
FROM pairs p JOIN buyers b ON b.product_id = p.companion_id QUALIFY companion_rank <= 10"""
