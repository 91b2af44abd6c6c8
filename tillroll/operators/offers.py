"""Product recommendations for the second purchase.

A first-time buyer is offered the products that other buyers of the same
products bought as well. Co-purchases are counted once per pair of products,
and only for products that a recipient has bought. Recipients who bought the
same products get the same offers, so offers are worked out once per distinct
basket; a best-selling product then costs no more than any other, however many
recipients it has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.orders import completed_buyer_orders
from tillroll.plans.storage import checkpointed
from tillroll.sources.tables import ShopTables

OFFERS_SCHEMA = "user_id BIGINT, first_order_date DATE, rank INT, product_id BIGINT, score BIGINT"


def bought_products(t: ShopTables, as_of: dt.date) -> DataFrame:
    """Each buyer with the catalogue products on their completed orders up to ``as_of``, once each."""
    orders = completed_buyer_orders(t).where(F.col("order_date") <= F.lit(as_of)).select("order_id", "user_id")
    lines = t.order_items.select("order_id", "product_id").join(t.products.select("product_id"), "product_id")
    return lines.join(orders, "order_id").select("user_id", "product_id").distinct()


def first_time_buyers(t: ShopTables, as_of: dt.date, from_day: int, to_day: int) -> DataFrame:
    """Users whose completed orders all fall on one date, ``from_day`` to ``to_day`` days before ``as_of``."""
    dates = completed_buyer_orders(t).where(F.col("order_date") <= F.lit(as_of)).groupBy("user_id").agg(
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date")
    )
    age = F.datediff(F.lit(as_of), "first_order_date")
    return dates.where((F.col("first_order_date") == F.col("last_order_date")) & age.between(from_day, to_day)).drop("last_order_date")


def basket_offers(baskets: DataFrame, bought: DataFrame, products: DataFrame, count: int) -> DataFrame:
    """The ``count`` best products per distinct ``basket`` (an array of product ids): ``rank``, ``product_id``, ``score``.

    Products rank by score, then by their number of buyers, then by id. A
    product's score is the sum, over the basket, of the buyers who have both.
    """
    buyers = products.select("product_id").join(bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers")), "product_id", "left")
    buyers = checkpointed(buyers.select("product_id", F.coalesce("buyers", F.lit(0)).alias("buyers")))

    held = baskets.select("basket", F.explode("basket").alias("owned"))
    owners = bought.withColumnRenamed("product_id", "owned").join(held.select("owned").distinct(), "owned")
    together = owners.join(bought, "user_id").where("owned != product_id").groupBy("owned", "product_id").agg(F.count(F.lit(1)).alias("n"))
    scores = held.join(together, "owned").groupBy("basket", "product_id").agg(F.sum("n").alias("score"))
    best = Window.partitionBy("basket").orderBy(F.desc("score"), F.desc("buyers"), "product_id")
    related = scores.where(~F.array_contains("basket", F.col("product_id"))).join(buyers, "product_id")
    related = checkpointed(related.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("basket", "rank", "product_id", "score"))

    # Baskets with too few related products are filled up with the most widely bought ones.
    found = related.groupBy("basket").agg(F.collect_list("product_id").alias("found"))
    short = baskets.join(found, "basket", "left").withColumn("found", F.coalesce("found", F.array().cast("array<bigint>")))
    short = short.where(F.size("found") < count).withColumn("taken", F.concat("basket", "found"))
    longest = short.agg(F.max(F.size("taken"))).first()[0]
    if longest is None:
        return related
    popular = buyers.orderBy(F.desc("buyers"), "product_id").limit(longest + count)
    popular = popular.withColumn("place", F.row_number().over(Window.orderBy(F.desc("buyers"), "product_id")))
    candidates = short.withColumn("place", F.explode(F.sequence(F.lit(1), F.size("taken") + count))).join(popular, "place")
    next_place = F.row_number().over(Window.partitionBy("basket").orderBy("place"))
    filled = candidates.where(~F.array_contains("taken", F.col("product_id"))).withColumn("rank", F.size("found") + next_place)
    return related.unionByName(filled.where(F.col("rank") <= count).select("basket", "rank", "product_id", F.lit(0).cast("bigint").alias("score")))


def second_purchase_list(t: ShopTables, as_of: dt.date, from_day: int = 7, to_day: int = 10, count: int = 3) -> DataFrame:
    """First-time buyers of some days ago with ``count`` products each that they have not bought.

    A recipient whose products are unknown gets the most widely bought ones.
    """
    bought = checkpointed(bought_products(t, as_of))
    recipients = first_time_buyers(t, as_of, from_day, to_day).join(bought, "user_id", "left")
    baskets = checkpointed(recipients.groupBy("user_id", "first_order_date").agg(F.sort_array(F.collect_list("product_id")).alias("basket")))
    offers = basket_offers(baskets.select("basket").distinct(), bought, t.products, count)
    return baskets.join(offers, "basket").select("user_id", "first_order_date", F.col("rank").cast("int").alias("rank"), "product_id", "score")


SECOND_PURCHASE_OFFERS_SQL = """
WITH paid AS (
  SELECT order_id, user_id, order_date, max(order_date) OVER () AS as_of
  FROM shop_orders WHERE status = 'completed' AND user_id IS NOT NULL AND order_date IS NOT NULL
), recipient AS (
  SELECT user_id, min(order_date) AS first_order_date FROM paid GROUP BY user_id
  HAVING min(order_date) = max(order_date) AND max(as_of) - min(order_date) BETWEEN 7 AND 10
), bought AS (
  SELECT DISTINCT user_id, product_id FROM paid JOIN order_items USING (order_id) JOIN products USING (product_id)
), both_bought AS (
  SELECT a.product_id AS owned, b.product_id, count(*) AS n FROM bought a JOIN bought b USING (user_id) GROUP BY 1, 2
), scored AS (
  SELECT r.user_id, r.first_order_date, p.product_id,
         (SELECT coalesce(sum(n), 0) FROM bought o JOIN both_bought c ON c.owned = o.product_id
          WHERE o.user_id = r.user_id AND c.product_id = p.product_id)::BIGINT AS score,
         (SELECT count(*) FROM bought o WHERE o.product_id = p.product_id) AS buyers
  FROM recipient r CROSS JOIN products p
  WHERE NOT EXISTS (SELECT 1 FROM bought o WHERE o.user_id = r.user_id AND o.product_id = p.product_id)
)
SELECT user_id, first_order_date,
       row_number() OVER (PARTITION BY user_id ORDER BY score DESC, buyers DESC, product_id)::INT AS rank, product_id, score
FROM scored QUALIFY rank <= 3
"""
