"""Which categories buyers move on to in later purchases."""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.exact import percent
from tillroll.operators.orders import completed_buyer_orders
from tillroll.sources.tables import ShopTables, shop_tables

SEQUENCES_SCHEMA = "categories ARRAY<STRING>, buyers BIGINT, share_pct DECIMAL(38,2)"


def purchase_histories(t: ShopTables) -> DataFrame:
    """Per buyer, the sets of categories bought on each date, in order of the dates: ``user_id``, ``history``."""
    lines = t.order_items.select("order_id", "product_id").join(t.products.where("category IS NOT NULL").select("product_id", "category"), "product_id")
    bought = lines.join(completed_buyer_orders(t).select("order_id", "user_id", "order_date"), "order_id")
    days = bought.groupBy("user_id", "order_date").agg(F.collect_set("category").alias("bought"))
    in_order = F.sort_array(F.collect_list(F.struct("order_date", "bought")))
    return days.groupBy("user_id").agg(in_order["bought"].alias("history"))


def category_sequences(spark: SparkSession, source: str, min_share: str = "0.02") -> DataFrame:
    """Sequences of two or more categories that at least ``min_share`` of all buyers follow.

    A buyer follows a sequence by buying its categories in that order, each on
    a later date than the one before; other purchases may lie between.
    """
    histories = purchase_histories(shop_tables(spark, source)).select("history").persist()
    buyers = histories.count()
    if buyers == 0:
        return spark.createDataFrame([], SEQUENCES_SCHEMA)
    # Half a buyer below the least count, so that no rounding of the share moves the limit.
    least = max(1, int((Decimal(min_share) * buyers).to_integral_value(ROUND_CEILING)))
    miner = PrefixSpan(minSupport=(least - 0.5) / buyers, maxPatternLength=2**31 - 1, sequenceCol="history")
    found = miner.findFrequentSequentialPatterns(histories)
    # A pattern may also ask for several categories on one date; those are no plain sequences.
    plain = found.where((F.size("sequence") >= 2) & F.forall("sequence", lambda day: F.size(day) == 1))
    return plain.select(F.flatten("sequence").alias("categories"), F.col("freq").alias("buyers"), percent(F.col("freq"), F.lit(buyers), 2).alias("share_pct"))
