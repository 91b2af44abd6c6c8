"""How much of a campaign's result is chance: intervals from redrawn users.

A redraw takes as many of a campaign's users as it has, at random and with
replacement, each with their orders. The middle 95 % of the measures of many
redraws are the interval.

Users are dealt into blocks of limited size, so a campaign with a third of all
users is redrawn by many tasks. How many users a redraw takes from each block is
settled by halving: a random number, fixed by the campaign and the half, splits
the draws between two halves of the blocks until one is left. Every task
follows the halves that hold its own block and so agrees with the others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.marketing import line_profit, signup_value, window_orders
from tillroll.plans.storage import checkpointed
from tillroll.sources.tables import ShopTables, shop_tables

REDRAWS = 2_000
BLOCK_USERS = 1_024


def user_outcomes(t: ShopTables, days: int = 30) -> DataFrame:
    """Per user of a campaign: whether they ordered in the sign-up window, and the gross profit of those orders in hundredths."""
    lines = t.order_items.join(window_orders(t, days).select("order_id", "user_id"), "order_id").join(t.products.select("product_id", "cost"), "product_id", "left")
    profit = lines.groupBy("user_id").agg((F.sum(line_profit()) * 100).cast("bigint").alias("profit"))
    users = signup_value(t, days).select("user_id", "campaign_id", (F.col("orders_count") > 0).cast("int").alias("converted"))
    return users.join(profit, "user_id", "left").select("user_id", "campaign_id", "converted", F.coalesce("profit", F.lit(0)).alias("profit"))


def draws_for_block(campaign: int, block: int, sizes: np.ndarray, redraws: int) -> np.ndarray:
    """How many users each redraw of a campaign takes from its ``block``; over all blocks as many as there are users."""
    low, high, draws = 0, len(sizes), np.full(redraws, sizes.sum())
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([campaign % (1 << 64), low, high])
        left = rng.binomial(draws, sizes[low:middle].sum() / max(1, sizes[low:high].sum()))
        low, high, draws = (low, middle, left) if block < middle else (middle, high, draws - left)
    return draws


def redrawn_sums(outcomes: DataFrame, redraws: int, block_users: int) -> DataFrame:
    """``campaign_id``, ``redraw``, and the ``converted`` users and ``profit`` of each redraw."""
    users = outcomes.groupBy("campaign_id").agg(F.ceil(F.count(F.lit(1)) / block_users).alias("blocks"))
    dealt = outcomes.join(users, "campaign_id").withColumn("block", F.pmod(F.xxhash64("user_id"), "blocks"))
    sizes = dealt.groupBy("campaign_id", "blocks", "block").agg(F.count(F.lit(1)).alias("n")).groupBy("campaign_id", "blocks").agg(
        F.map_from_entries(F.collect_list(F.struct("block", "n"))).alias("held")
    )
    every = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1), lambda b: F.coalesce(F.try_element_at("held", b), F.lit(0)))
    sizes = sizes.select("campaign_id", every.alias("sizes"))

    def redraw(rows: pa.Table, of: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return pa.table({"campaign_id": pa.array([], pa.int64()), "converted": pa.array([], pa.list_(pa.int64())), "profit": pa.array([], pa.list_(pa.int64()))})
        rows = rows.sort_by("user_id")
        campaign, block, n = rows["campaign_id"][0].as_py(), rows["block"][0].as_py(), rows.num_rows
        draws = draws_for_block(campaign, block, of["sizes"][0].values.to_numpy(), redraws)
        times = np.random.default_rng([campaign % (1 << 64), block]).multinomial(draws, np.full(n, 1 / n))
        sums = {name: pa.array([times @ rows[name].to_numpy().astype(np.int64)], pa.list_(pa.int64())) for name in ("converted", "profit")}
        return pa.table({"campaign_id": [campaign], **sums})

    sizes = checkpointed(dealt.select("campaign_id", "block").distinct().join(sizes, "campaign_id"))
    blocks = dealt.groupBy("campaign_id", "block").cogroup(sizes.groupBy("campaign_id", "block")).applyInArrow(redraw, "campaign_id long, converted array<long>, profit array<long>")
    each = blocks.select("campaign_id", F.posexplode(F.arrays_zip("converted", "profit")).alias("redraw", "sums"))
    return each.groupBy("campaign_id", "redraw").agg(F.sum("sums.converted").alias("converted"), F.sum("sums.profit").alias("profit"))


def campaign_confidence_intervals(spark: SparkSession, source, redraws: int = REDRAWS, block_users: int = BLOCK_USERS) -> DataFrame:
    """Thirty-day conversion and return of each campaign with users, each with a 95 % interval.

    The return is NULL, with its bounds, if nothing was spent. Redraws are fixed
    by campaign and user ids, so the same input gives the same intervals.
    """
    t = shop_tables(spark, source)
    campaigns = t.campaigns.select("campaign_id", "campaign_name", F.when(F.col("spent") > 0, (F.col("spent") * 100).cast("double")).alias("spent"))
    outcomes = user_outcomes(t).join(campaigns.select("campaign_id"), "campaign_id")
    totals = outcomes.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("users"), F.sum("converted").alias("converted"), F.sum("profit").alias("profit"))
    sorted_sums = lambda name: F.array_sort(F.collect_list(name))
    sums = redrawn_sums(outcomes, redraws, block_users).groupBy("campaign_id").agg(sorted_sums("converted").alias("conversions"), sorted_sums("profit").alias("profits"))
    low, high = redraws // 40, redraws - redraws // 40 + 1
    conversion = lambda n: F.lit(100.0) * n / F.col("users")
    romi = lambda profit: (profit - F.col("spent")) / F.col("spent")
    return campaigns.join(totals, "campaign_id").join(sums, "campaign_id").select(
        "campaign_id", "campaign_name", "users",
        conversion(F.col("converted")).alias("conversion_pct"),
        conversion(F.element_at("conversions", low)).alias("conversion_low"), conversion(F.element_at("conversions", high)).alias("conversion_high"),
        romi(F.col("profit")).alias("romi"), romi(F.element_at("profits", low)).alias("romi_low"), romi(F.element_at("profits", high)).alias("romi_high"),
    )
