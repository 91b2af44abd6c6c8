"""Data quality: rule-violation counts and row-level quarantine labels.

The counts make dirty input visible before reports run; the labels split a
raw table into clean rows and quarantined rows with the first rule they
break. References ("is this id known?") are checked per distinct id, so an
account with a tenth of all rows is looked up once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.plans.storage import checkpointed
from tillroll.sources.tables import ShopTables

STANDARD_STATUSES = ("completed", "pending", "cancelled", "refunded")


def _known(keys: DataFrame, key: str, flag: str) -> DataFrame:
    return keys.select(key).distinct().withColumn(flag, F.lit(True))


def _unknown_rows(rows: DataFrame, key: str, known: DataFrame) -> DataFrame:
    """One row: how many ``rows`` have a non-null ``key`` that ``known`` lacks."""
    per_key = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.join(known, key, "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"))


def with_known_users(rows: DataFrame, users: DataFrame) -> DataFrame:
    """``rows`` with ``user_unknown``, which is true (else NULL) where the non-null user_id is not in ``users``.

    The unknown ids are stored first. They are unique and few, and joining
    them leaves adaptive execution free to split the rows of a heavy user.
    """
    ids = rows.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    unknown = checkpointed(ids.join(users.select("user_id"), "user_id", "left_anti")).withColumn("user_unknown", F.lit(True))
    return rows.join(unknown, "user_id", "left")


def _rows(table: str, counts: dict[str, F.Column]) -> F.Column:
    return F.inline(
        F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("check_name"),
                     c.cast("bigint").alias("violations"))
            for name, c in counts.items()
        ])
    )


def violation_counts(t: ShopTables) -> DataFrame:
    """One row per (table_name, check_name) with the number of rows that break the rule."""
    orders = t.orders.agg(
        _rows("shop_orders", {
            "null_user": F.count_if(F.col("user_id").isNull()),
            "null_order_date": F.count_if(F.col("order_date").isNull()),
            "null_timestamp": F.count_if(F.col("order_timestamp").isNull()),
            "null_amount": F.count_if(F.col("total_amount").isNull()),
            "nonstandard_status": F.count_if(~F.coalesce(F.col("status").isin(*STANDARD_STATUSES), F.lit(False))),
        })
    ).unionByName(
        _unknown_rows(t.orders, "user_id", t.users).select(_rows("shop_orders", {"unknown_user": F.col("n")}))
    )
    items = (
        t.order_items.join(_known(t.orders, "order_id", "order_known"), "order_id", "left")
        .join(_known(t.products, "product_id", "product_known"), "product_id", "left")
    )
    copies = t.order_items.groupBy("order_id", "product_id", "quantity", "total_price").agg(
        F.count(F.lit(1)).alias("copies")
    )
    item_rows = items.agg(
        _rows("order_items", {
            "unknown_order": F.count_if(F.col("order_known").isNull()),
            "unknown_product": F.count_if(F.col("product_known").isNull()),
            "null_quantity": F.count_if(F.col("quantity").isNull()),
            "null_price": F.count_if(F.col("total_price").isNull()),
        })
    ).unionByName(
        copies.agg(_rows("order_items", {"repeated_row": F.coalesce(F.sum(F.col("copies") - 1), F.lit(0))}))
    )
    users = t.users.join(_known(t.campaigns, "campaign_id", "campaign_known"), "campaign_id", "left").agg(
        _rows("shop_users", {
            "null_registration_date": F.count_if(F.col("registration_date").isNull()),
            "unknown_campaign": F.count_if(F.col("campaign_id").isNotNull() & F.col("campaign_known").isNull()),
        })
    )
    products = t.products.agg(
        _rows("products", {
            "null_cost": F.count_if(F.col("cost").isNull()),
            "null_category": F.count_if(F.col("category").isNull()),
        })
    )
    per_session = t.sessions.groupBy("session_id").agg(F.count(F.lit(1)).alias("versions"))
    sessions = t.sessions.agg(
        _rows("user_sessions", {
            "nonpositive_duration": F.count_if(~F.coalesce(F.col("session_duration_minutes") > 0, F.lit(False))),
            "null_device": F.count_if(F.col("device_type").isNull()),
        })
    ).unionByName(
        _unknown_rows(t.sessions, "user_id", t.users).select(_rows("user_sessions", {"unknown_user": F.col("n")}))
    ).unionByName(
        per_session.agg(_rows("user_sessions", {"repeated_session_id": F.coalesce(F.sum(F.col("versions") - 1), F.lit(0))}))
    )
    campaigns = t.campaigns.agg(_rows("campaigns", {"null_spent": F.count_if(F.col("spent").isNull())}))
    return orders.unionByName(item_rows).unionByName(users).unionByName(products).unionByName(
        sessions
    ).unionByName(campaigns)


def label_orders(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Orders with ``reason``: null_user, unknown_user, null_order_date or 'clean'."""
    flagged = with_known_users(orders, users)
    reason = (
        F.when(F.col("user_id").isNull(), "null_user")
        .when(F.col("user_unknown"), "unknown_user")
        .when(F.col("order_date").isNull(), "null_order_date")
        .otherwise("clean")
    )
    return flagged.withColumn("reason", reason).drop("user_unknown")


def label_order_items(items_with_ids: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with ``reason``: unknown_order, unknown_product, repeated_row or 'clean'.

    Of identical lines the stored-first copy stays clean. The keeper of each
    group of copies is found with a partial aggregate and re-attached by its
    unique row id, so a line repeated millions of times causes no skewed join.
    """
    row_id = F.struct("row_file", "row_index")
    keepers = items_with_ids.groupBy("order_id", "product_id", "quantity", "total_price").agg(
        F.min(row_id).alias("keeper")
    ).select(F.col("keeper.row_file").alias("row_file"), F.col("keeper.row_index").alias("row_index"),
             F.lit(True).alias("is_keeper"))
    flagged = (
        items_with_ids.join(_known(orders, "order_id", "order_known"), "order_id", "left")
        .join(_known(products, "product_id", "product_known"), "product_id", "left")
        .join(keepers, ["row_file", "row_index"], "left")
    )
    reason = (
        F.when(F.col("order_known").isNull(), "unknown_order")
        .when(F.col("product_known").isNull(), "unknown_product")
        .when(F.col("is_keeper").isNull(), "repeated_row")
        .otherwise("clean")
    )
    return flagged.withColumn("reason", reason).select(
        "order_id", "product_id", "quantity", "total_price", "reason"
    )


def label_sessions(sessions_with_ids: DataFrame, users: DataFrame) -> DataFrame:
    """Session rows with ``reason``: unknown_user, superseded or 'clean'.

    The surviving version of a session has the largest duration, then the
    largest page count (NULL lowest); among identical versions one stored
    copy survives.
    """
    versions = Window.partitionBy("session_id").orderBy(
        *[F.desc_nulls_last(c) for c in ("session_duration_minutes", "pages_viewed", "row_file", "row_index")]
    )
    ranked = sessions_with_ids.withColumn("version", F.row_number().over(versions))
    flagged = with_known_users(ranked, users)
    reason = (
        F.when(F.col("user_unknown"), "unknown_user").when(F.col("version") > 1, "superseded").otherwise("clean")
    )
    return flagged.withColumn("reason", reason).select(
        "session_id", "user_id", "session_start", "device_type", "session_duration_minutes", "pages_viewed", "reason"
    )
