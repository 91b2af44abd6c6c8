"""tillroll: e-commerce analytics on Spark.

Marketing economics, engagement, monetization, cohort retention and
recency-frequency-monetary segmentation computed from six shop tables
(campaigns, shop_users, shop_orders, order_items, products, user_sessions)
with built-in Spark expressions and exact decimal money.

Every public query takes ``(spark, source, **params)`` where ``source`` is the
folder that holds ``<table>.parquet`` for each table (a file or a folder of
Parquet files), or an already loaded :class:`tillroll.sources.ShopTables`.
"""

from tillroll.sources.tables import ShopTables, shop_tables

__all__ = ["ShopTables", "shop_tables"]
