"""Jobs that write outputs: model load, report refresh, exports, quality and merges.

Every job publishes through :mod:`tillroll.plans.storage`: an output appears
whole or not at all, and a rerun takes its place. Outputs are plain Parquet
folders that any reader can open; the model that :func:`load_shop_model`
writes is itself a ``source`` for every query. Each job returns a DataFrame
read back from what it wrote.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import anomalies, audience, cleaning, cohorts, engagement, forecast, marketing, monetization, offers, quality, segmentation, visits
from tillroll.operators.orders import analysis_date, completed, completed_buyer_orders
from tillroll.plans.storage import (
    KeyedTable,
    checkpointed,
    exists,
    in_parallel,
    input_fingerprint,
    output_root,
    publish,
)
from tillroll.sources.tables import (
    TABLE_KEYS,
    TABLE_SCHEMAS,
    ShopTables,
    check_files,
    read_table,
    read_table_with_row_ids,
    shop_tables,
    table_path,
)
from tillroll.operators.sessions import SESSION_DEDUP_MERGE_SQL, session_survivor

# The thirteen shop reports, by output name.
REPORTS: dict[str, Callable[[SparkSession, object], DataFrame]] = {
    "campaign_cac": marketing.campaign_cac,
    "campaign_ltv": marketing.campaign_ltv,
    "campaign_romi": marketing.campaign_romi,
    "campaign_conversion": marketing.campaign_conversion,
    "sticky_factor": engagement.sticky_factor,
    "device_engagement": engagement.device_engagement,
    "monthly_arpu": monetization.monthly_arpu,
    "category_metrics": monetization.category_metrics,
    "device_monetization": monetization.device_monetization,
    "repeat_purchase_rate": monetization.repeat_purchase_rate,
    "purchase_time_patterns": monetization.purchase_time_patterns,
    "cohort_report": cohorts.cohort_report,
    "segment_summary": segmentation.segment_summary,
}


class KeyViolation(ValueError):
    """A key column holds NULLs or repeated values."""


def _counts(spark: SparkSession, outputs: dict[str, str], label: str) -> DataFrame:
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias(label), "row_count"
        )
        for name, path in outputs.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_shop_model(spark: SparkSession, source: str, location: str | None = None) -> DataFrame:
    """Read the six tables with declared schemas, check keys, write typed model tables, count rows.

    A schema mismatch in any file or a NULL or repeated key fails the job
    before anything is written. Rows are written exactly as read, to
    ``<location>/<table>.parquet``, so ``location`` serves as the ``source``
    of every query.
    """
    root = output_root(spark, "model", source, location)
    tables = {name: read_table(spark, source, name) for name in TABLE_SCHEMAS}
    in_parallel({name: (lambda name=name: check_files(spark, source, name)) for name in TABLE_SCHEMAS})

    def check(name: str, key: str):
        return lambda: tables[name].agg(
            F.count(F.lit(1)).alias("rows"), F.count(key).alias("filled"), F.count_distinct(key).alias("distinct")
        ).first()

    checks = in_parallel({name: check(name, key) for name, key in TABLE_KEYS.items()})
    for name, key in TABLE_KEYS.items():
        row = checks[name]
        if not (row["rows"] == row["filled"] == row["distinct"]):
            raise KeyViolation(
                f"{name}.{key}: {row['rows'] - row['filled']} NULL keys, "
                f"{row['filled'] - row['distinct']} repeated keys"
            )
    written = in_parallel(
        {name: (lambda df=df, name=name: publish(df, table_path(root, name))) for name, df in tables.items()}
    )
    return _counts(spark, written, "table_name")


def refresh_all_reports(spark: SparkSession, source: str, location: str | None = None) -> DataFrame:
    """Compute the thirteen reports and write each to its own output, resuming after a stop.

    Outputs belong to one state of the input, told by its files' names, sizes
    and times: a rerun over the same files keeps finished reports, and new or
    changed files give new reports. Returns (report_name, row_count) of the
    written outputs.
    """
    files = input_fingerprint(spark, [table_path(source, name) for name in TABLE_SCHEMAS])
    root = f"{output_root(spark, 'reports', source, location)}/input-{files}"
    return _counts(spark, _write_reports(shop_tables(spark, source), root, resume=True), "report_name")


def _write_reports(t: ShopTables, root: str, resume: bool) -> dict[str, str]:
    """Write each report to its folder under ``root``, or only the missing ones to ``resume``; returns the folders by name."""

    def refresh(name: str, report: Callable[[SparkSession, object], DataFrame]):
        def run() -> str:
            folder = f"{root}/{name}"
            return folder if resume and exists(t.spark, folder) else publish(report(t.spark, t), folder)

        return run

    return in_parallel({name: refresh(name, report) for name, report in REPORTS.items()})


def clean_model_refresh(spark: SparkSession, source: str, location: str | None = None) -> DataFrame:
    """Clean the shop tables, run all thirteen reports on the clean model, and compare monthly key figures.

    Writes the six clean tables to ``model``, which is a ``source`` for every
    query; the removed rows with their reasons to ``removed``; the reports to
    ``reports``; and the comparison, which is returned, to ``effect``. A rerun
    replaces them all.
    """
    root = output_root(spark, "clean_model", source, location)
    raw = shop_tables(spark, source)

    def write(name: str, rows: DataFrame):
        def run() -> None:
            split = checkpointed(rows)
            publish(split.where("reason != 'clean'"), f"{root}/removed/{name}")
            publish(split.where("reason = 'clean'").drop("reason"), table_path(f"{root}/model", name))

        return run

    in_parallel({name: write(name, rows) for name, rows in cleaning.split_model(raw).items()})
    clean = shop_tables(spark, f"{root}/model")
    _write_reports(clean, f"{root}/reports", resume=False)
    return spark.read.parquet(publish(cleaning.cleaning_effect(raw, clean), f"{root}/effect"))


def data_quality_report(spark: SparkSession, source: str, location: str | None = None) -> DataFrame:
    """Count rule violations per table and check, write them as a table and return it."""
    root = output_root(spark, "data_quality", source, location)
    path = publish(quality.violation_counts(shop_tables(spark, source)), f"{root}/violations")
    return spark.read.parquet(path)


def quarantine_bad_rows(spark: SparkSession, source: str, location: str | None = None) -> DataFrame:
    """Split each raw table into clean and quarantined rows (with a reason) and write both.

    Each table is written once, partitioned by ``reason``: the ``reason=clean``
    folder is the clean table, every other folder holds quarantined rows.
    Returns rows per (table_name, reason); clean plus quarantined equals input.
    """
    root = output_root(spark, "quarantine", source, location)
    t = shop_tables(spark, source)
    labelled = {
        "shop_orders": quality.label_orders(t.orders, t.users),
        "order_items": quality.label_order_items(
            read_table_with_row_ids(spark, source, "order_items"), t.orders, t.products
        ),
        "user_sessions": quality.label_sessions(read_table_with_row_ids(spark, source, "user_sessions"), t.users),
        "shop_users": t.users.withColumn("reason", F.lit("clean")),
        "products": t.products.withColumn("reason", F.lit("clean")),
    }
    written = in_parallel({
        name: (lambda df=df, name=name: publish(df, f"{root}/{name}", partition_by=["reason"]))
        for name, df in labelled.items()
    })
    parts = [
        spark.read.parquet(path).groupBy("reason").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "reason", "rows"
        )
        for name, path in written.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def session_dedup_merge(spark: SparkSession, source: str, location: str | None = None) -> DataFrame:
    """Upsert session rows into a session table keyed by session_id; idempotent on re-run.

    Incoming rows compete with the stored version of the same sessions; only
    sessions whose surviving version changed are written as a new batch.
    """
    root = output_root(spark, "session_table", source, location)
    table = KeyedTable(spark, f"{root}/table", ["session_id"])
    schema = TABLE_SCHEMAS["user_sessions"]
    incoming = shop_tables(spark, source).sessions
    current = table.read(schema)
    if current is None:
        changed = session_survivor(incoming)
    else:
        touched = current.join(incoming.select("session_id").distinct(), "session_id", "left_semi")
        merged = session_survivor(touched.unionByName(incoming)).alias("merged")
        stored = current.alias("stored")
        same = None
        for c in current.columns:
            test = F.col(f"merged.{c}").eqNullSafe(F.col(f"stored.{c}"))
            same = test if same is None else same & test
        changed = merged.join(stored, same, "left_anti")
    changed = checkpointed(changed)
    if not changed.isEmpty():
        table.write_batch(changed, table.next_batch_id())
        if current is not None:
            table.compact(schema)
    return table.read(schema)


def _segments_for_export(spark: SparkSession, source, as_of: dt.date | None):
    t = shop_tables(spark, source)
    day = as_of if as_of is not None else analysis_date(t)
    return t, day


def segment_membership_export(
    spark: SparkSession, source: str, as_of: dt.date | None = None, location: str | None = None
) -> DataFrame:
    """Write each segment's users to its own folder for campaign targeting.

    Output: ``<root>/as_of=<date>/segment=<name>/``. A rerun for the same date
    replaces the earlier export.
    """
    t, day = _segments_for_export(spark, source, as_of)
    rows = segmentation.segments_at(t, day).select("user_id", "segment", "recency_days", "frequency", "monetary")
    folder = f"{output_root(spark, 'segment_export', source, location)}/as_of={day}"
    return spark.read.parquet(publish(rows, folder, partition_by=["segment"])).select("user_id", "segment", "recency_days", "frequency", "monetary")


def segment_history(spark: SparkSession, source: str, location: str | None = None) -> DataFrame:
    """Keep every user's segment over time, as of the last day of each month with completed orders.

    Each month's segments are stored once, in a folder that also names a digest
    of the rows they were drawn from. A later run adds new months and repeats
    only those that late orders, sessions or registrations have changed. The
    periods drawn from them are published as ``history`` and returned.
    """
    root = output_root(spark, "segment_history", source, location)
    t = shop_tables(spark, source)
    first, last = completed(t).agg(F.min("order_date"), F.max("order_date")).first()
    day, digests, stored = first, segmentation.input_digests(t), []
    while day is not None and (day := (day.replace(day=1) + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1)) <= last:
        folder = f"{root}/snapshots/{day}-{digests(day)}"
        if not exists(spark, folder):
            publish(segmentation.segments_at(t, day).select("user_id", "segment", F.lit(day).alias("snapshot")), folder)
        stored.append(folder)
        day += dt.timedelta(days=1)
    schema = "user_id BIGINT, segment STRING, snapshot DATE"
    snapshots = spark.read.schema(schema).parquet(*stored) if stored else spark.createDataFrame([], schema)
    return spark.read.parquet(publish(segmentation.validity_periods(snapshots), f"{root}/history"))


def second_purchase_offers(spark: SparkSession, source: str, as_of: dt.date | None = None, location: str | None = None) -> DataFrame:
    """Write the mailing list for the week after a first purchase: three products for each recipient.

    Recipients bought for the first time seven to ten days before ``as_of``
    (default: the latest completed order date) and not again since. A rerun for
    the same date replaces the list.
    """
    t = shop_tables(spark, source)
    day = as_of if as_of is not None else completed_buyer_orders(t).agg(F.max("order_date")).first()[0]
    rows = spark.createDataFrame([], offers.OFFERS_SCHEMA) if day is None else offers.second_purchase_list(t, day)
    return spark.read.parquet(publish(rows, f"{output_root(spark, 'second_purchase_offers', source, location)}/as_of={day}"))


def user_value_forecast(spark: SparkSession, source: str, as_of: dt.date | None = None, location: str | None = None) -> DataFrame:
    """Forecast each user's ninety-day revenue, so that young campaigns can be judged.

    Writes the forecast per user (``users``, returned) and per campaign
    (``campaigns``), and its error on users that it did not learn from
    (``errors``). A rerun for the same date replaces them.
    """
    t = shop_tables(spark, source)
    day = as_of if as_of is not None else analysis_date(t)
    root = f"{output_root(spark, 'user_value_forecast', source, location)}/as_of={day}"
    users = spark.read.parquet(publish(forecast.value_forecast(t, day), f"{root}/users"))
    publish(forecast.campaign_forecast(users), f"{root}/campaigns")
    publish(forecast.forecast_errors(users), f"{root}/errors")
    return users


def automated_accounts(spark: SparkSession, source: str, location: str | None = None) -> DataFrame:
    """Find accounts driven by software, and write the engagement report with and without them.

    Writes ``accounts``, which is returned, and ``device_engagement`` with a
    folder for all accounts and one for people only. A rerun replaces them.
    """
    root = output_root(spark, "automated_accounts", source, location)
    t = shop_tables(spark, source)
    accounts = spark.read.parquet(publish(anomalies.scored_accounts(t), f"{root}/accounts"))
    people = t.sessions.join(accounts.where("automated").select("user_id"), "user_id", "left_anti").select(*t.sessions.columns)
    without = ShopTables(spark, frames={**t.by_name(), "user_sessions": people})
    for name, tables in (("all_accounts", t), ("people_only", without)):
        publish(engagement.device_engagement(spark, tables), f"{root}/device_engagement/{name}")
    return accounts


def audience_overlap(spark: SparkSession, source: str, location: str | None = None) -> DataFrame:
    """Users active in either and in both of each two months, from stored daily summaries.

    Writes ``days``, a summary of active users per date, and ``signups``, one
    of the users registered on each date; ``audience.shared_users`` answers
    any other period or cohort from them.
    """
    t, root = shop_tables(spark, source), output_root(spark, "audience_overlap", source, location)
    publish(audience.signup_summaries(t.users), f"{root}/signups")
    return audience.month_overlaps(spark.read.parquet(publish(audience.daily_summaries(t.sessions), f"{root}/days")))


def add_to_audience(sessions: DataFrame, location: str) -> DataFrame:
    """Merge new ``sessions`` into the daily summaries that ``audience_overlap`` wrote to ``location``; returns them."""
    spark, days = sessions.sparkSession, f"{location.rstrip('/')}/days"
    merged = audience.with_new_summaries(spark.read.parquet(days), audience.daily_summaries(sessions))
    return spark.read.parquet(publish(merged, days))


def site_visits(spark: SparkSession, source: str, location: str | None = None) -> DataFrame:
    """Write the visits found in the site tracker's events, the basis for funnels and attribution, and return them."""
    return spark.read.parquet(publish(visits.visits(shop_tables(spark, source)), f"{output_root(spark, 'site_visits', source, location)}/visits"))


def reactivation_targets(
    spark: SparkSession, source: str, as_of: dt.date | None = None, location: str | None = None
) -> DataFrame:
    """Write the win-back list (inactive and regular users with value and campaign) and return it."""
    t, day = _segments_for_export(spark, source, as_of)
    folder = f"{output_root(spark, 'reactivation', source, location)}/as_of={day}"
    return spark.read.parquet(publish(segmentation.reactivation_list(t, day), folder))


# --- reference SQL (DuckDB) ----------------------------------------------------

LOAD_SHOP_MODEL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in TABLE_SCHEMAS
)


DATA_QUALITY_REPORT_SQL = """
WITH o AS (
  SELECT o.*, u.user_id IS NOT NULL AS known FROM shop_orders o
  LEFT JOIN (SELECT DISTINCT user_id FROM shop_users) u ON u.user_id = o.user_id
), i AS (
  SELECT i.*, o.order_id IS NOT NULL AS order_known, p.product_id IS NOT NULL AS product_known
  FROM order_items i
  LEFT JOIN (SELECT DISTINCT order_id FROM shop_orders) o ON o.order_id = i.order_id
  LEFT JOIN (SELECT DISTINCT product_id FROM products) p ON p.product_id = i.product_id
), s AS (
  SELECT s.*, u.user_id IS NOT NULL AS known FROM user_sessions s
  LEFT JOIN (SELECT DISTINCT user_id FROM shop_users) u ON u.user_id = s.user_id
), u AS (
  SELECT u.*, c.campaign_id IS NOT NULL AS known FROM shop_users u
  LEFT JOIN (SELECT DISTINCT campaign_id FROM campaigns) c ON c.campaign_id = u.campaign_id
)
SELECT 'shop_orders' AS table_name, 'null_user' AS check_name, count(*) FILTER (WHERE user_id IS NULL) AS violations FROM o
UNION ALL SELECT 'shop_orders', 'unknown_user', count(*) FILTER (WHERE user_id IS NOT NULL AND NOT known) FROM o
UNION ALL SELECT 'shop_orders', 'null_order_date', count(*) FILTER (WHERE order_date IS NULL) FROM o
UNION ALL SELECT 'shop_orders', 'null_timestamp', count(*) FILTER (WHERE order_timestamp IS NULL) FROM o
UNION ALL SELECT 'shop_orders', 'null_amount', count(*) FILTER (WHERE total_amount IS NULL) FROM o
UNION ALL SELECT 'shop_orders', 'nonstandard_status',
  count(*) FILTER (WHERE status IS NULL OR status NOT IN ('completed', 'pending', 'cancelled', 'refunded')) FROM o
UNION ALL SELECT 'order_items', 'unknown_order', count(*) FILTER (WHERE NOT order_known) FROM i
UNION ALL SELECT 'order_items', 'unknown_product', count(*) FILTER (WHERE NOT product_known) FROM i
UNION ALL SELECT 'order_items', 'null_quantity', count(*) FILTER (WHERE quantity IS NULL) FROM i
UNION ALL SELECT 'order_items', 'null_price', count(*) FILTER (WHERE total_price IS NULL) FROM i
UNION ALL SELECT 'order_items', 'repeated_row',
  (SELECT count(*) FROM order_items) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items))
UNION ALL SELECT 'shop_users', 'null_registration_date', count(*) FILTER (WHERE registration_date IS NULL) FROM u
UNION ALL SELECT 'shop_users', 'unknown_campaign', count(*) FILTER (WHERE campaign_id IS NOT NULL AND NOT known) FROM u
UNION ALL SELECT 'products', 'null_cost', count(*) FILTER (WHERE cost IS NULL) FROM products
UNION ALL SELECT 'products', 'null_category', count(*) FILTER (WHERE category IS NULL) FROM products
UNION ALL SELECT 'user_sessions', 'unknown_user', count(*) FILTER (WHERE NOT known) FROM s
UNION ALL SELECT 'user_sessions', 'repeated_session_id', count(*) - count(DISTINCT session_id) FROM s
UNION ALL SELECT 'user_sessions', 'nonpositive_duration',
  count(*) FILTER (WHERE session_duration_minutes IS NULL OR session_duration_minutes <= 0) FROM s
UNION ALL SELECT 'user_sessions', 'null_device', count(*) FILTER (WHERE device_type IS NULL) FROM s
UNION ALL SELECT 'campaigns', 'null_spent', count(*) FILTER (WHERE spent IS NULL) FROM campaigns
"""

QUARANTINE_BAD_ROWS_SQL = """
WITH users AS (SELECT DISTINCT user_id FROM shop_users),
o AS (
  SELECT CASE WHEN o.user_id IS NULL THEN 'null_user' WHEN u.user_id IS NULL THEN 'unknown_user'
              WHEN o.order_date IS NULL THEN 'null_order_date' ELSE 'clean' END AS reason
  FROM shop_orders o LEFT JOIN users u ON u.user_id = o.user_id
), i AS (
  SELECT CASE WHEN o.order_id IS NULL THEN 'unknown_order' WHEN p.product_id IS NULL THEN 'unknown_product'
              WHEN row_number() OVER (PARTITION BY i.order_id, i.product_id, i.quantity, i.total_price) > 1
              THEN 'repeated_row' ELSE 'clean' END AS reason
  FROM order_items i
  LEFT JOIN (SELECT DISTINCT order_id FROM shop_orders) o ON o.order_id = i.order_id
  LEFT JOIN (SELECT DISTINCT product_id FROM products) p ON p.product_id = i.product_id
), s AS (
  SELECT CASE WHEN u.user_id IS NULL THEN 'unknown_user'
              WHEN row_number() OVER (PARTITION BY s.session_id
                   ORDER BY s.session_duration_minutes DESC NULLS LAST, s.pages_viewed DESC NULLS LAST) > 1
              THEN 'superseded' ELSE 'clean' END AS reason
  FROM user_sessions s LEFT JOIN users u ON u.user_id = s.user_id
)
SELECT 'shop_orders' AS table_name, reason, count(*) AS rows FROM o GROUP BY reason
UNION ALL SELECT 'order_items', reason, count(*) FROM i GROUP BY reason
UNION ALL SELECT 'user_sessions', reason, count(*) FROM s GROUP BY reason
UNION ALL SELECT 'shop_users', 'clean', count(*) FROM shop_users
UNION ALL SELECT 'products', 'clean', count(*) FROM products
"""
