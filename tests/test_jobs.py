"""Writing jobs: resume after a stop, idempotent reruns, schema and key checks."""

import os
import shutil
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from shop import D, money, order, write_shop
from tillroll.operators import cleaning, kpis, marketing
from tillroll.plans import jobs, storage
from tillroll.plans.incremental import DailyKpiStore
from tillroll.sources.tables import TABLE_SCHEMAS, SchemaMismatch, ShopTables, read_table, read_table_with_row_ids, shop_tables


def test_refresh_keeps_finished_reports_and_follows_the_input(spark, tmp_path):
    day = D(2024, 1, 10)
    src = write_shop(spark, tmp_path / "src", campaigns=[(1, "a", money(10))], shop_users=[(1, day, 1)],
                     shop_orders=[order(1, 1, day, 5)])
    out = tmp_path / "reports"
    first = {r.report_name: r.row_count for r in jobs.refresh_all_reports(spark, src, str(out)).collect()}
    assert len(first) == 13
    for name, report in jobs.REPORTS.items():
        assert first[name] == report(spark, src).count(), name

    # A stop leaves reports unwritten: they are computed again, finished ones are not.
    (inputs,) = out.iterdir()
    shutil.rmtree(inputs / "campaign_ltv")
    times = {p.name: p.stat().st_mtime_ns for p in inputs.iterdir() if not p.name.startswith("_")}
    again = {r.report_name: r.row_count for r in jobs.refresh_all_reports(spark, src, str(out)).collect()}
    assert again == first
    assert times == {p.name: p.stat().st_mtime_ns for p in inputs.iterdir() if p.name in times}

    users = spark.createDataFrame([(2, day, 2)], "user_id bigint, registration_date date, campaign_id bigint")
    users.write.mode("append").parquet(f"{src}/shop_users.parquet")
    campaigns = spark.createDataFrame([(2, "b", money(1))], "campaign_id bigint, campaign_name string, spent decimal(18,2)")
    campaigns.write.mode("append").parquet(f"{src}/campaigns.parquet")
    changed = {r.report_name: r.row_count for r in jobs.refresh_all_reports(spark, src, str(out)).collect()}
    assert first["campaign_ltv"] == 1 and changed["campaign_ltv"] == 2


def test_session_merge_is_idempotent(spark, data_dir, tmp_path):
    src = f"{data_dir}/odd"
    first = jobs.session_dedup_merge(spark, src, str(tmp_path)).collect()
    second = jobs.session_dedup_merge(spark, src, str(tmp_path)).collect()
    assert_same_rows(first, second)
    table = storage.KeyedTable(spark, f"{tmp_path}/table", ["session_id"])
    assert table.committed_batches() == [0]
    assert len(first) == shop_tables(spark, src).sessions.select("session_id").distinct().count()


def test_incremental_store_matches_full_recompute(spark, data_dir, tmp_path):
    src = f"{data_dir}/odd"
    t = shop_tables(spark, src)
    orders = read_table_with_row_ids(spark, src, "shop_orders")
    sessions = read_table_with_row_ids(spark, src, "user_sessions")
    n_o, n_s = orders.count(), sessions.count()

    def part(df, n, i, k=3):
        return df.where((F.col("row_index") >= i * n // k) & (F.col("row_index") < (i + 1) * n // k))

    store = DailyKpiStore(spark, str(tmp_path))
    store.load_users(t.users)
    assert store.merge(1, part(orders, n_o, 0), part(sessions, n_s, 0))
    assert not store.merge(1, part(orders, n_o, 0), part(sessions, n_s, 0))
    restarted = DailyKpiStore(spark, str(tmp_path))
    restarted.load_users(t.users)
    for i in (1, 2):
        restarted.merge(i + 1, part(orders, n_o, i), part(sessions, n_s, i))
    assert_same_rows(restarted.read().collect(), kpis.daily_kpis(spark, src).collect())
    again = DailyKpiStore(spark, str(tmp_path))
    again.merge(4, part(orders, n_o, 2), part(sessions, n_s, 2))
    assert_same_rows(again.read().collect(), kpis.daily_kpis(spark, src).collect())


def test_quarantine_keeps_every_row(spark, data_dir, tmp_path):
    src = f"{data_dir}/odd"
    out = jobs.quarantine_bad_rows(spark, src, str(tmp_path)).collect()
    t = shop_tables(spark, src)
    inputs = {"shop_orders": t.orders, "order_items": t.order_items, "user_sessions": t.sessions,
              "shop_users": t.users, "products": t.products}
    for name, df in inputs.items():
        assert sum(r.rows for r in out if r.table_name == name) == df.count(), name
    reasons = {(r.table_name, r.reason) for r in out}
    assert ("order_items", "repeated_row") in reasons and ("user_sessions", "superseded") in reasons


def test_load_rejects_mistyped_table(spark, tmp_path):
    src = write_shop(spark, tmp_path / "src")
    bad = tmp_path / "bad"
    for name in TABLE_SCHEMAS:
        if name != "shop_users":
            shutil.copytree(f"{src}/{name}.parquet", bad / f"{name}.parquet")
    spark.createDataFrame([(1, "2024-01-01", None)], "user_id bigint, registration_date string, campaign_id bigint") \
        .write.parquet(str(bad / "shop_users.parquet"))
    with pytest.raises(SchemaMismatch):
        jobs.load_shop_model(spark, str(bad), str(tmp_path / "out"))


def test_load_rejects_repeated_keys(spark, tmp_path):
    src = write_shop(spark, tmp_path / "src", shop_users=[(1, D(2024, 1, 1), None), (1, D(2024, 1, 2), None)])
    with pytest.raises(jobs.KeyViolation):
        jobs.load_shop_model(spark, src, str(tmp_path / "out"))


def test_load_writes_rows_unchanged(spark, data_dir, tmp_path):
    src = f"{data_dir}/odd"
    counts = {r.table_name: r.row_count for r in jobs.load_shop_model(spark, src, str(tmp_path)).collect()}
    for name, df in shop_tables(spark, src).by_name().items():
        assert counts[name] == df.count()
        written = spark.read.parquet(str(tmp_path / f"{name}.parquet"))
        assert written.exceptAll(df).count() == 0 and df.exceptAll(written).count() == 0


def test_loaded_model_is_a_source_and_reloads_in_place(spark, data_dir, tmp_path):
    src = f"{data_dir}/sf0.001"
    for _ in range(2):
        jobs.load_shop_model(spark, src, str(tmp_path))
    assert_same_rows(marketing.campaign_scorecard(spark, str(tmp_path)).collect(), marketing.campaign_scorecard(spark, src).collect())


@pytest.mark.parametrize("columns", ["product_id, category", "product_id, category, cost, 1 AS extra",
                                     "product_id, category, CAST(cost AS double) AS cost"])
def test_load_rejects_one_differing_file(spark, tmp_path, columns):
    src = write_shop(spark, tmp_path / "src", products=[(1, "a", money(2))])
    products = spark.createDataFrame([(2, "b", money(3))], "product_id bigint, category string, cost decimal(18,2)")
    products.selectExpr(*columns.split(", ")).write.mode("append").parquet(f"{src}/products.parquet")
    with pytest.raises(SchemaMismatch):
        jobs.load_shop_model(spark, src, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_in_parallel_runs_every_task_and_raises_the_failure():
    assert storage.in_parallel({"a": lambda: 1, "b": lambda: 2}) == {"a": 1, "b": 2}
    ran = []

    def fail():
        raise ValueError("boom")

    with pytest.raises(ValueError, match="boom"):
        storage.in_parallel({"bad": fail, "good": lambda: ran.append(1)})
    assert ran == [1]


def test_checkpointed_keeps_rows_and_cuts_lineage(spark):
    df = spark.range(10).join(spark.range(5), "id").withColumn("twice", F.col("id") * 2)
    stored = storage.checkpointed(df)
    assert sorted(tuple(r) for r in stored.collect()) == sorted(tuple(r) for r in df.collect())
    assert "Join" not in stored._jdf.queryExecution().analyzed().toString()


def test_clean_model_is_a_source_and_a_rerun_replaces_it(spark, data_dir, tmp_path):
    src = f"{data_dir}/odd"
    effect = jobs.clean_model_refresh(spark, src, str(tmp_path)).collect()
    assert_same_rows(jobs.clean_model_refresh(spark, src, str(tmp_path)).collect(), effect)
    raw, clean = shop_tables(spark, src), shop_tables(spark, f"{tmp_path}/model")
    for name, rows in raw.by_name().items():
        removed = spark.read.parquet(f"{tmp_path}/removed/{name}")
        assert clean.table(name).count() + removed.count() == rows.count(), name
        assert removed.where("reason is null").isEmpty()
    assert {r[0] for r in spark.read.parquet(f"{tmp_path}/removed/user_sessions").select("reason").distinct().collect()} == {"unknown_user", "superseded"}
    for name, report in jobs.REPORTS.items():
        assert_same_rows(spark.read.parquet(f"{tmp_path}/reports/{name}").collect(), report(spark, f"{tmp_path}/model").collect(), name)


def test_the_rows_that_a_task_cleans_do_not_grow_with_the_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "TASK_ROWS", 100, raising=False)
    n = spark.range(5000)
    known = shop_tables(spark, write_shop(spark, tmp_path / "src", shop_users=[(1, D(2024, 1, 1), None)], products=[(1, "c", money(1))]))
    sessions = n.selectExpr("id AS session_id", "1L AS user_id", "TIMESTAMP_NTZ'2024-01-01' AS session_start", "'mobile' AS device_type", "1 AS session_duration_minutes", "1 AS pages_viewed")
    lines = n.selectExpr("id AS order_id", "1L AS product_id", "1 AS quantity", "CAST(1 AS DECIMAL(18,2)) AS total_price")
    t = ShopTables(spark, frames={**known.by_name(), "user_sessions": sessions, "order_items": lines})
    for split in (cleaning.split_sessions(t), cleaning.split_order_items(t, n.selectExpr("id AS order_id"))):
        found = split.where("reason = 'clean'").groupBy(F.spark_partition_id()).count().collect()
        assert sum(r["count"] for r in found) == 5000 and max(r["count"] for r in found) <= 300


def test_offers_for_known_and_unknown_baskets(spark, tmp_path):
    day = D(2024, 1, 20)
    products = [(p, "c", money(1)) for p in range(1, 7)]
    # Users 1-3 buy products 1 and 2, user 1 also 3; user 7 bought product 1 only, user 8 nothing known.
    orders = [order(u, u, day, 5) for u in (1, 2, 3)] + [order(7, 7, D(2024, 1, 12), 5), order(8, 8, D(2024, 1, 13), 5)]
    items = [(u, p, 1, money(5)) for u in (1, 2, 3) for p in (1, 2)] + [(1, 3, 1, money(5)), (7, 1, 2, money(5)), (7, 1, 2, money(5)), (8, 99, 1, money(5))]
    src = write_shop(spark, tmp_path / "src", products=products, shop_orders=orders, order_items=items)
    rows = jobs.second_purchase_offers(spark, src, location=str(tmp_path / "out")).collect()
    assert sorted((r.user_id, r.rank, r.product_id, r.score) for r in rows) == [
        (7, 1, 2, 3), (7, 2, 3, 1), (7, 3, 4, 0), (8, 1, 1, 0), (8, 2, 2, 0), (8, 3, 3, 0)]
    assert jobs.second_purchase_offers(spark, write_shop(spark, tmp_path / "none"), location=str(tmp_path / "empty")).collect() == []
