"""Plan shape: no Python UDFs, no cartesian products, pushed filters and pruned scans."""

import contextlib
import io

import pytest

from registry import PURE
from tillroll.operators import  visits
QUERIES = {
    **{name: query for name, (query, _) in PURE.items()},
}


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, data_dir, name):
    text = plan(QUERIES[name](spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name}: {bad}"


def test_status_filter_reaches_the_scan(spark, data_dir):
    text = plan(QUERIES["monthly_revenue"](spark, f"{data_dir}/sf0.001"))
    assert "EqualTo(status,completed)" in text


def test_session_scan_reads_only_needed_columns(spark, data_dir):
    text = plan(QUERIES["sticky_factor"](spark, f"{data_dir}/sf0.001"))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas and all("device_type" not in s and "pages_viewed" not in s for s in schemas)
