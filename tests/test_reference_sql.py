"""Every query with reference SQL returns the same rows as DuckDB over the same tables.

Run on the smallest generated scale and on the copy with NULLs, repeated rows
and repeated keys.
"""

import pytest

from compare import assert_same_rows
from registry import PURE, WRITING
from shop import duck

DATASETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    return folder, duck(folder)


@pytest.mark.parametrize("name", sorted(PURE))
def test_query_matches_reference_sql(spark, dataset, name):
    folder, con = dataset
    query, sql = PURE[name]
    assert_same_rows(query(spark, folder).collect(), con.execute(sql).fetchall(), name)


@pytest.mark.parametrize("name", sorted(WRITING))
def test_writing_job_matches_reference_sql(spark, dataset, tmp_path, name):
    folder, con = dataset
    job, sql = WRITING[name]
    out = job(spark, folder, location=str(tmp_path / name))
    assert_same_rows(out.collect(), con.execute(sql).fetchall(), name)
