"""Order-insensitive comparison of Spark rows with DuckDB rows."""


def _norm(v):
    return round(v, 9) if isinstance(v, float) else v


def _key(row):
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def as_bag(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def assert_same_rows(spark_rows, duck_rows, name=""):
    got, exp = as_bag(spark_rows), as_bag(duck_rows)
    if got != exp:
        only_spark = [r for r in got if r not in exp][:5]
        only_duck = [r for r in exp if r not in got][:5]
        raise AssertionError(f"{name}: {len(got)} vs {len(exp)} rows; only Spark {only_spark}; only DuckDB {only_duck}")
