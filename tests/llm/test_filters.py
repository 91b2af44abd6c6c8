"""The key filter: what it lets through, and what building it costs the driver."""

import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm.filters import key_filter, passes


def test_a_filter_of_many_keys_passes_them_and_takes_little_driver_memory(spark):
    keys = spark.range(400_000).select(F.xxhash64("id").alias("key"))
    hashes = lambda start, end: np.array([r.key for r in spark.range(start, end).select(F.xxhash64("id").alias("key")).collect()]).view(np.uint64)
    tracemalloc.start()
    words = key_filter(keys).value
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert passes(words, hashes(0, 20_000)).all() and passes(words, hashes(1_000_000, 1_020_000)).mean() < 0.05
    assert peak < 8 * words.nbytes


def test_a_filter_without_keys_passes_nothing(spark):
    words = key_filter(spark.range(0)).value
    assert not passes(words, np.arange(1000, dtype=np.uint64) << np.uint64(50)).any()
