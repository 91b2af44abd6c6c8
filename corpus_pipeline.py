"""From raw documents to training tokens, stage by stage.

Each stage takes the documents that the one before it left and writes what it
keeps. A run that was stopped is taken up after its last finished stage.

Stages keep all rows they have no reason to drop: null and empty texts are
judged like others, repeated rows count as copies, and an empty table stays
empty. Ties are decided by hashes of id and text, so a rerun decides alike.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontamination, mixing, near_dedup, quality, token_files
from tillroll.plans.storage import children, exists, input_fingerprint, publish, work_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scored = quality.score_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return scored.where("accepted").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return near_dedup.without_near_copies(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark passages."""
    return decontamination.without_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents so that small sources gain weight, in random order."""
    return mixing.mix_sources(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Store the documents as token files and return what was stored: a row per document with its ids.

    ``docs`` is a stored table, whose order is kept: training reads the tokens in the random order of the mixture.
    """
    location = f"{work_dir(spark)}/corpus-tokens-{uuid.uuid4().hex}"
    token_files.write_token_files(docs, location, end_id=2, order=[F.col("_metadata.file_path"), F.col("_metadata.row_index")])
    return token_files.read_token_files(spark, location)


STAGES = [
    ("quality", keep_good),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_leaks),
    ("source_mixture", mix),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``.

    Results lie in a folder per state of the input files and run. Only a run
    that lacks its last stage is continued.
    """
    source = f"{sf_dir}/documents.parquet"
    folder = f"{work_dir(spark)}/corpus-{input_fingerprint(spark, [source, f'{sf_dir}/labels.parquet', f'{sf_dir}/benchmark.parquet'])}"
    runs = children(spark, folder, "run-")
    finished = [number for number in runs if exists(spark, f"{folder}/{number}/{STAGES[-1][0]}")]
    current = f"{folder}/{runs[-1] if len(runs) > len(finished) else f'run-{len(runs):04d}'}"
    docs = spark.read.parquet(source)
    for name, stage in STAGES:
        place = f"{current}/{name}"
        docs = spark.read.parquet(place if exists(spark, place) else publish(stage(spark, docs, sf_dir), place))
    return docs
