"""Exact de-duplication of documents as they arrive.

A stream over the document folder keeps, for every distinct text ever seen,
its digest, the id of the document that stays and where that document's
content is stored. The state lies on disk (RocksDB), never expires and is a
plain keyed aggregate, so thousands of copies of one text are combined before
they are shuffled. New files only touch the digests they contain.

A digest is a hint, not a proof: wherever it repeats, the full texts are
compared, and texts that differ are grouped by content instead.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.filters import likely_rows
from tillroll.plans.storage import KeyedTable, checkpointed, is_dir, work_dir
from tillroll.streaming.streams import stream_session

_PLACE = ("file", "row")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _with_digest(docs: DataFrame, id_col: str, text_col: str, digest: Callable[[Column], Column]) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("id"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"), text.alias("text")).withColumn("digest", digest(F.col("text")))


def _groups(rows: DataFrame, key: str) -> DataFrame:
    """Per value of ``key`` the row that stays, which has the largest id, and the number of rows."""
    return rows.groupBy(key).agg(F.max(F.struct("id", *_PLACE)).alias("stays"), F.count(F.lit(1)).alias("size"))


def update_digests(spark: SparkSession, path: str, location: str, id_col: str = "doc_id", text_col: str = "text", digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Bring the digest table at ``location`` up to date with the Parquet documents at ``path`` and return it.

    Files that an earlier call has read are not read again; after a failure
    the stream resumes at its last finished batch.
    """
    session = stream_session(spark)
    reader = session.readStream.schema(spark.read.parquet(path).schema)
    if not is_dir(spark, path):
        folder, name = path.rsplit("/", 1)
        reader, path = reader.option("pathGlobFilter", name), folder
    table = KeyedTable(session, f"{location}/digests", ["digest"])
    changed = _groups(_with_digest(reader.parquet(path), id_col, text_col, digest), "digest")
    stream = changed.writeStream.outputMode("update").option("checkpointLocation", f"{location}/stream").trigger(availableNow=True)
    stream.foreachBatch(lambda batch, number: table.write_batch(batch, number)).start().awaitTermination()
    return KeyedTable(spark, f"{location}/digests", ["digest"]).read("digest binary, stays struct<id: long, file: string, row: long>, size long")


def group_copies(spark: SparkSession, path: str, location: str, id_col: str = "doc_id", text_col: str = "text", digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per stored document: ``id_col``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when all their bytes are; null counts as empty. The
    document with the largest id stays; among rows that repeat that id, the
    one stored last, so exactly one row of a group is kept. A null id loses
    against any other. An empty table gives an empty result.
    """
    known = update_digests(spark, path, location, id_col, text_col, digest)
    rows = _with_digest(spark.read.parquet(path), id_col, text_col, digest)

    repeated = known.where("size > 1")
    # Equal texts are combined before they are shuffled, however many copies there are.
    texts = likely_rows(rows.select("digest", "text"), "digest", repeated.select("digest")).groupBy("digest", "text").count()
    mixed = checkpointed(texts.groupBy("digest").count().where("count > 1").select("digest"))

    def result(some: DataFrame, groups: DataFrame, key: str) -> DataFrame:
        stays = F.struct("id", *_PLACE).eqNullSafe(F.col("stays"))
        return some.join(groups, key).select(F.col("id").alias(id_col), F.col("stays.id").alias("keep_id"), F.col("size").alias("group_size"), stays.alias("kept"), "text_sha256")

    rows = rows.withColumn("text_sha256", F.sha2("text", 256))
    if mixed.isEmpty():
        return result(rows, known, "digest")
    by_text = rows.join(mixed, "digest", "left_semi")
    return result(rows.join(mixed, "digest", "left_anti"), known, "digest").unionByName(result(by_text, _groups(by_text, "text"), "text"))


def document_copies(spark: SparkSession, source: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return group_copies(spark, f"{source}/documents.parquet", f"{work_dir(spark)}/document-copies-{uuid.uuid4().hex}")
