"""Document quality by co-training of two classifiers.

One classifier sees the words of a text, the other facts about the page:
language, source, length and layout. Either labels the documents it is surest
about for the other, over a few rounds, so that few labels suffice. It labels
good and bad ones in the proportion of the given labels; else a source without
labels would seem bad as soon as only its bad documents are easy to tell.
A small regression on labelled documents that neither was fitted on then
weighs both views into one calibrated probability.

Every document takes part in the exchange and is scored; only the rows that a
single fit gets are limited.
"""

from __future__ import annotations

import uuid

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.storage import checkpointed, work_dir

VIEWS = ("text", "page")
#: The words are few and chosen; the weights of the views are fitted on few documents.
_PENALTY = {"_text": 1e-6, "_page": 1e-4, "_both": 1e-3}
_FACTS = ["_lang", "_source", "_length", "_lines", "_signs", "_variety", "_word_length", "_capitals"]


def _bucket(value: Column, width: float) -> Column:
    return F.coalesce(F.floor(value / width).cast("string"), F.lit("none"))


def _with_words(docs: DataFrame, text_col: str) -> DataFrame:
    return docs.withColumn("_words", F.regexp_extract_all(F.lower(F.coalesce(text_col, F.lit(""))), F.lit(r"([\p{L}\p{N}]+)"), 1))


def _telling_words(sample: DataFrame, significance: float) -> CountVectorizerModel:
    """A vectorizer for the words whose share differs between good and bad documents.

    The measure is the log-likelihood ratio of a word's occurrence in documents
    and their label; it leaves out the many words that a classifier would
    otherwise fit by chance.
    """
    labelled = sample.where("_good is not null")
    total, good = labelled.agg(F.count(F.lit(1)), F.sum("_good")).first()
    counts = labelled.select(F.explode(F.array_distinct("_words")).alias("word"), "_good").groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.sum("_good").alias("g"))

    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    n, g = F.col("n"), F.col("g")
    cells = [(g, n * good), (n - g, n * (total - good)), (good - g, (total - n) * good), (total - good - n + g, (total - n) * (total - good))]
    ratio = 2 * sum(part(seen, expected / total) for seen, expected in cells)
    words = [row.word for row in counts.where(ratio >= significance).select("word").orderBy("word").collect()]
    # A blank is no word; it keeps the vocabulary from being empty.
    return CountVectorizerModel.from_vocabulary([" ", *words], inputCol="_words", outputCol="_text").setBinary(True)


def _featured(words: DataFrame, vectorizer: CountVectorizerModel, text_col: str, lang_col: str, source_col: str) -> DataFrame:
    """The feature vectors ``_text`` and ``_page`` instead of the column ``_words``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    n = F.size("_words")
    dense = F.length(F.translate(text, " \n\t\r", ""))
    spelled = F.length(F.array_join("_words", ""))
    facts = words.withColumns({
        "_lang": F.coalesce(F.col(lang_col), F.lit("none")),
        "_source": F.coalesce(F.col(source_col), F.lit("none")),
        "_length": _bucket(F.log2(F.length(text) + 1), 1),
        "_lines": _bucket(F.log2((F.length(text) + 1) / (F.length(text) - F.length(F.translate(text, "\n", "")) + 1)), 1),
        "_signs": _bucket(F.try_divide(dense - spelled, dense), 0.05),
        "_variety": _bucket(F.try_divide(F.size(F.array_distinct("_words")), F.sqrt(n)), 2),
        "_word_length": _bucket(F.try_divide(spelled, n), 1),
        "_capitals": (text == F.upper(text)).cast("string"),
    })
    facts = vectorizer.transform(facts)
    return FeatureHasher(inputCols=_FACTS, outputCol="_page", numFeatures=1 << 12).transform(facts).drop("_words", *_FACTS)


def _odds(scored: DataFrame, model: LogisticRegressionModel, name: str) -> DataFrame:
    """Add the log odds that ``model`` gives as column ``name``."""
    model = model.setRawPredictionCol("_raw").setProbabilityCol("").setPredictionCol("")
    return model.transform(scored).withColumn(name, vector_to_array("_raw")[1]).drop("_raw")


def _fit(rows: DataFrame, label: Column, features: str) -> LogisticRegressionModel:
    known = rows.select(label.cast("double").alias("label"), features).where("label is not null")
    return LogisticRegression(featuresCol=features, regParam=_PENALTY[features], maxIter=40, standardization=False).fit(known)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    rounds: int = 2,
    exchanged: float = 0.05,
    significance: float = 20.0,
    max_labelled: int = 30_000,
    max_exchanged: int = 3_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """``docs`` with the columns ``quality_text``, ``quality_page`` (log odds per view), ``quality_score`` and ``accepted``.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; a document is good
    if its quality is 1 and it is not toxic. Labels with a null are not used
    unless the other value already makes the document bad; of repeated labels
    the worst counts. In every round both views judge all unlabelled documents,
    and the surest share ``exchanged`` of them is exchanged. A fit gets about
    ``max_labelled`` labelled and ``max_exchanged`` exchanged documents at
    most, chosen by a hash. If the labels do not hold both good and bad
    documents there is nothing to learn: all documents are accepted with score
    1. Null and empty texts are scored like others. Columns of ``docs`` that
    have the names of the new ones are replaced.
    """
    spark, kept = docs.sparkSession, [c for c in docs.columns if c not in ("quality_text", "quality_page", "quality_score", "accepted")]
    columns = [docs[name] for name in (id_col, text_col, lang_col, source_col)]
    rows = docs.select(F.xxhash64(*columns).alias("_key"), *(column.alias(name) for column, name in zip(columns, ("_id", "text", "lang", "source"), strict=True)))
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    known = labels.select(F.col("doc_id").alias("_id"), good.cast("int").alias("_good")).where("_id is not null and _good is not null")
    known = checkpointed(known.groupBy("_id").agg(F.min("_good").alias("_good")))
    chance = lambda id_, purpose: F.shiftrightunsigned(F.xxhash64(id_, F.lit(purpose)), 11) * F.lit(2.0**-53)
    known = known.withColumn("_fit", chance("_id", "sample") < max_labelled / max(1, known.count())).withColumn("_aside", chance("_id", "calibration") < 0.2)

    folder = f"{work_dir(spark)}/quality-{uuid.uuid4().hex}"
    # The labels to learn from are few whatever the corpus, so they go to the texts.
    rows.join(F.broadcast(known.where("_fit")), "_id").write.parquet(f"{folder}/sample")
    sample = _with_words(spark.read.parquet(f"{folder}/sample"), "text")
    if sample.groupBy("_good", "_aside").count().count() < 4:
        return docs.select(*kept, *(F.lit(None).cast("double").alias(f"quality_{view}") for view in VIEWS), F.lit(1.0).alias("quality_score"), F.lit(True).alias("accepted"))
    vectorizer = _telling_words(sample.where("not _aside"), significance)

    # Texts are read once more; from then on the views work on short vectors.
    vectors = _featured(_with_words(rows, "text"), vectorizer, "text", "lang", "source").select("_key", "_id", "_text", "_page")
    vectors.join(known, "_id", "left").drop("_id").write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")
    labelled = checkpointed(vectors.where("_fit"))
    fitting, aside, unlabelled = labelled.where("not _aside"), labelled.where("_aside"), vectors.where("_good is null")
    share_good, n_unlabelled = fitting.agg(F.avg("_good")).first()[0], unlabelled.count()
    models = {view: _fit(fitting, F.col("_good"), f"_{view}") for view in VIEWS}
    for _ in range(rounds if n_unlabelled else 0):
        told = unlabelled
        for view in VIEWS:
            # A trace of chance parts documents about which a view says the same.
            told = _odds(told, models[view], f"_says_{view}").withColumn(f"_says_{view}", F.col(f"_says_{view}") + chance("_key", view) * 1e-6)
        # Good and bad ones in the proportion of the given labels.
        ends = [exchanged * (1 - share_good), 1 - exchanged * share_good]
        bounds = told.approxQuantile([f"_says_{view}" for view in VIEWS], ends, 0.001)
        guesses = {view: F.when(F.col(f"_says_{view}") <= low, 0).when(F.col(f"_says_{view}") >= high, 1) for view, (low, high) in zip(VIEWS, bounds, strict=True)}
        told = told.select("_key", "_text", "_page", *(guess.alias(f"_from_{view}") for view, guess in guesses.items()))
        some = chance("_key", "exchange") < max_exchanged / max(1.0, exchanged * n_unlabelled)
        told = checkpointed(told.where(some & F.coalesce(*(f"_from_{view}" for view in VIEWS)).isNotNull()))
        given = lambda view, other: fitting.select("_good", f"_{view}").union(told.select(f"_from_{other}", f"_{view}"))
        models = {view: _fit(given(view, other), F.col("_good"), f"_{view}") for view, other in zip(VIEWS, VIEWS[::-1], strict=True)}

    def views(of: DataFrame) -> DataFrame:
        for view in VIEWS:
            of = _odds(of, models[view], f"quality_{view}")
        return of

    both = VectorAssembler(inputCols=["quality_text", "quality_page"], outputCol="_both").transform(views(aside))
    weigh = _fit(both, F.col("_good"), "_both")
    odds = F.lit(float(weigh.intercept)) + sum(F.col(f"quality_{view}") * float(w) for view, w in zip(VIEWS, weigh.coefficients, strict=True))
    scores = views(vectors).groupBy("_key").agg(*(F.min(f"quality_{view}").alias(f"quality_{view}") for view in VIEWS))
    scores = scores.withColumn("quality_score", 1 / (1 + F.exp(-odds))).withColumn("accepted", F.col("quality_score") >= 0.5)
    joined = docs.join(scores, F.xxhash64(*columns) == scores["_key"])
    return joined.select(*(docs[c] for c in kept), *(scores[c] for c in ("quality_text", "quality_page", "quality_score", "accepted")))


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to train on."""
    scored = score_quality(spark.read.parquet(f"{source}/documents.parquet"), spark.read.parquet(f"{source}/labels.parquet"))
    return scored.select("doc_id", "quality_text", "quality_page", "quality_score", "accepted")
