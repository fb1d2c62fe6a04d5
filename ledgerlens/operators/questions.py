"""Logged questions: keyword tagging, batch answering and a learned metric classifier.

Answering the question log: a tagged question can only filter on region (one of five fixed
values) and group by quarter, so one cube over (region, quarter) holds every possible answer.
That cube is restricted to the five taggable regions plus the all-regions subtotal, so it has at
most 6 x (quarters + 1) x 7 rows whatever the data size, and is broadcast to the questions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.text import (
    REGION_KEYWORDS,
    lowered_question,
    tag_by_quarter,
    tag_metric,
    tag_region,
)
from ledgerlens.model import METRIC_NAMES
from ledgerlens.operators.governed import metric_cube

ALL = "\u0000all"
NULL_KEY = "\u0000null"


def tagged(questions: DataFrame) -> DataFrame:
    """Add ``metric``, ``region`` and ``by_quarter`` from the keyword rules."""
    q = lowered_question("question")
    return (questions.withColumn("_q", q).withColumn("metric", tag_metric(F.col("_q")))
            .withColumn("region", tag_region(F.col("_q"))).withColumn("by_quarter", tag_by_quarter(F.col("_q")))
            .drop("_q"))


def answer_questions(fact: DataFrame, questions: DataFrame) -> DataFrame:
    """Each tagged question's metric, within its region if tagged, by quarter if asked.

    One row per quarter occurring (null kept) or one ungrouped row; ``no_data`` when no fact row
    passes. Columns: question_id, metric, region, by_quarter, status, quarter, value.
    """
    regions = [v for _, v in REGION_KEYWORDS]
    cube = metric_cube(fact, ["region", "quarter"]).where(
        F.col("region_total") | F.col("region").isin(*regions))
    long = cube.unpivot(["region", "quarter", "region_total", "quarter_total"], list(METRIC_NAMES), "metric", "value")
    keyed = long.select(
        "metric",
        F.when(F.col("region_total"), F.lit(ALL)).otherwise(F.coalesce("region", F.lit(NULL_KEY))).alias("_rk"),
        (~F.col("quarter_total")).alias("_grouped"),
        F.col("quarter").alias("_quarter"), F.col("value").alias("_value"), F.lit(True).alias("_hit"))
    t = tagged(questions).select("question_id", "metric", "region", "by_quarter")
    joined = t.join(
        F.broadcast(keyed),
        (t["metric"] == keyed["metric"]) & (F.coalesce(t["region"], F.lit(ALL)) == keyed["_rk"])
        & (t["by_quarter"] == keyed["_grouped"]),
        "left")
    hit = F.col("_hit").isNotNull()
    return joined.select(
        "question_id", t["metric"], "region", "by_quarter",
        F.when(hit, F.lit("ok")).otherwise(F.lit("no_data")).alias("status"),
        F.when(hit & F.col("by_quarter"), F.col("_quarter")).alias("quarter"),
        F.when(hit, F.col("_value")).alias("value"))


def question_audit(answers: DataFrame) -> DataFrame:
    """One audit row per question: what was tagged, the status and the number of result rows."""
    return answers.groupBy("question_id").agg(
        F.first("metric").alias("metric"), F.first("region").alias("region"),
        F.first("by_quarter").alias("by_quarter"), F.first("status").alias("status"),
        F.count_if(F.col("status") == "ok").alias("result_rows"))


def question_charts(answers: DataFrame) -> DataFrame:
    """Chart series per answered question: a line over quarter, else one bar."""
    ok = answers.where(F.col("status") == "ok")
    pos = F.row_number().over(Window.partitionBy("question_id").orderBy(F.asc_nulls_last("quarter"))) - 1
    return ok.select(
        "question_id",
        F.when(F.col("by_quarter"), F.lit("line")).otherwise(F.lit("bar")).alias("kind"),
        F.initcap(F.regexp_replace("metric", "_", " ")).alias("title"),
        F.when(F.col("by_quarter"), F.col("quarter").cast("string")).otherwise(pos.cast("string")).alias("x"),
        F.col("value").alias("y"))


def _text_normalizer():
    """NFKC, lower case and collapsed white space, so full-width and odd spacing read alike."""

    def normalize(s):
        import re as _re
        import unicodedata as _ud

        def one(v):
            if v is None:
                return ""
            return _re.sub(r"\s+", " ", _ud.normalize("NFKC", v).lower()).strip()

        return s.map(one)

    return F.pandas_udf(normalize, "string")


def metric_classifier(questions: DataFrame, holdout_mod: int = 5) -> DataFrame:
    """Learn the meant metric from analyst-reviewed questions and predict it for every question.

    Training rows: reviewed questions whose ``question_id mod holdout_mod`` is not 0; the rest
    are held out. The model is multinomial naive Bayes over hashed word uni- and bigrams, fitted
    in one pass. Texts are normalised and scored once per *distinct* question and joined back,
    so equal questions get equal predictions. Columns: question_id, predicted_metric, in_holdout.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, StringIndexer, VectorAssembler

    norm = _text_normalizer()
    raw = questions.select(F.coalesce("question", F.lit("")).alias("_raw"), "question_id", "question",
                           "reviewed_metric").withColumn("in_holdout", (F.col("question_id") % holdout_mod) == 0)
    texts = raw.select("_raw").distinct().withColumn("text", norm(F.col("_raw")))
    q = raw.join(texts, "_raw")
    train = q.where(F.col("question").isNotNull() & F.col("reviewed_metric").isNotNull() & ~F.col("in_holdout")) \
        .select("text", F.col("reviewed_metric").alias("label_text"))
    stages = [
        StringIndexer(inputCol="label_text", outputCol="label", handleInvalid="keep"),
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", minTokenLength=1),
        NGram(n=2, inputCol="words", outputCol="bigrams"),
        HashingTF(inputCol="words", outputCol="tf1", numFeatures=1 << 16),
        HashingTF(inputCol="bigrams", outputCol="tf2", numFeatures=1 << 16),
        VectorAssembler(inputCols=["tf1", "tf2"], outputCol="features"),
        NaiveBayes(modelType="multinomial", smoothing=0.5),
    ]
    model = Pipeline(stages=stages).fit(train)
    labels = model.stages[0].labels
    scored = model.transform(texts)
    scored = IndexToString(inputCol="prediction", outputCol="predicted_metric", labels=labels).transform(scored)
    preds = scored.select("_raw", "predicted_metric")
    return raw.join(preds, "_raw", "left").select("question_id", "predicted_metric", "in_holdout")
