"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, decides on all of them, and is written as
Parquet before the next one reads it, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import language, mixing, packing, repeats, similar
from ledgerlens.llm.columns import stored

#: A document stays if its language is at least this likely.
LEAST_LANGUAGE_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a recognisable language; the others (no letters, no text, no clear answer) go."""
    judged = language.predict(docs, language.fit(docs))
    return judged.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select(docs.columns)


def one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest id; repeated rows become one."""
    groups = similar.similar_documents(docs)
    others = stored(groups.where("doc_id != component_id").select("doc_id").distinct(), "near-duplicates")
    return docs.join(others, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of earlier ones; those with nothing left go."""
    left = repeats.remove_repeats(docs, as_text=True).where("n_removed = 0 OR trim(kept) != ''")
    return left.withColumn("text", F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))).withColumn(
        "n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def target_mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated and shuffled so that each source has its target weight."""
    return mixing.mix(docs).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and where they lie in sequences of 1,024 tokens."""
    return packing.pack(packing.token_pieces(docs, packing.default_tokenizer()), packing.blocks_for(docs))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_similar),
    ("repeated passages", without_repeats),
    ("mixture", target_mixture),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``; returns the packed sequences."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "corpus-" + name.replace(" ", "-"))
    return docs
