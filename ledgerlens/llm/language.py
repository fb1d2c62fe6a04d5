"""Language identification: multinomial naive Bayes over hashed character n-grams.

``fit`` counts, in Spark, how often each hashed n-gram occurs in the labelled texts of each
language. The model is one matrix of log probabilities, (languages x buckets) floats, whatever the
size of the corpus; it is broadcast, and ``predict`` scores whole batches of texts with numpy.

Letters are lower-cased; any run of other characters counts as one space. Defined results: a text
that is null, empty or without a letter gets ``und`` with score 0; equally likely languages go to
the first by name; a repeated row gets the same answer each time. Without labelled texts every
document is ``und``. Input columns named like the new ones are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNKNOWN = "und"
ORDERS = (1, 2, 3)
PIECE = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """``weights``: a row per language; the last column belongs to no n-gram and is zero."""

    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray


@lru_cache(maxsize=1)
def _folded() -> np.ndarray:
    """For every code point its lower-case letter, or a space."""
    out = np.full(0x110000, 32, np.uint32)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            out[code] = ord(letter.lower()[0])
    return out


def _pieces(texts: list[str | None]) -> Iterator[tuple[list[str], list[int]]]:
    """Lists of text pieces of about ``PIECE`` characters in all, with their row numbers."""
    parts, rows, size = [], [], 0
    for row, text in enumerate(texts):
        for start in range(0, len(text or ""), PIECE):
            part = text[start : start + PIECE + max(ORDERS) - 1]
            parts.append(part)
            rows.append(row)
            size += len(part)
            if size >= PIECE:
                yield parts, rows
                parts, rows, size = [], [], 0
    if parts:
        yield parts, rows


def _buckets(parts: list[str], bits: int) -> tuple[list[np.ndarray], np.ndarray]:
    """For each order the bucket of the n-gram at every position, and where each part starts."""
    codes = _folded()[np.frombuffer((" " + "  ".join(parts) + " ").encode("utf-32-le", "surrogatepass"), np.uint32)]
    starts = np.cumsum([0] + [len(p) + 2 for p in parts[:-1]])
    repeated = (codes == 32) & (np.roll(codes, 1) == 32)
    repeated[starts] = False  # each part keeps a space of its own on both sides
    kept = np.cumsum(~repeated) - 1
    starts, codes = kept[starts], codes[~repeated].astype(np.uint64)
    ends = np.append(starts[1:], len(codes))
    out, h, following = [], np.zeros(len(codes), np.uint64), np.append(codes, np.zeros(max(ORDERS), np.uint64))
    for n in range(1, max(ORDERS) + 1):
        h = h * np.uint64(0x9E3779B97F4A7C15) + following[n - 1 : n - 1 + len(codes)]
        if n in ORDERS:
            bucket = ((h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - bits)).astype(np.int32)
            if n == 1:
                bucket[codes == 32] = 1 << bits
            for back in range(1, n):
                bucket[np.maximum(ends - back, starts)] = 1 << bits  # it would run into the next part
            out.append(bucket)
    return out, starts


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", bits: int = 16, smoothing: float = 0.1) -> LanguageModel:
    """Learn from every row of ``labelled`` that has a text and a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        docs: dict[str, int] = {}
        for batch in batches:
            langs = batch.column(1).to_pylist()
            for name in set(langs):
                texts = [t for t, own in zip(batch.column(0).to_pylist(), langs) if own == name]
                docs[name] = docs.get(name, 0) + len(texts)
                total = seen.setdefault(name, np.zeros((1 << bits) + 1, np.int64))
                for parts, _ in _pieces(texts):
                    for bucket in _buckets(parts, bits)[0]:
                        total += np.bincount(bucket, minlength=(1 << bits) + 1)
        for name, total in seen.items():
            total[-1] = docs[name]
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at)), pa.array(at.astype(np.int32)), pa.array(total[at])], names=["lang", "bucket", "n"])

    rows = (labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
            .select(F.col(text).alias("text"), F.col(lang).alias("lang"))
            .mapInArrow(count, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((len(languages), (1 << bits) + 1))
    counts[np.searchsorted(languages, rows["lang"]) if languages else [], rows["bucket"]] = rows["n"]
    docs, counts = counts[:, -1].copy(), counts[:, :-1] + smoothing
    weights = np.log(counts / counts.sum(axis=1, keepdims=True))
    return LanguageModel(languages, np.log(np.maximum(docs, 1) / max(docs.sum(), 1)),
                         np.hstack([weights, np.zeros((len(languages), 1))]).astype(np.float32))


def score(texts: list[str | None], model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text, and its probability."""
    bits = (model.weights.shape[1] - 1).bit_length() - 1
    sums = np.tile(model.prior, (len(texts), 1))
    for parts, rows in _pieces(texts):
        buckets, starts = _buckets(parts, bits)
        for k, weights in enumerate(model.weights):
            each = weights[buckets[0]].astype(np.float64)
            for more in buckets[1:]:
                each += weights[more]
            np.add.at(sums[:, k], rows, np.add.reduceat(each, starts))
    known = np.array([bool(model.languages) and any(map(str.isalpha, t or "")) for t in texts], bool)
    if not known.any():
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    best = sums.argmax(axis=1)
    chance = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
    return [model.languages[b] if ok else UNKNOWN for b, ok in zip(best, known)], np.where(known, chance, 0.0)


def predict(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1); only the text is looked at."""
    docs = docs.select(*[c for c in docs.columns if c not in ("lang_pred", "score")])
    sent = docs.sparkSession.sparkContext.broadcast(model)
    position = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, chance = score(batch.column(position).to_pylist(), sent.value)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(langs, pa.string()), pa.array(chance, pa.float64())],
                                             names=[*batch.schema.names, "lang_pred", "score"])

    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return docs.mapInArrow(run, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of the documents, by id, that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit(docs.where(~held_out()))
    return predict(docs.select("doc_id", "text", held_out().alias("held_out")), model).select("doc_id", "held_out", "lang_pred", "score")
