"""Personal data in texts: direct identifiers, and terms that give their owners away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by their form. Removing them
isn't enough where other words of a text point to the same person. How much a term reveals about an
identifier is estimated from the corpus: with IC the information of the identifier, -log2 P(identifier), and PMI
the information that the term shares with it, log2 P(identifier | term) / P(identifier), a term *discloses*
PMI / IC of it. It is 1 for a term that is only used with the identifier. In texts that hold the
identifier, terms that disclose ``GENERALISE`` or more become a word for their kind, and
terms that disclose ``REMOVE`` or more go.

Terms are runs of letters, marks and digits in lower case. An identifier that stands in fewer than
``LEAST_TEXTS`` different texts, or a term that is seen with it in fewer, gives no evidence and discloses nothing; exact copies of a text
are one text here, but count as documents in the probabilities. Identifiers that always occur
together are treated as one. A term that is too frequent to disclose any identifier is left out before terms and
identifiers of a text are paired.

Defined results: a null or empty text has no spans; repeated rows each get the same result; an empty
table stays empty. Positions count code points, from 0, ends exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.columns import stored

GENERALISE = 0.9
REMOVE = 0.99
LEAST_TEXTS = 3

# Leftmost, longest matches. A match starts where a run of its characters starts, or at the end of the
# match before, and runs are never given back: a long run without a match is read once.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "term")
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_TERM = r"[\p{L}\p{M}\p{N}]+"
_BETWEEN = r"[^\p{L}\p{M}\p{N}]+"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: Column, value: Column) -> Column:
    return (F.when(kind == "ip", value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}\z"))
            .when(kind == "card", F.expr("luhn_check(regexp_replace(value, '[^0-9]', ''))"))
            .when(kind == "phone", F.length(_digits(value)).between(8, 15)).otherwise(True))


def _located(texts: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Every match in ``texts`` (text_id, text): text_id, kind, start, end, value.

    A text is split at its matches; the lengths before a match add up to its position.
    """
    parts = F.array(*[F.struct(F.lit(kind).alias("kind"), F.when(F.col("text").rlike(p), F.arrays_zip(
        F.split("text", p, -1).alias("before"), F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias("value"))).alias("parts"))
        for kind, p in patterns.items()])
    pieces = texts.select("text_id", F.explode(parts).alias("p")).select("text_id", "p.kind", F.posexplode("p.parts").alias("at", "part"))
    light = pieces.where("part.value IS NOT NULL").select(
        "text_id", "kind", "at", "part.value", F.length("part.value").alias("long"), F.length("part.before").alias("before"))
    end = F.sum(F.col("before") + F.col("long")).over(Window.partitionBy("text_id", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    return light.withColumn("end", end).select("text_id", "kind", (F.col("end") - F.col("long")).alias("start"), "end", "value")


def _text_id(text: Column) -> Column:
    return F.unhex(F.md5(text.cast("binary")))


def _holders(docs: DataFrame) -> DataFrame:
    """Different texts with something in the form of an identifier: text_id, text, copies."""
    text = F.col("text")
    formed = (text.contains("@") & text.rlike(PATTERNS["email"])) | (text.contains("+") & text.rlike(PATTERNS["phone"])) \
        | text.rlike(PATTERNS["ip"]) | text.rlike(PATTERNS["card"])
    return docs.where(formed).groupBy(_text_id(text).alias("text_id")).agg(F.any_value("text").alias("text"), F.count(F.lit(1)).alias("copies"))


def _protected(identifiers: DataFrame, texts: DataFrame, documents: int) -> DataFrame:
    """The recurring identifiers of each text: text_id, copies, entity, information and the most documents of a disclosing term."""
    entity = F.concat_ws(":", "kind", F.when(F.col("kind").isin("card", "phone"), _digits(F.col("value"))).otherwise(F.lower("value")))
    held = identifiers.select("text_id", entity.alias("entity")).distinct().join(texts.select("text_id", "copies"), "text_id")
    places = [F.bit_xor(F.xxhash64(F.lit(k), "text_id")).alias(f"places_{k}") for k in (1, 2)]
    known = held.groupBy("entity").agg(F.count(F.lit(1)).alias("texts"), F.sum("copies").alias("documents"), *places)
    alike = known.where((F.col("texts") >= LEAST_TEXTS) & (F.col("documents") < documents)).groupBy("texts", "documents", "places_1", "places_2")
    information = F.log2(F.lit(float(documents)) / F.col("documents"))
    chosen = alike.agg(F.min("entity").alias("entity")).select(
        "entity", information.alias("information"), (F.col("documents") * F.pow(F.lit(2.0), (1 - GENERALISE) * information)).alias("most"))
    return held.join(chosen, "entity")


def _disclosing(docs: DataFrame, texts: DataFrame, protected: DataFrame) -> DataFrame:
    """Terms of each text that disclose an identifier in it: text_id, term, disclosure."""
    most = protected.agg(F.max("most")).first()[0]
    if most is None:
        return protected.select("text_id", F.lit("").alias("term"), F.lit(0.0).alias("disclosure")).where("false")
    words = docs.select(F.explode(F.array_distinct(F.split(F.lower("text"), _BETWEEN))).alias("term"))
    rare = words.where("term != ''").groupBy("term").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") <= most)
    rest = F.lower("text")
    for pattern in PATTERNS.values():
        rest = F.regexp_replace(rest, pattern, " ")
    own = texts.join(protected.select("text_id").distinct(), "text_id").select("text_id", F.explode(F.array_distinct(F.split(rest, _BETWEEN))).alias("term"))
    pairs = stored(own.join(rare, "term").join(protected, "text_id").where("n <= most"), "terms-beside-identifiers")
    seen = pairs.groupBy("entity", "term").agg(
        F.count(F.lit(1)).alias("texts"), (1 + F.log2(F.sum("copies") / F.max("n")) / F.max("information")).alias("disclosure"))
    strong = seen.where((F.col("texts") >= LEAST_TEXTS) & (F.col("disclosure") >= GENERALISE)).drop("texts")
    return pairs.join(strong, ["entity", "term"]).groupBy("text_id", "term").agg(F.max("disclosure").alias("disclosure"))


def private_spans(docs: DataFrame) -> DataFrame:
    """Personal data in each different text of ``docs`` that has any: text_id, text, spans.

    ``spans`` are structs (place, start, end, kind, cut, reach, instead), in order of kind and start. A term inside an identifier isn't listed.
    ``instead`` replaces the text from ``cut``, where earlier spans end; ``reach`` is the farthest end so far.
    """
    docs = docs.select("text")
    texts = stored(_holders(docs), "texts-with-identifiers")
    formed = _located(texts, PATTERNS)
    identifiers = stored(formed.where(_valid(F.col("kind"), F.col("value"))), "identifiers")
    protected = stored(_protected(identifiers, texts, docs.count()), "protected-identifiers")
    terms = stored(_disclosing(docs, texts, protected), "disclosing-terms")
    words = _located(texts.join(terms.select("text_id").distinct(), "text_id"), {"term": _TERM}).withColumn("term", F.lower("value"))
    kind = F.when(F.col("value").rlike("^[0-9]+$"), "[NUMBER]").otherwise("[WORD]")
    spans = identifiers.withColumn("instead", F.concat(F.lit("["), F.upper("kind"), F.lit("]"))).drop("value").unionByName(
        words.join(terms, ["text_id", "term"]).withColumn("instead", F.when(F.col("disclosure") >= REMOVE, "").otherwise(kind)).drop("value", "term", "disclosure"))
    before = Window.partitionBy("text_id").orderBy("start", F.col("kind") == "term", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("past", F.coalesce(F.max("end").over(before), F.lit(0))).where("kind != 'term' OR past <= start")
    place = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind"))
    listed = F.struct(place.alias("place"), "start", "end", "kind", F.greatest("start", "past").alias("cut"), F.greatest("end", "past").alias("reach"), "instead")
    return spans.groupBy("text_id").agg(F.array_sort(F.collect_list(listed)).alias("spans")).join(texts.select("text_id", "text"), "text_id")


def sanitised(docs: DataFrame) -> DataFrame:
    """``docs`` with identifiers and disclosing terms of ``text`` replaced or removed; all columns stay."""
    found = private_spans(docs)
    spans = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["cut"], s["end"], s["reach"], s["instead"])))
    pieces = F.transform("in_order", lambda s, i: F.concat(
        F.substring(F.col("text"), F.coalesce(F.get("in_order", i - 1)["reach"], F.lit(0)) + 1, s["cut"] - F.coalesce(F.get("in_order", i - 1)["reach"], F.lit(0))),
        F.when(s["cut"] < s["end"], s["instead"]).otherwise("")))
    tail = F.expr("substring(text, element_at(in_order, -1).reach + 1)")
    clean = found.withColumn("in_order", spans).select("text_id", F.concat(F.array_join(pieces, ""), tail).alias("clean_text"))
    joined = docs.join(clean, _text_id(docs["text"]) == clean["text_id"], "left")
    return joined.select(*[F.coalesce(clean["clean_text"], docs[c]).alias(c) if c == "text" else docs[c] for c in docs.columns])


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind))


def _listing(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of identifiers by kind, a digest of their places, and all spans as text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    spans = F.col("spans")
    result = private_spans(docs).select("text_id", *[_count(spans, k).alias(f"n_{k}") for k in PATTERNS],
                                        F.sha2(_listing(F.filter(spans, lambda s: s["kind"] != "term")), 256).alias("base_sha256"), _listing(spans).alias("spans"))
    found = docs.select("doc_id", _text_id(F.col("text")).alias("text_id")).join(stored(result, "personal-data"), "text_id", "left")
    return found.select("doc_id", *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in PATTERNS],
                        F.coalesce("base_sha256", F.sha2(F.lit(""), 256)).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"))
