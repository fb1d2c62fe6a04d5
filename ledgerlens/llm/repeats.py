"""Removing repeated passages: suffix-array deduplication of whole texts.

A byte of a document goes if it lies in a string of ``LENGTH`` bytes that also starts in a document
with a smaller id. Texts are UTF-8; matches never cross documents and are judged on the input.

Exact copies. Of equal texts only the one with the smallest id is looked at: a later copy loses everything.

How equal strings meet. Every string of ``LENGTH`` bytes has an anchor, the smallest hash among the
``GRAM``-byte strings inside it, so equal strings have equal anchors wherever they stand. Neighbouring strings mostly
share their anchor and form one segment. First, only anchors are shuffled, to find those that
occur in more than one document. Then the segments around these are reduced to distinct ones, each with the
smallest id that has it, and dealt by anchor.

How they are compared. The distinct segments of a batch are joined into one text and its
Burrows-Wheeler transform is extended backwards, breadth first: strings of length 1, 2, 3, ...
each give an interval of the suffix array, and its end is where neighbouring suffixes have just one
byte less in common. After ``LENGTH`` rounds, what has no end yet agrees on ``LENGTH`` bytes.

Defined results: null and empty texts, and texts shorter than ``LENGTH``, lose nothing; a document
without an id takes no part; rows that repeat an id don't count as smaller than each other; an exact copy of an
earlier document loses everything. Input columns named like the new ones are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.columns import discard, mixed, slices, stored, utf8

LENGTH = 50
GRAM = 16
SLICE_BYTES = 2_000_000
END = 255  # in no UTF-8 text, and after all that is


def segments(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, start, number of strings and anchor of each segment of the texts in ``data``."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none
    least = _grams(_words(data))
    have, grams = 1, length - GRAM + 1
    while 2 * have <= grams:
        least = np.minimum(least[:-have], least[have:])
        have *= 2
    if grams > have:
        least = np.minimum(least[: have - grams], least[grams - have :])
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(least)]
    inside = np.arange(len(least)) + length <= offsets[row + 1]
    new = inside.copy()
    new[1:] &= (least[1:] != least[:-1]) | (row[1:] != row[:-1]) | ~inside[:-1]
    start = np.flatnonzero(new)
    count = np.add.reduceat(inside, start) if len(start) else none
    return row[start], start - offsets[row[start]], count.astype(np.int64), least[start].view(np.int64)


def _grams(word: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from each place on, given the eight bytes from each place on."""
    return mixed(mixed(word[: len(word) - GRAM + 8]) + word[GRAM - 8 :])


def _words(data: np.ndarray) -> np.ndarray:
    word = data.astype(np.uint64)
    for have in (1, 2, 4):
        word = word[:-have] | word[have:] << np.uint64(8 * have)
    return word


def may_match(pieces: list[bytes], anchors: np.ndarray) -> np.ndarray:
    """False for segments that can't share a string with another segment of their anchor.

    Of the bytes around an anchor at least 17 on one side belong to the string: 16 of them must agree.
    """
    sizes = np.array([len(p) for p in pieces])
    word = _words(np.frombuffer(b"".join(pieces) + bytes(4 * GRAM), np.uint8))
    piece = np.repeat(np.arange(len(pieces)), sizes)
    begin, end = np.cumsum(sizes) - sizes, np.cumsum(sizes)
    at = np.flatnonzero(_grams(word)[: len(piece)].view(np.int64) == anchors[piece])
    owner, out = piece[at], np.zeros(len(pieces), bool)
    for side, near in ((-GRAM, at - GRAM >= begin[owner]), (GRAM, at + 2 * GRAM <= end[owner])):
        place, of = at[near] + side, owner[near]
        key = mixed(mixed(word[place]) + mixed(word[place + 8] ^ anchors[of].view(np.uint64)))
        _, group, count = np.unique(key, return_inverse=True, return_counts=True)
        out[of[count[group] > 1]] = True
    return out


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = utf8(batch.column(1))
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for a, b in slices(offsets, SLICE_BYTES):
            row, _, _, anchor = segments(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(ids[a:b][row])], names=["anchor", "doc_id"])


def _shared_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = utf8(batch.column(1))
        ids, lists = batch.column(0).to_numpy(), batch.column(2)
        keys = batch.column(3).to_numpy()
        for a, b in slices(offsets, SLICE_BYTES):
            own = data[offsets[a] : offsets[b]]
            row, start, count, anchor = segments(own, offsets[a : b + 1] - offsets[a])
            some = lists.slice(a, b - a)
            # A document and an anchor together make one number, to look all of them up at once.
            of = np.repeat(np.arange(b - a), some.value_lengths().to_numpy())
            shared = np.isin(mixed(anchor.view(np.uint64) + row.astype(np.uint64)), mixed(some.flatten().to_numpy().view(np.uint64) + of.astype(np.uint64)))
            row, start, count, anchor = row[shared], start[shared], count[shared], anchor[shared]
            begin = offsets[a:b][row] - offsets[a] + start
            size = count + LENGTH - 1
            at = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
            flat = own[np.repeat(begin - at[:-1], size) + np.arange(at[-1])]
            text = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(flat))])
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(ids[a:b][row]), pa.array(keys[a:b][row]), pa.array(start), text],
                                             names=["anchor", "doc_id", "text_key", "start", "segment"])


def suffix_array(text: np.ndarray, end: np.ndarray, length: int) -> np.ndarray:
    """Suffixes in order, each read up to its ``END`` (at ``end``); those that agree on ``length`` bytes in any order."""
    padded = np.append(text, np.full(8, END, np.uint8))
    left = end - np.arange(len(text))
    key = np.zeros(len(text), np.uint64)
    for k in range(8):
        key = key << np.uint64(8) | np.where(left > k, padded[k : k + len(text)], END).astype(np.uint64)
    have = 8
    while True:
        order = np.argsort(key)
        new = np.append(False, key[order][1:] != key[order][:-1])
        if have >= length or have > left.max() or new[1:].all():
            return order
        rank = np.empty(len(text), np.int64)
        rank[order] = np.cumsum(new)
        following = np.where(left >= have, rank[np.minimum(np.arange(len(text)) + have, len(text) - 1)] + 1, 0)
        key = (rank * (len(text) + 1) + following).astype(np.uint64)
        have *= 2


def common_prefix_groups(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each place in the suffix array, True where a group of suffixes that agree on ``length`` bytes begins.

    Intervals of the suffix array are extended by the byte before, one length after the other.
    """
    size = len(text)
    before = text[order - 1]  # the Burrows-Wheeler transform
    by_byte = np.argsort(before, kind="stable")
    to = np.empty(size, np.int64)
    to[by_byte] = np.arange(size)  # where the suffix one byte longer stands
    same = before[by_byte][1:] == before[by_byte][:-1]
    following, previous = np.full(size, size), np.full(size, -1)
    following[by_byte[:-1][same]] = by_byte[1:][same]
    previous[by_byte[1:][same]] = by_byte[:-1][same]
    begins = np.zeros(size + 1, bool)
    begins[0] = True
    low, high = np.array([0]), np.array([size])
    for _ in range(length):
        width = high - low
        at = np.arange(width.sum()) + np.repeat(low - np.cumsum(width) + width, width)
        at_low, at_high = np.repeat(low, width), np.repeat(high, width)
        real = before[at] != END
        low = np.sort(to[at[real & (previous[at] < at_low)]])
        high = np.sort(to[at[real & (following[at] >= at_high)]]) + 1
        new = ~begins[high]
        low, high = low[new], high[new]
        begins[high] = True
        if not len(low):
            break
    return begins[:-1]


def smallest_owner(pieces: list[bytes], owners: np.ndarray, length: int = LENGTH) -> list[np.ndarray]:
    """For each string of ``length`` bytes in each piece, the smallest owner of a piece that has it."""
    sizes = np.array([len(p) + 1 for p in pieces])
    text = np.frombuffer(b"\xff".join(pieces) + b"\xff", np.uint8)
    ends = np.cumsum(sizes) - 1
    piece = np.repeat(np.arange(len(pieces)), sizes)
    order = suffix_array(text, ends[piece], length)
    first = np.flatnonzero(common_prefix_groups(text, order, length))
    whole = ends[piece] - np.arange(len(text)) >= length
    owner = np.where(whole[order], owners[piece[order]], np.iinfo(np.int64).max)
    out = np.empty(len(text), np.int64)
    out[order] = np.repeat(np.minimum.reduceat(owner, first), np.diff(np.append(first, len(text))))
    return [out[e - s + 1 : e - length + 1] for e, s in zip(ends, sizes)]


_FOUND = "anchor long, segment_key long, parts array<struct<at: int, to: int, owner: long>>"


def _owned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of each distinct segment with the smallest id that has them. Rows come sorted by anchor."""
    def solved(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        anchor, owner = rows.column("anchor").to_numpy(), rows.column("owner").to_numpy()
        if not len(anchor):
            return
        segment = rows.column("segment").combine_chunks()
        count = pc.binary_length(segment).to_numpy() - LENGTH + 1
        new = np.append(True, anchor[1:] != anchor[:-1])
        several = np.flatnonzero(~(new & np.append(new[1:], True)))
        texts = segment.take(pa.array(several)).to_pylist()
        if len(several):
            likely = may_match(texts, anchor[several])
            several, texts = several[likely], [t for t, ok in zip(texts, likely) if ok]
        parts = np.ones(len(anchor), np.int64)
        found = []
        for row, best in zip(several, smallest_owner(texts, owner[several]) if len(several) else ()):
            cut = np.flatnonzero(np.append(True, best[1:] != best[:-1]))
            parts[row] = len(cut)
            found.append((cut, np.append(cut[1:], len(best)), best[cut]))
        at, to, who = np.zeros(parts.sum(), np.int64), np.repeat(count, parts).astype(np.int64), np.repeat(owner, parts)
        if found:
            split = np.repeat(np.isin(np.arange(len(anchor)), several), parts)
            at[split], to[split], who[split] = (np.concatenate(column) for column in zip(*found))
        flat = pa.StructArray.from_arrays([pa.array(at.astype(np.int32)), pa.array(to.astype(np.int32)), pa.array(who)], names=["at", "to", "owner"])
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(parts)).astype(np.int32)), flat)
        yield pa.RecordBatch.from_arrays([pa.array(anchor), rows.column("segment_key").combine_chunks(), lists], names=["anchor", "segment_key", "parts"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        anchor = batch.column(0).to_numpy()
        last = int(np.searchsorted(anchor, anchor[-1])) if len(anchor) else 0
        if last or held and len(anchor) and held[-1].column(0)[-1].as_py() != anchor[0]:
            yield from solved(pa.Table.from_batches([*held, batch.slice(0, last)]))
            held = []
        held.append(batch.slice(last))
    if held:
        yield from solved(pa.Table.from_batches(held))


def later_copies(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, size) of the documents whose whole text also has a smaller id. Two hashes stand for a text."""
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.xxhash64(F.lit(1), "text").alias("other_key"), F.octet_length("text").alias("size"))
    keys = ["text_key", "other_key", "size"]
    first = texts.groupBy(*keys).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return texts.join(first, keys).where("doc_id > first").select("doc_id", "text_key", "size").distinct()


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, spans): the byte ranges (begin, end) of each document that stand in an earlier one."""
    docs = docs.where("doc_id IS NOT NULL AND octet_length(text) >= %d" % LENGTH).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    copies = stored(later_copies(docs), "later-copies")
    docs = docs.withColumn("text_key", F.xxhash64("text")).join(copies, ["doc_id", "text_key"], "left_anti").select("doc_id", "text", "text_key")
    same = Window.partitionBy("anchor")
    shared = stored(
        docs.select("doc_id", "text").mapInArrow(_anchors, "anchor long, doc_id long")
        .withColumn("first", F.min("doc_id").over(same)).withColumn("last", F.max("doc_id").over(same)).where("first < last")
        .groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors")), "shared-anchors")
    found = stored(
        docs.join(shared, "doc_id").select("doc_id", "text", "anchors", "text_key")
        .mapInArrow(_shared_segments, "anchor long, doc_id long, text_key long, start long, segment binary")
        .withColumn("segment_key", F.xxhash64("segment")), "shared-segments")
    distinct = stored(found.groupBy("anchor", "segment_key").agg(F.min("doc_id").alias("owner"), F.first("segment").alias("segment")), "distinct-segments")
    owned = stored(distinct.repartition("anchor").sortWithinPartitions("anchor").select("anchor", "segment_key", "owner", "segment")
                   .mapInArrow(_owned, _FOUND), "owned-segments")
    parts = (found.select("anchor", "segment_key", "doc_id", "text_key", "start").join(owned, ["anchor", "segment_key"])
             .select("doc_id", "text_key", "start", F.filter("parts", lambda p: p["owner"] < F.col("doc_id")).alias("parts")).where(F.size("parts") > 0))
    spans = parts.select("doc_id", "text_key", F.explode("parts").alias("part"), "start").select(
        "doc_id", "text_key", F.struct((F.col("start") + F.col("part.at")).alias("begin"), (F.col("start") + F.col("part.to") + LENGTH - 1).alias("end")).alias("span"))
    whole = copies.select("doc_id", "text_key", F.array(F.struct(F.lit(0).cast("long").alias("begin"), F.col("size").cast("long").alias("end"))).alias("spans"))
    spans = stored(spans.groupBy("doc_id", "text_key").agg(F.collect_list("span").alias("spans")).unionByName(whole), "repeated-spans")
    for table in (copies, shared, found, distinct, owned):
        discard(table)
    return spans


def _cut(text: bytes, spans: list[dict] | None) -> tuple[bytes, int, int]:
    """What is left of a text, the bytes removed and the number of runs they made."""
    kept, at, removed, runs = [], 0, 0, 0
    for begin, end in sorted((s["begin"], s["end"]) for s in spans or ()):
        if begin > at or not runs:
            kept.append(text[at:begin])
            runs += 1
            at = begin
        removed += max(0, end - at)
        at = max(at, end)
    return b"".join([*kept, text[at:]]), removed, runs


def remove_repeats(docs: DataFrame, as_text: bool = False) -> DataFrame:
    """``docs`` with ``kept`` (the remaining bytes), n_bytes, n_removed and n_spans.

    ``as_text`` makes ``kept`` a string, without characters of which only a part remains.
    """
    docs = docs.select(*[c for c in docs.columns if c not in ("kept", "n_bytes", "n_removed", "n_spans")])
    spans = repeated_spans(docs).select(F.col("doc_id").alias("span_doc"), "text_key", "spans")
    both = docs.join(spans, (docs["doc_id"] == spans["span_doc"]) & (F.xxhash64(docs["text"]) == spans["text_key"]), "left").select(*docs.columns, "spans")
    text, names = docs.columns.index("text"), [*docs.columns, "kept", "n_bytes", "n_removed", "n_spans"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(t.as_py() or "").encode() for t in batch.column(text)]
            cut = [_cut(t, s.as_py()) for t, s in zip(rows, batch.column(len(names) - 4))]
            kept = pa.array([c[0].decode("utf-8", "ignore") for c in cut], pa.string()) if as_text else pa.array([c[0] for c in cut], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], kept, pa.array([len(t) for t in rows], pa.int64()), pa.array([c[1] for c in cut], pa.int64()), pa.array([c[2] for c in cut], pa.int64())], names=names)

    new = [T.StructField("kept", T.StringType() if as_text else T.BinaryType()), *[T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")]]
    return both.mapInArrow(run, T.StructType([*docs.schema.fields, *new]))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses to earlier ones, and a checksum of what it keeps."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
