"""Documents joined by the Jaccard similarity of their word n-grams, with a token-group matrix.

The result is exact: every two documents whose sets of n-grams are similar enough end in one
component. No step lists all pairs of a group.

1. Documents with equal sets become one.
2. Two similar sets share a known number of their first n-grams in any common order. The order puts
   n-grams last that many documents have, the more the later, so shared lines and passages bring few
   documents together.
3. Each set belongs to the group of its most typical relative. The token-group matrix says in which groups
   an n-gram occurs; a set looks only at groups that have enough of its first n-grams.
4. A set is first compared with the typical member of such a group: all that are similar to it are connected.
   The others look at all sets that came to the group, block by block: the union of a block's
   n-grams bounds the similarity with any of its sets, and only blocks that can qualify are opened.
5. Links are followed to components.

Defined results: a text without words has an empty set and is alone; a text with fewer than n words
has their whole sequence as its only n-gram; repeated rows are equal sets; a null id is never the name of a
component unless all its documents lack one; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.columns import discard, mixed, slices, stored, utf8
from ledgerlens.llm.components import components

WORDS = 5
PERCENT = 80
SLICE_BYTES = 2_000_000
#: So many of the most frequent n-grams are put last, at most. It sets the order only, never what is found.
FREQUENT = 1_000_000
#: An n-gram counts as frequent if so many documents of one batch have it.
OFTEN = 3
#: Documents to read again are marked in a map of so many bits. Those that share a bit are read, too, which does no harm.
MARKS = 1 << 26
#: Blocks hold about so many sets at most, and sets of about so many n-grams in all.
BLOCK = 512
BLOCK_SHINGLES = 1_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE = mixed(np.arange(1, 257, dtype=np.uint64))
_BYTE[65:91] = _BYTE[97:123]  # A to Z count as a to z
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.multiply.accumulate(np.append(np.uint64(1), np.full(count, base, np.uint64)))


def shingles(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct word n-grams of each text, row by row in ascending order, and where each row begins."""
    rows = len(offsets) - 1
    space = np.append(_SPACE[data], True)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(~space & (np.append(True, space[:-1]) | edge))
    stop = np.flatnonzero(~space[:-1] & (space[1:] | edge[1:])) + 1
    if not len(start):
        return np.zeros(0, np.uint64), np.zeros(rows + 1, np.int64)
    sums = np.append(np.uint64(0), np.add.accumulate(_BYTE[data] * _powers(_BASE, len(data) - 1)[: len(data)]))
    word = mixed((sums[stop] - sums[start]) * _powers(_INVERSE, len(data))[start] + (stop - start).astype(np.uint64))
    count = np.searchsorted(start, offsets[1:]) - np.searchsorted(start, offsets[:-1])
    row = np.repeat(np.arange(rows), count)
    following = np.append(word, np.zeros(words, np.uint64))
    row_of = np.append(row, np.full(words, -1))
    h = np.zeros(len(word), np.uint64)
    for k in range(words):
        h = mixed(h + np.where(row_of[k : k + len(word)] == row, following[k : k + len(word)], np.uint64(k)))
    first = np.append(0, np.cumsum(count))[:-1]
    place = np.arange(len(word)) - first[row]
    real = place < np.maximum(count - words + 1, 1)[row]
    h, row = h[real], row[real]
    order = np.lexsort((h, row))
    h, row = h[order], row[order]
    new = np.append(True, (h[1:] != h[:-1]) | (row[1:] != row[:-1]))
    return h[new], np.append(0, np.cumsum(np.bincount(row[new], minlength=rows)))


def _lists(values: np.ndarray, at: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(values.view(np.int64)))


def _by_slice(batch: pa.RecordBatch, words: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    data, offsets = utf8(batch.column(1))
    for a, b in slices(offsets, SLICE_BYTES):
        yield a, b, *shingles(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], words)


def frequent_shingles(docs: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams over all documents, at most ``FREQUENT``, in ascending order, and how frequent each is (1 to 64)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = [np.zeros(0, np.uint64)] + [h for _, _, h, _ in _by_slice(batch, words)]
            value, n = np.unique(np.concatenate(every), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(value[n >= OFTEN].view(np.int64)), pa.array(n[n >= OFTEN])], names=["shingle", "n"])

    counts = docs.select("doc_id", "text").mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "shingle").limit(FREQUENT).select(
        "shingle", (F.floor(F.log2("n")) + 1).cast("byte").alias("level")).toPandas()
    value = top["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(value)
    return value[order], top["level"].to_numpy(np.int8)[order]


def _first(n: np.ndarray, percent: int) -> np.ndarray:
    """How many n-grams a set of n can have that a similar one lacks, and one more."""
    return n - -(-percent * n // 100) + 1


def sketches(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Of each document: the size of its set, two checksums of it, its first n-grams (head), how many of
    these a similar set has at least (need), and how many n-grams aren't frequent (own).

    Sets that differ in fewer than p n-grams share one of their first p, and k of their first p + k - 1.
    """
    sent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs, words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, level = np.append(sent.value[0], np.uint64(2**64 - 1)), np.append(sent.value[1], np.int8(1))
        for batch in batches:
            for a, b, h, at in _by_slice(batch, words):
                n = np.diff(at)
                row = np.repeat(np.arange(b - a), n)
                place = np.searchsorted(often, h)
                common = often[place] == h
                order = np.lexsort((h, np.where(common, level[place], 0), row))
                first = np.where(n > 0, _first(n, percent) + _first(n, percent) // 3, 0)
                need = _first(-(-percent * n // 100), percent) // 3 + 1  # of the smallest similar set
                head = np.arange(len(h)) - at[:-1][row] < first[row]
                sums = [np.append(np.uint64(0), np.add.accumulate(mixed(h ^ np.uint64(k)))) for k in (1, 2)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(n), *[pa.array((s[at[1:]] - s[at[:-1]]).view(np.int64)) for s in sums],
                     pa.array(np.bincount(row[~common], minlength=b - a)), pa.array(need), _lists(h[order][head], np.append(0, np.cumsum(first)))],
                    names=["doc_id", "n", "key_1", "key_2", "own", "need", "head"])

    return stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n long, key_1 long, key_2 long, own long, need long, head array<long>"), "shingle-sketches")


def marks(nodes: DataFrame) -> np.ndarray:
    """A map of ``MARKS`` bits, in words of 64, where the bit of each ``node`` is set."""
    found = nodes.select(_mark("node").alias("mark")).groupBy(F.expr("mark div 64").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, CAST(mark % 64 AS INT)))").alias("bits")).toPandas()
    words = np.zeros(-(-MARKS // 64), np.uint64)
    words[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return words


def _mark(node: str) -> Column:
    return F.pmod(F.xxhash64(node), F.lit(MARKS))


def shingle_sets(docs: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """(node, shingles) of each document of ``docs`` that is among ``nodes``, and of a few others.

    The texts are read where they lie: a join would shuffle all of them to find a few.
    """
    sent = docs.sparkSession.sparkContext.broadcast(marks(nodes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mark = batch.column(2).to_numpy()
            batch = batch.filter(pa.array((sent.value[mark // 64] >> (mark % 64).astype(np.uint64) & np.uint64(1)).astype(bool)))
            for a, b, h, at in _by_slice(batch, words):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), _lists(h, at)], names=["node", "shingles"])

    known = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("node"), "text")
    return known.select("node", "text", _mark("node").alias("mark")).mapInArrow(run, "node long, shingles array<long>")


def _enough(shared: Column, n: Column, m: Column, percent: int) -> Column:
    return 100 * shared >= percent * (n + m - shared)


def _level(n: str, percent: int) -> Column:
    """A step of size; the steps of two similar sets differ by one at most."""
    return F.floor(F.log(F.col(n).cast("double")) / F.log(F.lit(100 / percent))).cast("int")


def _parts(n: str, blocks: int) -> Column:
    """How many parts sets of sizes ``n`` need if each part may be as large as ``blocks`` blocks."""
    return F.ceil(F.greatest(F.count(F.lit(1)) / (blocks * BLOCK), F.sum(n) / (blocks * BLOCK_SHINGLES))).cast("int")


def open_block(members: np.ndarray, sets: list[np.ndarray], visitors: np.ndarray, visiting: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between visitors and the members of a block, if the block's union allows any; enough of them to connect all that are linked."""
    union, at = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    holder = np.repeat(np.arange(len(sets)), sizes)[np.argsort(at, kind="stable")]  # who has the first n-gram of the union, the second, ...
    owners = np.bincount(at)
    begin = np.cumsum(owners) - owners
    inside = set(members.tolist())
    links, tied = [], {m: m for m in inside}

    def root(node: int) -> int:
        while tied[node] != node:
            tied[node] = node = tied[tied[node]]
        return node

    for node, own in zip(visitors.tolist(), visiting):
        place = np.searchsorted(union, own)
        found = place[union[np.minimum(place, len(union) - 1)] == own]
        many = owners[found]
        # Its own n-grams count only if another member has them, too.
        most = int((many > (node in inside)).sum())
        if 100 * most < percent * max(len(own), len(own) + sizes.min() - most):
            continue
        each = np.repeat(begin[found] - np.cumsum(many) + many, many) + np.arange(many.sum())
        shared = np.bincount(holder[each], minlength=len(sets))
        tied.setdefault(node, node)
        for member in members[100 * shared >= percent * (len(own) + sizes - shared)].tolist():
            if (x := root(member)) != (y := root(node)):
                tied[max(x, y)] = min(x, y)
                links.append((node, member))
    return links


def _led(rows: DataFrame) -> DataFrame:
    """``rows`` (shingle, often, typical) whose n-gram another set has, too, with the most typical of its sets as ``leader``.

    A frequent n-gram may be in a third of all sets. Its leader is found by an aggregate, which combines
    before the shuffle, and joined; rows of other n-grams are few and just meet.
    """
    same = Window.partitionBy("shingle")
    rare = rows.where("NOT often").withColumn("leader", F.min("typical").over(same)).withColumn("last", F.max("typical").over(same))
    often = rows.where("often")
    leaders = often.groupBy("shingle").agg(F.min("typical").alias("leader"), F.max("typical").alias("last"))
    return rare.unionByName(often.join(leaders, "shingle")).where("leader < last").drop("last")


def similar_sets(sets: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar ones among the distinct sets (node, n, own, need, head) of a stored table, which is deleted."""
    typical = F.struct(F.floor(1000 * F.col("own") / F.col("n")).cast("int").alias("share"), "node", F.col("need").cast("int").alias("need"))
    heads = sets.select("own", "head", typical.alias("typical")).select("own", "typical", F.posexplode("head").alias("place", "shingle"))
    every = stored(_led(heads.select("shingle", (F.col("place") >= F.col("own")).alias("often"), "typical")).drop("leader"), "shared-shingles")
    discard(sets)
    likely = every.groupBy("typical.node").agg(F.count(F.lit(1)).alias("found"), F.first("typical.need").alias("need")).where("found >= need").select("node")
    shared = stored(_led(every.join(likely, every["typical.node"] == likely["node"], "left_semi")).select(
        "shingle", "typical.node", "typical.need", "leader"), "likely-shingles")
    discard(every)
    homes = stored(shared.groupBy("node").agg(F.min("leader")["node"].alias("home")), "shingle-groups")
    matrix = shared.select("shingle", "node").join(homes, "node").select("shingle", "home").distinct()
    visits = stored(shared.join(matrix, "shingle").groupBy("node", "home").agg(F.count(F.lit(1)).alias("found"), F.first("need").alias("need"))
                    .where("found >= need AND node != home").select("node", "home"), "shingle-visits")
    discard(homes)
    named = visits.select("node").unionByName(visits.select(F.col("home").alias("node")))
    full = stored(shingle_sets(docs, named, words).dropDuplicates(["node"]), "shingle-sets")
    other = full.select(F.col("node").alias("home"), F.col("shingles").alias("typical"))
    both = F.size(F.array_intersect("shingles", "typical"))
    met = stored(visits.join(full, "node").join(other, "home").select(
        "node", "home", F.size("shingles").alias("n"), _enough(both, F.size("shingles"), F.size("typical"), percent).alias("linked")), "shingle-meetings")
    discard(visits)
    # All that met a typical member, in blocks of about one size; those unlike it visit the blocks of their own size.
    members = met.select("home", "node", "n")
    unlike = met.where("NOT linked").select("home", F.col("node").alias("visitor"), F.col("n").alias("visitor_n"))
    members = members.join(unlike.select("home").distinct(), "home", "left_semi").withColumn("level", _level("n", percent))
    parts = members.groupBy("home", "level").agg(_parts("n", 1).alias("parts"))
    dealt = members.join(parts, ["home", "level"]).select("home", "node", "level", F.pmod(F.xxhash64("node"), "parts").cast("int").alias("part"))
    # The same bound as for groups, now for blocks: enough first n-grams must be with others in the block.
    holds = dealt.join(shared, "node").groupBy("home", "level", "part", "shingle").agg(F.count(F.lit(1)).alias("owners"), F.min("node").alias("owner"))
    asks = unlike.join(shared, F.col("visitor") == F.col("node")).select(
        "home", "visitor", "need", "shingle", "visitor_n", _level("visitor_n", percent).alias("visitor_level"))
    calls = (asks.join(holds, ["home", "shingle"]).where("abs(level - visitor_level) <= 1 AND (owners > 1 OR owner != visitor)")
             .groupBy("home", "level", "part", "visitor").agg(F.count(F.lit(1)).alias("found"), F.first("need").alias("need"), F.first("visitor_n").alias("n"))
             .where("found >= need").select("home", "level", "part", F.col("visitor").alias("node"), "n"))
    called = stored(calls, "shingle-calls")
    discard(shared)
    block = ["home", "level", "part"]
    turns = called.groupBy(*block).agg(_parts("n", 4).alias("turns"))  # many visitors come in turns
    asked = dealt.join(turns, block).select(*block, "node", F.explode(F.sequence(F.lit(1), "turns")).alias("turn"))
    calls = called.join(turns, block).select(*block, "node", (F.pmod(F.xxhash64("node"), "turns") + 1).cast("int").alias("turn"))
    rows = asked.withColumn("visits", F.lit(False)).unionByName(calls.withColumn("visits", F.lit(True))).join(full, "node")

    def run(rows: pa.Table) -> pa.Table:
        nodes, visits = rows.column("node").to_numpy(), rows.column("visits").to_numpy()
        own = [np.asarray(s.values.to_numpy()).view(np.uint64) for s in rows.column("shingles")]
        at, calling = np.flatnonzero(~visits), np.flatnonzero(visits)
        links = open_block(nodes[at], [own[k] for k in at], nodes[calling], [own[k] for k in calling], percent) if len(at) else []
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})

    opened = rows.groupBy(*block, "turn").applyInArrow(run, "a long, b long")
    links = stored(met.where("linked").select(F.col("node").alias("a"), F.col("home").alias("b")).unionByName(opened), "similar-links")
    for table in (full, met, called):
        discard(table)
    return links


def similar_documents(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest id among all that links lead to) of each document."""
    keys = ["n", "key_1", "key_2"]
    sketched = sketches(docs, words, percent)
    heads = stored(sketched.where("n > 0 AND doc_id IS NOT NULL").groupBy(*keys).agg(
        F.min("doc_id").alias("node"), F.first("own").alias("own"), F.first("need").alias("need"), F.first("head").alias("head")), "shingle-heads")
    each = stored(sketched.select("doc_id", *keys), "shingle-keys")
    discard(sketched)
    found = components(similar_sets(heads, docs, words, percent))
    sets = each.where("n > 0 AND doc_id IS NOT NULL").groupBy(*keys).agg(F.min("doc_id").alias("node"))
    named = sets.join(found, "node", "left").select(*keys, F.coalesce("component", "node").alias("component"))
    return each.select("doc_id", *keys).join(named, keys, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 of 100 four-word n-grams."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), words=4, percent=85)
