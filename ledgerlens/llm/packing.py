"""Packing tokenised documents into sequences of a fixed size: best fit, then swaps.

Documents are tokenised in Arrow batches; one longer than a sequence is cut, and only its first
piece may be shorter than a sequence. Pieces are dealt into blocks of bounded size by a hash, and
each block is packed on its own: best-fit decreasing first, then a local search that moves and
swaps pieces between underfull sequences so that full ones get fuller (the sum of squared fills
grows) until the emptiest are empty. Blocks cost at most a sequence or so each.

Defined results: null and empty texts are documents of one token, the end mark; repeated rows are
packed as often as they occur; an empty table gives no pieces; other columns are ignored.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SEQUENCE = 1024
END = 2
BLOCK_CHARS = 32_000_000
CACHED_WORDS = 1_500_000
WORDS_AT_ONCE = 1000
SLICE_CHARS = 4_000_000
MARKS = ".,;:!?"
_SPACE_AFTER_SPACE = re.compile(r"\s ")


class WordTokenizer:
    """Token ids of texts, as little-endian unsigned 32-bit bytes, with a cache of words.

    The tokenizer splits before every space that follows a non-space character, so the words of a
    text can be encoded one by one. Texts with a space after other white space go through whole.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.words: dict[str, bytes] = {}
        self.spaced = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.spaced[[k for token, k in self.tokenizer.get_vocab().items() if token.startswith("\u0120")]] = True  # how byte-level vocabularies write a space
        self.marks = dict(zip(MARKS, self._encode(list(MARKS))))

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of a space and each word. Many go through as one text: only their first ids begin with a space."""
        out = []
        for first in range(0, len(words), WORDS_AT_ONCE):
            some = words[first : first + WORDS_AT_ONCE]
            ids = np.array(self.tokenizer.encode_batch_fast([" " + " ".join(some)], add_special_tokens=False)[0].ids, "<u4")
            starts = np.flatnonzero(self.spaced[ids])
            if "" in some or len(starts) != len(some):
                out += self._encode([" " + w for w in some])
            else:
                cuts, data = [*(4 * starts).tolist(), 4 * len(ids)], ids.tobytes()
                out += [data[a:b] for a, b in zip(cuts, cuts[1:])]
        return out

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        first = 0
        while first < len(texts):
            last, chars = first, 0
            while last < len(texts) and chars < SLICE_CHARS:
                chars += len(texts[last])
                last += 1
            yield from self._encode_slice(texts[first:last])
            first = last

    def _encode_slice(self, texts: list[str]) -> Iterator[bytes]:
        split = [None if _SPACE_AFTER_SPACE.search(t) else t.split(" ") for t in texts]
        needed = set().union(*[words[1:] for words in split if words])
        new = list(needed - self.words.keys())
        if len(self.words) + len(new) > CACHED_WORDS:
            self.words, new = {}, list(needed)
        # A mark after letters is a token of its own, so "word," takes the ids of "word" and of ",".
        marked = [w for w in new if w[-1:] in self.marks and w[:-1].isalpha()]
        plain = list({w[:-1] for w in marked}.union(new).difference(marked) - self.words.keys())
        self.words.update(zip(plain, self._encode_words(plain)))
        self.words.update((w, self.words[w[:-1]] + self.marks[w[-1]]) for w in marked)
        heads = iter(self._encode([t if words is None else words[0] for t, words in zip(texts, split)]))
        for words in split:
            yield next(heads) + (b"".join(map(self.words.__getitem__, words[1:])) if words else b"")


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def token_pieces(docs: DataFrame, tokenizer_file: str, sequence: int = SEQUENCE, end: int = END) -> DataFrame:
    """The pieces of each document: doc_id, piece, start, length and ids (4 bytes each).

    ``salt`` numbers the rows of a batch, to deal equal keys into different blocks.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        sent = docs.sparkSession.sparkContext.broadcast(f.read())
    mark = np.array([end], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = _tokenizer(sent.value)
        try:
            for batch in batches:
                rows, texts, held = [], [t or "" for t in batch.column(1).to_pylist()], 0
                for doc, (doc_id, ids) in enumerate(zip(batch.column(0), tokenizer.encode(texts))):
                    ids += mark
                    n = len(ids) // 4
                    cuts = [0, *range(n - (math.ceil(n / sequence) - 1) * sequence, n + 1, sequence)]
                    rows += [(doc_id.as_py(), k, a, b - a, ids[4 * a : 4 * b], doc) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                    held += len(ids)
                    if held > 16_000_000:
                        yield _pieces_batch(rows, batch.schema.field(0).type)
                        rows, held = [], 0
                yield _pieces_batch(rows, batch.schema.field(0).type)
        finally:
            tokenizer.words.clear()  # the process goes on to other tasks, which need its memory

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids binary, salt int")


def _pieces_batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    names, types = ["doc_id", "piece", "start", "length", "ids", "salt"], [kind, pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32()]
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names=names)


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Bins of item numbers: each item, longest first, goes where it leaves the least room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0  # bit r is set if some bin has room r
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        need = lengths[item]
        if enough := rooms >> need:
            room = need + (enough & -enough).bit_length() - 1
            own = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[own].append(item)
        else:
            room, own = size, len(bins)
            bins.append([item])
        if room > need:
            by_room[room - need].append(own)
            rooms |= 1 << (room - need)
    return bins


class _Underfull:
    """Bins with room, found by that room and by the length of an item they hold; 0 stands for no item."""

    def __init__(self, size: int):
        self.holders: list[dict[int, set[int]]] = [{} for _ in range(size + 1)]
        self.lengths = [0] * (size + 1)  # bit n of lengths[r] is set if a bin with room r holds an item of length n
        self.rooms = 0  # bit r is set if some bin has room r

    def add(self, own: int, room: int, held: set[int]) -> None:
        if room:
            self.rooms |= 1 << room
            for n in held | {0}:
                self.holders[room].setdefault(n, set()).add(own)
                self.lengths[room] |= 1 << n

    def remove(self, own: int, room: int, held: set[int]) -> None:
        if room:
            for n in held | {0}:
                self.holders[room][n].remove(own)
                if not self.holders[room][n]:
                    del self.holders[room][n]
                    self.lengths[room] ^= 1 << n
            if not self.lengths[room]:
                self.rooms ^= 1 << room

    def best(self, needs: list[int], spare: int) -> tuple[int, int, int, int] | None:
        """The step that fills another bin most: (gain, bin, length given, length taken back).

        ``needs`` are the lengths on offer, longest first, by a bin with room ``spare``. The other bin must end up fuller than that one was.
        """
        gain, found, left = 0, None, self.rooms
        while left and (room := left.bit_length() - 1) > gain:
            left ^= 1 << room
            least = max(gain, room - spare)
            for need in needs:
                if need <= least or gain == room:
                    break
                shortest = max(need - room, 0)
                if fits := self.lengths[room] >> shortest:
                    taken = shortest + (fits & -fits).bit_length() - 1
                    if need - taken > least:
                        gain = least = need - taken
                        found = room, need, taken
        return (gain, next(iter(self.holders[found[0]][found[2]])), found[1], found[2]) if found else None


def _offers(items: list[int], lengths: list[int]) -> dict[int, tuple[int, ...]]:
    """What a bin can give away, by length: single items, and pairs where no single item is as long."""
    alike: dict[int, list[int]] = {}
    for i in items:
        alike.setdefault(lengths[i], []).append(i)
    kinds = list(alike)
    pairs = {a + b: (alike[a][0], alike[b][0]) for k, a in enumerate(kinds) for b in kinds[k + 1 :]}
    return pairs | {2 * a: (same[0], same[1]) for a, same in alike.items() if len(same) > 1} | {a: (same[0],) for a, same in alike.items()}


def swap_search(bins: list[list[int]], lengths: list[int], size: int) -> list[list[int]]:
    """Empty underfull bins by moves, one-for-one and two-for-one swaps; full bins stay as they are.

    The emptiest bin gives its items away: into room elsewhere, or, alone or in pairs, against a
    shorter item of a bin that becomes fuller by it. Every step raises the sum of squared fills. The
    search ends when no step is left for any bin, or when there are as few bins as the total length allows.
    """
    bins = [list(b) for b in bins]
    fill = [sum(lengths[i] for i in b) for b in bins]
    fewest, left = math.ceil(sum(fill) / size), len(bins)
    under = _Underfull(size)

    def held(own: int) -> set[int]:
        return {lengths[i] for i in bins[own]}

    for own in range(len(bins)):
        under.add(own, size - fill[own], held(own))
    moved = True
    while moved and left > fewest:
        moved = False
        for victim in sorted((b for b in range(len(bins)) if bins[b] and fill[b] < size), key=fill.__getitem__):
            if left <= fewest:
                break
            if fill[victim] == size:
                continue
            under.remove(victim, size - fill[victim], held(victim))
            while bins[victim]:
                offers = _offers(bins[victim], lengths)
                step = under.best(sorted(offers, reverse=True), size - fill[victim])
                if not step:
                    break
                gain, other, need, taken = step
                under.remove(other, size - fill[other], held(other))
                given, back = offers[need], [i for i in bins[other] if lengths[i] == taken][:1]
                bins[victim] = [i for i in bins[victim] if i not in given] + back
                bins[other] = [i for i in bins[other] if i not in back] + list(given)
                fill[victim] -= gain
                fill[other] += gain
                under.add(other, size - fill[other], held(other))
                moved = True
            if bins[victim]:
                under.add(victim, size - fill[victim], held(victim))
            else:
                left -= 1
    return [b for b in bins if b]


def pack(pieces: DataFrame, blocks: int, sequence: int = SEQUENCE) -> DataFrame:
    """``pieces`` (with length, doc_id, piece and salt) plus sequence_id and offset; ``salt`` goes."""
    kept = [f for f in pieces.schema.fields if f.name != "salt"]

    def run(key: tuple, block: pa.Table) -> pa.Table:
        lengths = block.column("length").to_pylist()
        ids, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for number, items in enumerate(swap_search(best_fit(lengths, sequence), lengths, sequence)):
            at = 0
            for item in items:
                ids[item], offsets[item] = (key[0].as_py() << 32) + number, at
                at += lengths[item]
        return block.select([f.name for f in kept]).append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offsets))

    dealt = pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece", "salt"), F.lit(blocks)))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + ["sequence_id long", "offset long"])
    return dealt.groupBy("block").applyInArrow(run, schema)


def blocks_for(docs: DataFrame, chars: int = BLOCK_CHARS) -> int:
    """How many blocks of about ``chars`` characters the documents make."""
    total = docs.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    return max(1, math.ceil(total / chars))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = token_pieces(docs, default_tokenizer()).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces, blocks_for(docs)).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
