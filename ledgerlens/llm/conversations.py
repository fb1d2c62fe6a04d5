"""Repair of conversation structure with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an assistant
turn. Turns are faulty if they are blank, repeat an earlier turn's role and text, or end without a
closing mark. Each conversation is repaired by keeping turns (free), changing a role to user or
assistant (2), deleting turns (3; blank and repeated ones must go) and inserting empty turns (2); a
truncated turn that stays costs 1. Of equally cheap repairs the one whose edit letters
(K, R, D, I) sort first is taken.

A conversation's *signature* has one letter a turn: its role's initial and its fault. What a repair
costs from some turn on depends only on the letters from there to the end and on the grammar state
reached so far. So the different signatures of all conversations are merged from the end into one
automaton in which common endings share their nodes. Sorted by their reversed letters, signatures
that share an ending are neighbours; each task walks its range of them, keeps only the nodes of the current
signature, and finds the best next edit once for each node and state.

Turns are taken in order of turn number (nulls first), then role, then text. A null role or text counts as
one space. A conversation is streamed through one task in this order and never held there: memory
grows by a byte for each of its turns. An empty table has no conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.columns import stored

# Grammar states: nothing yet, after a system turn, after a user turn, after an assistant turn.
_NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_WANTED = (2, 2, 3, 2)  # the state after the user or assistant turn that fits here
_ROLE = {2: b"user", 3: b"assistant"}
_NEVER = 1 << 30
_RESULT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, signature string"
_TURNS = "conv_id long, position long, role string, text string"

_INK = r"[^\x20\x09-\x0D]"
_CLOSED = r"[.!?][\x20\x09-\x0D]*\z"
_ORDER = ["conv_id", "turn", "role", "text"]


def _turns(conversations: DataFrame) -> DataFrame:
    space = F.lit(" ")
    return conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", space).alias("role"),
                                F.coalesce("text", space).alias("text"))


def _fault(repeated: Column) -> Column:
    """The first fault of a turn: b(lank), d(uplicate), t(runcated), or - for none."""
    return F.when(~F.col("text").rlike(_INK), "b").when(repeated, "d").when(~F.col("text").rlike(_CLOSED), "t").otherwise("-")


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its turns in order."""
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "signature"]
    kinds = [pa.int64()] * 6 + [pa.string()]
    conv, letters, counts, illegal, before = None, bytearray(), {}, 0, ""
    low = high = None
    turns = 0

    def row() -> tuple:
        gaps = high - low + 1 - turns if turns else 0
        return conv, gaps, counts.get("b", 0), counts.get("d", 0), counts.get("t", 0), illegal, letters.decode("ascii")

    for batch in batches:
        done = []
        for own, turn, initial, fault in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "turn", "initial", "fault")]):
            if own != conv:
                if conv is not None:
                    done.append(row())
                conv, letters, counts, illegal, before, low, high, turns = own, bytearray(), {}, 0, "", None, None, 0
            if letters and before + initial not in ("su", "ua", "au"):
                illegal += 1
            before = initial
            if turn is not None and turn != high:
                low, high, turns = turn if low is None else low, turn, turns + 1
            if fault != "-":
                counts[fault] = counts.get(fault, 0) + 1
            letter = initial if initial in ("s", "u", "a") else "o"
            letters += ("x" if fault in "bd" else letter.upper() if fault == "t" else letter).encode()
        if done:
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names)
    if conv is not None:
        yield pa.record_batch([pa.array([v], k) for v, k in zip(row(), kinds)], names)


def signatures(conversations: DataFrame) -> DataFrame:
    """Faults of each conversation and its signature.

    Letters are s, u, a or o (another role), upper-case for a truncated turn, and x for one that must go.
    """
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    turns = _turns(conversations).repartition("conv_id").withColumn("fault", _fault(again))
    light = turns.sortWithinPartitions(*_ORDER).select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "fault")
    return light.mapInArrow(_signed, _RESULT)


@lru_cache(maxsize=None)
def _node(letter: str, after: tuple[int, ...]) -> tuple[int, tuple[int, ...], str]:
    """The best edit in each grammar state at a turn, given the costs after it.

    Costs are relative to the least one, which is returned first; so there are few different nodes.
    The empty letter stands for the end.
    """
    role, stays = letter.lower(), int(letter.isupper())
    best = []
    for state in range(4):
        if not letter:
            options = [(0, "")] if state in (0, 3) else []
        else:
            options = [(3 + after[state], "D")]
            if letter != "x":
                options.append((2 + stays + after[_WANTED[state]], "R"))
                if role in _NEXT[state]:
                    options.append((stays + after[_NEXT[state][role]], "K"))
        best.append(min(options, default=(_NEVER, "I")))
    for _ in range(3):
        best = [min(own, (2 + best[_WANTED[state]][0], "I")) for state, own in enumerate(best)]
    least = min(cost for cost, _ in best)
    return least, tuple(cost - least for cost, _ in best), ",".join(edit for _, edit in best)


def _audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost and edits of signatures that come in order of their reversed letters."""
    least, costs, edits = _node("", ())
    total, nodes, shared = [least], [costs], [edits.split(",")]  # by number of letters to the end
    last = ""
    for batch in batches:
        found = []
        for ending in batch.column("ending").to_pylist():
            depth, most = 0, min(len(ending), len(last))
            while depth < most and ending[depth] == last[depth]:
                depth += 1
            del total[depth + 1 :], nodes[depth + 1 :], shared[depth + 1 :]
            for letter in ending[depth:]:
                least, costs, edits = _node(letter, nodes[-1])
                total.append(total[-1] + least)
                nodes.append(costs)
                shared.append(_split(edits))
            last = ending
            at, state, audit = len(ending), 0, []
            while edit := shared[at][state]:
                audit.append(edit)
                if edit == "K":
                    state = _NEXT[state][ending[at - 1].lower()]
                elif edit != "D":
                    state = _WANTED[state]
                at -= edit != "I"
            found.append((total[-1] + nodes[-1][0], "".join(audit)))
        if found:
            cost, audit = zip(*found)
            yield pa.record_batch([batch.column("signature"), pa.array(cost, pa.int64()), pa.array(audit, pa.string())], ["signature", "cost", "audit"])


@lru_cache(maxsize=None)
def _split(edits: str) -> list[str]:
    return edits.split(",")


def audits(signed: DataFrame) -> DataFrame:
    """The cheapest edits of each different signature: signature, cost, audit."""
    different = stored(signed.select("signature").distinct().withColumn("ending", F.reverse("signature")), "conversation-signatures")
    return different.repartitionByRange("ending").sortWithinPartitions("ending").mapInArrow(_audited, "signature string, cost long, audit string")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repaired turns, in order, of conversations that come as their audit and then their turns."""
    conv, audit, at, state, position = None, "", 0, 0, 0

    def inserted() -> Iterator[tuple]:
        nonlocal at, state, position
        while at < len(audit) and audit[at] == "I":
            at, state, position = at + 1, _WANTED[state], position + 1
            yield conv, position, _ROLE[state], b""

    for batch in batches:
        out: list[tuple] = []
        texts = [batch.column(c).cast(pa.binary()).to_pylist() for c in ("role", "text")]
        for own, edits, role, text in zip(batch.column("conv_id").to_pylist(), batch.column("audit").to_pylist(), *texts):
            if edits is not None:
                out += inserted()
                conv, audit, at, state, position = own, edits, 0, 0, 0
                continue
            out += inserted()
            edit, at = audit[at], at + 1
            if edit == "D":
                continue
            state = _NEXT[state][role[:1].decode()] if edit == "K" else _WANTED[state]
            position += 1
            out.append((conv, position, role if edit == "K" else _ROLE[state], text))
        yield _turn_batch(out)
    yield _turn_batch(list(inserted()))


def _turn_batch(rows: list[tuple]) -> pa.RecordBatch:
    conv, position, role, text = zip(*rows) if rows else ((), (), (), ())
    return pa.record_batch({"conv_id": pa.array(conv, pa.int64()), "position": pa.array(position, pa.int64()),
                            "role": pa.array(role, pa.binary()).cast(pa.string()), "text": pa.array(text, pa.binary()).cast(pa.string())})


def repaired(conversations: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns of each conversation after its edits (conv_id, audit): conv_id, position, role, text.

    The turns of a conversation are neighbours, in order.
    """
    heads = edits.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"), "audit")
    turns = _turns(conversations).select("conv_id", F.lit(1).alias("kind"), "turn", "role", "text", F.lit(None).cast("string").alias("audit"))
    dealt = heads.unionByName(turns).repartition("conv_id").sortWithinPartitions("conv_id", "kind", *_ORDER[1:])
    return dealt.select("conv_id", "audit", "role", "text").mapInArrow(_edited, _TURNS)


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, digest = None, hashlib.sha256()
    done: list[tuple] = []

    def rows() -> pa.RecordBatch:
        ids, hashes = zip(*done) if done else ((), ())
        done.clear()
        return pa.record_batch({"conv_id": pa.array(ids, pa.int64()), "repaired_sha256": pa.array(hashes, pa.string())})

    for batch in batches:
        texts = [batch.column(c).cast(pa.binary()).to_pylist() for c in ("role", "text")]
        for own, role, text in zip(batch.column("conv_id").to_pylist(), *texts):
            if own == conv:
                digest.update(b"\n")
            else:
                if conv is not None:
                    done.append((conv, digest.hexdigest()))
                conv, digest = own, hashlib.sha256()
            digest.update(role + b":" + text)
        yield rows()
    if conv is not None:
        done.append((conv, digest.hexdigest()))
    yield rows()


def repair(conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired text of every conversation (conv_id, turn, role, text).

    Columns: conv_id, gaps (missing turn numbers), blank, duplicate, truncated (turns by their first fault), illegal
    (neighbours whose roles can't follow each other), cost, audit and repaired_sha256, the digest of the repaired
    turns as lines ``role:text``.
    """
    signed = stored(signatures(conversations.where("conv_id IS NOT NULL")), "conversation-faults")
    judged = stored(signed.join(audits(signed), "signature").drop("signature"), "conversation-edits")
    turns = repaired(conversations.where("conv_id IS NOT NULL"), judged.select("conv_id", "audit"))
    digests = turns.mapInArrow(_digested, "conv_id long, repaired_sha256 string")
    return judged.join(digests, "conv_id", "left").withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
