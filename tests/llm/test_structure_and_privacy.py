"""Whitening, conversation repair and personal data against plain evaluations.

All vectors, conversation turns and identifiers are made up for the tests.
"""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from fractions import Fraction

import numpy as np

from ledgerlens.llm import conversations, privacy, whitening

VECTORS = "vec_id long, vector array<double>, n string, component int"
TURNS = "conv_id long, turn long, role string, text string, audit int, fault string"
TEXTS = "doc_id long, text string, text_id string, kind int"


def test_whitening_matches_exact_covariance(spark):
    rng = np.random.default_rng(3)
    points = (rng.normal(size=(60, 5)) @ rng.normal(size=(5, 5)) + [100, 0, -3, 7, 0]).tolist()
    points[7] = points[3]
    odd = [None, [], [float("nan")] * 5, [1.0, None, 0.0, 0.0, 0.0], [float("inf")] * 5, [1e300] * 5]
    table = [(k, p, "", k) for k, p in enumerate(points + odd)] + [(3, points[3], "", 0)]
    got = whitening.whiten(spark.createDataFrame(table, VECTORS)).collect()
    assert len(got) == 4 * 61 and {r.vec_id for r in got} == set(range(60)) and max(r.identity_error for r in got) < 1e-9

    x = np.floor(np.array(points) * 256).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(0)
    centred = (n * fit - total).astype(object)
    covariance = np.array([[float(Fraction(int(v), n**3)) for v in row] for row in centred.T @ centred])
    values, axes = np.linalg.eigh(covariance)
    by = {(r.vec_id, r.component): r for r in got}
    for c in range(1, 5):
        expected = (x - total / n) @ axes[:, -c] / np.sqrt(values[-c])
        found = np.array([by[k, c].whitened for k in range(60)])
        assert np.allclose(found * np.sign(found @ expected), expected, atol=1e-9)
        assert np.isclose(by[0, c].explained, values[-c] / np.trace(covariance))
    assert [int(by[k, 1].deviation) for k in range(60)] == [int(((n * r - total) ** 2).sum()) for r in x]


def test_whitening_of_few_vectors_and_lengths(spark):
    table = [(1, [1.0, 2.0], "", 0), (2, [3.0, 2.0], "", 0), (3, [5.0], "", 0)]
    got = {(r.vec_id, r.component): (r.n, r.whitened) for r in whitening.whiten(spark.createDataFrame(table, VECTORS)).collect()}
    assert got.keys() == {(1, 1), (1, 2), (2, 1), (2, 2), (3, 1)}
    assert sorted([got[1, 1][1], got[2, 1][1]]) == [-1.0, 1.0] and got[1, 2] == (2, None) and got[3, 1] == (1, None)
    assert whitening.whiten(spark.createDataFrame([], VECTORS)).count() == 0


def test_sums_of_squares_beyond_64_bits(spark):
    table = [(k, [4e6 * (-1) ** k, 8e6 * (k % 3)], "", 0) for k in range(40)] + [(99, [0.5, 0.25], "", 0)]
    got = whitening.whiten(spark.createDataFrame(table, VECTORS)).collect()
    assert max(r.identity_error for r in got) < 1e-9


def cheapest(turns: list[tuple]) -> tuple:
    """The first repair that a search by cost, then letters, completes."""
    seen, faults = set(), []
    for _, role, text in turns:
        ink = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("b" if not ink else "d" if (role, text) in seen else "t" if ink[-1] not in ".!?" else "-")
        seen.add((role, text))
    follows = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
    heap, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, audit, at, state, out = heapq.heappop(heap)
        if at == len(turns) and state in (0, 3):
            return faults.count("b"), faults.count("d"), faults.count("t"), cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()
        if (at, state) in done:
            continue
        done.add((at, state))
        made = {role: follows[state][role[0]] for role in ("user", "assistant") if role[0] in follows[state]}
        for role, then in made.items():
            heapq.heappush(heap, (cost + 2, audit + "I", at, then, (*out, role + ":")))
        if at < len(turns):
            _, role, text = turns[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, state, out))
            if faults[at] in "-t":
                more = faults[at] == "t"
                if role[:1] in follows[state]:
                    heapq.heappush(heap, (cost + more, audit + "K", at + 1, follows[state][role[:1]], (*out, f"{role}:{text}")))
                for new, then in made.items():
                    heapq.heappush(heap, (cost + 2 + more, audit + "R", at + 1, then, (*out, f"{new}:{text}")))


def test_repairs_are_the_cheapest(spark):
    pick = random.Random(5)
    table = []
    for conv in range(300):
        for turn in range(pick.randint(1, 9)):
            table.append((conv, pick.choice([turn, turn, turn, None]), pick.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""]),
                          pick.choice(["Yes.", "No!", "Well", "Why? ", " \n", "", None, "Ünï."]) if pick.random() < 0.6 else f"{turn}.", 0, ""))
    got = {r.conv_id: r for r in conversations.repair(spark.createDataFrame(table, TURNS)).collect()}
    assert got.keys() == set(range(300))
    for conv, r in got.items():
        turns = [(t, role if role is not None else " ", text if text is not None else " ") for c, t, role, text, *_ in table if c == conv]
        turns.sort(key=lambda x: (x[0] is not None, x[0] or 0, x[1].encode(), x[2].encode()))
        assert (r.blank, r.duplicate, r.truncated, r.cost, r.audit, r.repaired_sha256) == cheapest(turns)
        numbers = {t for t, *_ in turns if t is not None}
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        roles = [role[:1] for _, role, _ in turns]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))


def test_long_and_missing_conversations(spark):
    table = [(1, k, "user" if k % 2 == 0 else "assistant", f"{k}.", 0, "") for k in range(30_001)]
    (got,) = conversations.repair(spark.createDataFrame(table, TURNS)).collect()
    assert (got.cost, got.audit, got.gaps) == (2, "K" * 30_001 + "I", 0)
    assert conversations.repair(spark.createDataFrame([], TURNS)).count() == 0


def identifiers(text: str) -> list[tuple]:
    """Identifiers by plain patterns, each match checked afterwards."""
    def luhn(digits: str) -> bool:
        return sum(d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(map(int, reversed(digits)))) % 10 == 0

    def length(match: str) -> int:
        return len(re.sub("[^0-9]", "", match))

    checks = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= length(m) <= 19 and luhn(re.sub("[^0-9]", "", m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= length(m) <= 15)]
    return [(kind, m.start(), m.end()) for kind, pattern, good in checks for m in re.finditer(pattern, text) if good(m.group())]


def test_identifiers_match_plain_patterns(spark):
    pick = random.Random(2)
    bits = ["a", "_x", "@", "@b.c", ".", "1", "255", "300", "007", "-", " ", "+", "+1 (743) 555-3824", "4242 4242 4242 4242", "4111111111111111",
            "0", "é", "😀", "x@y-z.org", "%", "\n", "1.2.3.4", "("]
    texts = ["".join(pick.choices(bits, k=pick.randint(0, 14))) for _ in range(3000)]
    texts += [None, "", "a" * 200_000, "1" * 100_000, "1." * 50_000, "a.b@" * 20_000, "x@" + "y." * 50_000 + "z"]
    table = spark.createDataFrame([(k, t, "", 0) for k, t in enumerate(texts)], TEXTS)
    got = {r.text: [(s["kind"], s["start"], s["end"]) for s in r.spans if s["kind"] != "term"] for r in privacy.private_spans(table).collect()}
    for text in texts:
        if text is not None and len(text) < 1000:
            assert got.get(text, []) == identifiers(text), text
    assert got["x@" + "y." * 50_000 + "z"] == [("email", 0, 100_003)]


def test_terms_that_point_to_an_identifier_go(spark):
    rows = [f"the zebrafish desk number {k} answers ann@example.org today" for k in range(6)]
    rows += [f"the desk number {k} answers nobody today" for k in range(60)] + ["the lone unicorn writes to bob@example.org", None, ""]
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(rows)], TEXTS)
    clean = {r.doc_id: r for r in privacy.sanitised(docs).collect()}
    assert clean.keys() == set(range(len(rows))) and clean[0].text_id == "x"
    assert clean[2].text == "the  desk number 2 answers [EMAIL] today"
    assert clean[10].text == rows[10] and clean[66].text == "the lone unicorn writes to [EMAIL]"
    assert clean[67].text is None and clean[68].text == ""
    assert privacy.sanitised(docs.where("false")).count() == 0
