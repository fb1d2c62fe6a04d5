"""Groups of similar documents against a comparison of all pairs, also with the work split into small blocks."""

import random
import re

import pytest

from ledgerlens.llm import similar


def families(seed: int) -> list[tuple[int, str | None]]:
    """Made-up texts: families whose members drift apart step by step, a notice that most texts share, and odd ones."""
    rng = random.Random(seed)

    def word() -> str:
        return "".join(rng.choices("abcdefghij", k=5))

    notice = [word() for _ in range(30)]
    texts: list[str | None] = [None, "", "  ", "one", "One", "one two three"]
    for family in range(8):
        text = [word() for _ in range(rng.choice([30, 60, 200]))]
        for _ in range(rng.choice([2, 5, 20])):
            text[rng.randrange(len(text))] = word()
            texts.append(" ".join(text + notice * (family % 4 > 0)))
    texts += [" ".join([*notice, word()]) for _ in range(20)] + [texts[-1]] * 3
    rng.shuffle(texts)
    return list(enumerate(texts))


def expected(rows: list[tuple[int, str | None]], words: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for doc_id, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[doc_id] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    group = {d: d for d in sets}
    for a in sets:
        for b in range(a):
            if group[a] != group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return {d: (len(s), group[d]) for d, s in sets.items()}


@pytest.mark.parametrize(("words", "percent", "block"), [(4, 85, 512), (4, 85, 3), (5, 80, 3)])
def test_groups_match_all_pairs(spark, monkeypatch, words, percent, block):
    monkeypatch.setattr(similar, "BLOCK", block)
    monkeypatch.setattr(similar, "BLOCK_SHINGLES", 200 * block)
    rows = families(words + block)
    found = similar.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected(rows, words, percent)


def test_no_documents_have_no_groups(spark):
    assert similar.similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_texts_are_not_shuffled_to_find_a_few(spark):
    docs = spark.createDataFrame([(n, f"text number {n}") for n in range(100)] + [(None, "text")], "doc_id long, text string")
    sets = similar.shingle_sets(docs, spark.createDataFrame([(3,), (64,)], "node long"), 2)
    assert "Exchange" not in sets._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.node for r in sets.collect()) == [3, 64]


def test_documents_that_share_a_mark_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(similar, "MARKS", 8)
    rows = families(5)
    found = similar.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected(rows, 4, 85)
