"""Operators on texts and pages, against brute force or an exact round trip. All rows are made up for the tests."""

from __future__ import annotations

import collections
import gzip
import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm import archives, html_text, language, mixing, packing, repeats, similar, urls

DOCS = "doc_id long, text string, lang string, source string, kept string, copy string"


def documents(seed: int = 1, count: int = 80) -> list[tuple]:
    """Random texts with copies, near copies, shared passages, and null, empty and wordless ones."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 7))) for _ in range(300)]
    texts: list[str | None] = [None, "", " \n\t ", "one", "one two", "ONE  two", "!?! 123", "é" * 60, "x" * 3000]
    passage = " ".join(rng.choices(words, k=25))
    while len(texts) < count:
        new = rng.choices(words, k=rng.randint(5, 90))
        texts.append(" ".join(new))
        texts.append(" ".join([*new[:-1], "changed"]))
        if rng.random() < 0.4:
            texts.append(f"{rng.choice(words)} {passage}, {rng.choice(words)}")
        if rng.random() < 0.2:
            texts.append(texts[-1])
    rng.shuffle(texts)
    return [(7 * k, t, None if k % 5 == 0 else "xy"[k % 2], None if k % 7 == 0 else f"s{k % 3}", "old", "old") for k, t in enumerate(texts)]


def test_language_is_learned_and_odd_texts_are_unknown(spark):
    rng = random.Random(2)
    rows = [(k, " ".join("".join(rng.choices(["aeo", "ktz"][k % 2], k=5)) for _ in range(20)), "ab"[k % 2]) for k in range(60)]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(1, "oae eao AEO"), (2, "tkz ztk"), (3, None), (4, ""), (5, "12 !?"), (6, "tkz " * 600_000), (1, "oae eao AEO")]
    got = language.predict(spark.createDataFrame(asked, "score long, text string"), model).collect()
    assert [r.lang_pred for r in got] == ["a", "b", "und", "und", "und", "b", "a"]
    assert all(0 <= r.score <= 1 for r in got)
    nothing = language.fit(spark.createDataFrame([], "text string, lang string"))
    assert language.score(["word", None], nothing)[0] == ["und", "und"]


def test_mixture_follows_its_weights_and_repeats_itself(spark):
    rows = [(k, "text", "x", None if k % 10 == 0 else "big" if k % 10 < 8 else "small", "", "") for k in range(6000)]
    docs = spark.createDataFrame(rows, DOCS)
    weights = spark.createDataFrame([("big", 1.0), ("small", 3.0), ("absent", 9.0)], "source string, weight double")
    got = mixing.mix(docs, weights).select("doc_id", "source", "copy").collect()
    count = collections.Counter(r.source for r in got)
    assert set(count) == {"big", "small"} and abs(count["small"] / len(got) - 0.75) < 0.03 and abs(len(got) - 6000) < 400
    assert sorted(got) == sorted(mixing.mix(docs, weights).select("doc_id", "source", "copy").collect())
    assert mixing.mix(docs.limit(0)).count() == 0
    assert mixing.mix(docs).where("source IS NULL").count() > 0


def test_packing_keeps_every_token_and_wastes_little(spark):
    docs = spark.createDataFrame(documents(3, 300), DOCS)
    pieces = packing.token_pieces(docs, packing.default_tokenizer(), sequence=64)
    rows = packing.pack(pieces, 2, sequence=64).collect()
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    by_doc = collections.defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
    for doc_id, text, *_ in documents(3, 300):
        own = sorted(by_doc[doc_id], key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END]
        assert all(r.length == 64 for r in own[1:]) and [r.start for r in own] == np.cumsum([0] + [r.length for r in own[:-1]]).tolist()
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    assert len(sequences) <= sum(r.length for r in rows) / 64 * 1.03 + 2
    assert packing.pack(packing.token_pieces(docs.limit(0), packing.default_tokenizer()), 1).count() == 0


def test_swaps_empty_bins_that_best_fit_leaves():
    lengths = [6, 6, 5, 5, 4, 4, 3, 3, 2, 2]
    bins = packing.swap_search([[0, 6], [1, 7], [2, 4], [3, 5], [8, 9]], lengths, 10)
    assert len(bins) == 4 and sorted(i for b in bins for i in b) == list(range(10)) and all(sum(lengths[i] for i in b) <= 10 for b in bins)


def test_swaps_go_on_through_large_blocks():
    rng = random.Random(6)
    lengths = [rng.randint(257, 512) for _ in range(9000)]
    first = packing.best_fit(lengths, 1024)
    bins = packing.swap_search(first, lengths, 1024)
    assert sorted(i for b in bins for i in b) == list(range(9000)) and all(sum(lengths[i] for i in b) <= 1024 for b in bins)
    assert len(bins) < 0.97 * len(first)


def test_swaps_end_only_when_no_step_is_left():
    rng = random.Random(6)
    lengths = [rng.randint(26, 52) for _ in range(250)]
    bins = packing.swap_search(packing.best_fit(lengths, 101), lengths, 101)
    held = [[lengths[i] for i in b] for b in bins]
    assert len(bins) > sum(lengths) / 101 + 1
    for a, giver in enumerate(held):
        needs = set(giver) | {x + y for x, y in itertools.combinations(giver, 2)}
        for b, taker in enumerate(held):
            gains = {need - taken for need in needs for taken in [0, *taker]} if a != b and sum(giver) < 101 else set()
            assert not any(0 < gain <= 101 - sum(taker) and sum(taker) + gain > sum(giver) for gain in gains)


def test_similar_documents_match_all_pairs(spark):
    rows = documents(4, 150)
    found = {r.doc_id: r for r in similar.similar_documents(spark.createDataFrame(rows, DOCS)).collect()}
    sets = {}
    for doc_id, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[doc_id] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    parent = {d: d for d in sets}

    def root(d):
        return d if parent[d] == d else root(parent[d])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    assert {d: (r.n_shingles, r.component_id) for d, r in found.items()} == {d: (len(s), root(d)) for d, s in sets.items()}


def test_repeated_passages_match_brute_force(spark):
    rows = documents(5, 120)
    got = {r.doc_id: r for r in repeats.remove_repeats(spark.createDataFrame(rows, DOCS)).collect()}
    first: dict[bytes, int] = {}
    for doc_id, text, *_ in rows:
        raw = (text or "").encode()
        gone = np.zeros(len(raw) + 1, np.int8)
        for k in range(len(raw) - 49):
            if first.setdefault(raw[k : k + 50], doc_id) < doc_id:
                gone[k : k + 50] = 1
        kept = np.frombuffer(raw, np.uint8)[gone[:-1] == 0].tobytes()
        r = got[doc_id]
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == (len(raw), gone.sum(), (np.diff(np.append(0, gone)) == 1).sum(), kept)


def test_urls_get_the_longest_rule_that_fits(spark):
    pages = [(1, "http://a.example.com/en/x"), (2, "https://WWW.Example.com/en/"), (3, "http://notexample.com/en/"), (4, None), (5, "example.com/en/"),
             (6, "http://x.net/es/?q"), (7, "http://x.org/es/"), (8, "http://example.com"), (9, "ftp://net/fr/a#b"), (9, "ftp://net/fr/a#b")]
    got = urls.judge(spark.createDataFrame(pages, "page_id long, url string"), urls.rule_table(spark, urls.SITE_RULES)).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == {
        1: ("a.example.com", "/en/x", "example.com/en/", "block"), 2: ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        3: ("notexample.com", "/en/", "com/", "allow"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("x.net", "/es/", "net/es/", "block"),
        7: ("x.org", "/es/", None, "allow"), 8: ("example.com", "", None, "allow"), 9: ("net", "/fr/a", "net/fr/", "block")}
    assert len(got) == 10


def test_main_text_is_found_in_unseen_layouts(spark):
    pages = html_text.labelled_pages(200, seed=77)
    right = total = 0
    for page, main in pages:
        found = html_text.blocks(page)
        right += sum(label == (b.text in main) for b, label in zip(found, html_text.default_model().labels(found)))
        total += len(found)
    assert right / total > 0.97
    page = "<body><nav><a href='/'>menu</a></nav><article><h1>A &amp; B</h1><p>one\n two<br>three<p><i>f</i>our</article><script>x<p></script><footer>end"
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (1, "u", page)]
    got = html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in got] == ["A & B\n\none two three\n\nfour", "", "", "A & B\n\none two three\n\nfour"]


def test_text_after_empty_svgs_and_custom_elements_is_kept():
    article = "<article><h1>Head</h1><p>one two</p></article>"
    for before in ("<svg/>", '<svg class="a>b" />', "<SVG\nwidth='1'/>", "<title-bar>x</title-bar>", "<select-box>x", "<template-card a='b'>x</template-card>",
                   "<svg><path/></svg>", "<svg a='/'><text>no</text></svg >", "<title>no</title><script>no</script\n>"):
        for after in ("", "<svg><text>no</text></svg><title>no</title><select><option>no</select><template>no</template>"):
            texts = [b.text for b in html_text.blocks(f"<body>{before}{article}{after}</body>")]
            assert [t for t in texts if t != "x"] == ["Head", "one two"], before
    assert html_text.default_model().text(f"<body><title-bar>menu</title-bar><svg/>{article}</body>").endswith("Head\n\none two")


def test_archives_round_trip_and_survive_damage(spark, tmp_path):
    big = "<p>é" + "x" * 2000
    pages = [(1, "http://a", big), (2, "http://b", big), (3, None, None), (None, "http://c", "small"), (5, "http://d", "small")]
    archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), str(tmp_path / "w"))
    rows = archives.read_archives(spark, str(tmp_path / "w")).collect()
    assert sorted(((r.page_id, r.record_type, r.refers_to, bytes(r.payload).decode()) for r in rows), key=repr) == sorted(
        [(1, "revisit", 2, ""), (2, "response", None, big), (3, "response", None, ""), (None, "response", None, "small"), (5, "response", None, "small")], key=repr)
    # Deliberately damaged: one member has a flipped byte, the next is cut short, then plain records follow.
    members = [archives.record(k, "http://x", bytes([65 + k]) * 3000) for k in range(4)]
    broken = bytearray(members[1])
    broken[len(broken) // 2] ^= 255
    plain = zlib.decompress(members[3], 31)
    data = members[0] + bytes(broken) + members[2][:40] + members[2] + plain + plain[: len(plain) - 900] + plain
    found = list(archives.salvage(data))
    assert [f["warc-record-id"] for _, _, gap, f, _ in found if gap is None] == [f"<urn:page:{k}>" for k in (0, 2, 3, 3)]
    assert sum(n for _, n, *_ in found) == len(data) and sum(gap is not None for _, _, gap, *_ in found) == 2


def test_archives_keep_pages_with_very_long_urls(spark, tmp_path):
    url, big = "data:text/html," + "x" * 100_000, "<p>" + "y" * 2000
    pages = [(1, "http://a", big), (2, url, big), (3, url, "small")]
    archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), str(tmp_path / "w"))
    rows = archives.read_archives(spark, str(tmp_path / "w")).collect()
    assert sorted((r.page_id, r.gap, r.record_type, r.url, bytes(r.payload).decode()) for r in rows) == [
        (1, None, "revisit", "http://a", ""), (2, None, "response", url, big), (3, None, "response", url, "small")]
    plain = zlib.decompress(archives.record(4, url, b"small"), 31)
    assert [(gap, f.get("warc-target-uri")) for _, _, gap, f, _ in archives.salvage(plain + plain)] == [(None, url)] * 2


def test_archives_compressed_as_a_whole_give_every_record(spark, tmp_path):
    plain = [zlib.decompress(archives.record(k, f"http://x/{k}", bytes([65 + k]) * 3000), 31) for k in range(5)]
    # Deliberately damaged: the third record lacks its last 900 bytes.
    content = plain[0] + plain[1] + plain[2][:-900] + plain[3]
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(content) + gzip.compress(plain[4]))
    rows = archives.read_archives(spark, str(tmp_path)).collect()
    assert [(r.page_id, r.payload and bytes(r.payload[:1])) for r in rows] == [(0, b"A"), (1, b"B"), (None, None), (3, b"D"), (4, b"E")]
    start = len(plain[0] + plain[1])
    assert [r.gap is None for r in rows] == [True, True, False, True, True]
    assert f"bytes {start} to {start + len(plain[2]) - 900} of" in rows[2].gap


def test_pipeline_operators_take_the_real_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    n = spark.read.parquet(f"{folder}/documents.parquet").count()
    for query in (language.document_languages, similar.document_groups, repeats.documents_without_repeats):
        assert query(spark, folder).count() == n
    docs = language.document_languages(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text"), "doc_id")
    judged = docs.where("held_out AND lang IS NOT NULL AND text IS NOT NULL").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert judged > 0.97


def test_no_words_are_kept_after_packing(spark):
    docs = spark.range(0, 64, 1, 8).selectExpr("id AS doc_id", "concat('some words and number ', id) AS text")
    assert packing.token_pieces(docs, packing.default_tokenizer()).count() == 64
    with open(packing.default_tokenizer(), encoding="utf-8") as f:
        definition = f.read()

    def kept(batches):
        for _ in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(packing._tokenizer(definition).words)])], names=["words"])

    assert {r.words for r in docs.select("doc_id").mapInArrow(kept, "words long").collect()} == {0}
