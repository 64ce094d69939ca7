"""The corpus operators against plain restatements, on small rows made up for these tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from saleslake.llm.components import connected_components
from saleslake.llm.fingerprints import edit_resistance
from saleslake.llm.mixing import mixing_rates
from saleslake.llm.near_duplicates import chunks_needed, near_duplicates, without_near_duplicates
from saleslake.llm import packing
from saleslake.llm.packing import WordTokens, choose_cuts, pack
from saleslake.llm.personal_data import find_personal_data, mask_personal_data, span_list
from saleslake.llm.quality import score_quality
from saleslake.llm.repeated_passages import _compact, _list_stretches, _mark_paths, remove_repeated_passages
from saleslake.llm.similar_vectors import similar_vectors
from saleslake.llm.toxicity import score_toxicity
from saleslake.llm.url_filter import judge_urls

WORDS = [a + b for a in "bdfglmnprst" for b in ("a", "en", "io", "ur", "ost")]
SCHEMA = "doc_id long, text string, lang string, component string, keys string"


def prose(rng: random.Random, n: int) -> list[str]:
    return [rng.choice(WORDS) + rng.choice(WORDS) + rng.choice(["", "", "", ".", ","]) for _ in range(n)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Copies, near copies, shared passages, and texts that are null, empty, short or very long."""
    rng = random.Random(5)
    base, passage = prose(rng, 150), prose(rng, 70)
    texts = [None, "", "  \n ", "one", "one two three", "one two three", " ".join(prose(rng, 9000))]
    for k in range(40):
        edited = list(base)
        for _ in range(k % 7):
            edited[rng.randrange(len(edited))] = rng.choice(WORDS)
        texts.append(" ".join(edited))
    texts += [" ".join(prose(rng, 30) + passage + prose(rng, 30)) for _ in range(10)]
    texts += [" ".join(base), "a a a " * 60, "b a a a " * 50]
    out = [(k * 3, t, "en", "x", "y") for k, t in enumerate(texts)]
    rng.shuffle(out)
    return out + [out[0]] + [(None, "text without an id", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def reachable(ids: list, linked) -> dict:
    """The smallest id that each id reaches over links."""
    low = {i: i for i in ids}
    pairs = [(a, b) for a in low for b in low if a < b and linked(a, b)]
    while True:
        new = dict(low)
        for a, b in pairs:
            new[a] = new[b] = min(new[a], new[b])
        if new == low:
            return low
        low = new


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 60).select("id", (F.col("id") - 1).alias("other"))
    found = {r["id"]: r["component"] for r in connected_components(links).collect()}
    assert found == dict.fromkeys(range(1, 60), 0)


def test_near_duplicates_equal_a_comparison_of_all_pairs(docs, rows, empty):
    sets = {i: shingles(t) for i, t, *_ in rows if i is not None}
    same = lambda a, b: 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0
    expected = reachable(list(sets), same)
    found = near_duplicates(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        if r["doc_id"] is None:
            assert r["kept"] and r["component_id"] is None
        else:
            want = expected[r["doc_id"]]
            assert (r["n_shingles"], r["component_id"], r["kept"]) == (len(sets[r["doc_id"]]), want, want == r["doc_id"])
    assert near_duplicates(empty).count() == 0
    assert without_near_duplicates(docs).columns == docs.columns


def test_the_pipeline_drops_documents_that_overlap_by_80_percent(spark):
    base = prose(random.Random(12), 100)
    edited = [*base[:30], "other", *base[31:60], "words", *base[61:]]
    one, two = shingles(" ".join(base)), shingles(" ".join(edited))
    assert 0.80 <= len(one & two) / len(one | two) < 0.85
    pair = spark.createDataFrame([(1, " ".join(base)), (2, " ".join(edited))], "doc_id long, text string")
    assert [r["doc_id"] for r in corpus_pipeline.keep_one_of_each_group(spark, pair, "").collect()] == [1]
    assert without_near_duplicates(pair).count() == 2


def test_pairs_at_any_threshold_meet_on_a_key():
    for percent in (70, 80, 85, 95, 100):
        same = percent / 100
        missed = 1 - same**6 - 6 * (1 - same) * same**5
        assert missed ** chunks_needed(percent, 6) < 2e-6
    assert chunks_needed(85, 6) == 9


def test_repeated_passages_equal_a_window_by_window_search(docs, rows, empty):
    first, expected = {}, {}
    for i, text, *_ in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        words = (text or "").encode().split()
        gone = set()
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k : k + 50]), i) < i:
                gone |= set(range(k, k + 50))
        expected[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    found = remove_repeated_passages(docs).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in found if r["doc_id"] is not None} == expected
    assert sum(n for _, n, _ in expected.values()) > 500
    assert remove_repeated_passages(empty).count() == 0


def test_similar_vectors_equal_a_full_product(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 16))
    made = [(centres[k % 6] + 0.35 * rng.normal(size=16)).tolist() for k in range(90)]
    made += [made[0], made[0], [0.0] * 16, None, [float("nan")] * 16, [None] * 16, [1.0, 2.0], []]
    vectors = spark.createDataFrame(list(enumerate(made)), "vec_id long, embedding array<double>")
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v in enumerate(made[:92])}
    linked = lambda a, b: float(usable[a] @ usable[b]) >= 0.9
    low = reachable(list(usable), linked)
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in similar_vectors(vectors).collect()}
    expected = {i: (sum(linked(i, j) for j in usable if j != i), low[i]) for i in usable}
    assert found == {i: expected.get(i, (0, i)) for i in range(len(made))}
    assert sum(n for n, _ in found.values()) > 50
    assert similar_vectors(vectors.limit(0)).count() == 0


def test_packing_keeps_every_token_once(docs, rows, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = pack(docs, path, length=256).collect()
    sequences: dict[int, list] = {}
    for p in pieces:
        sequences.setdefault(p["sequence_id"], []).append(p)
    for own in sequences.values():
        own.sort(key=lambda p: p["offset"])
        assert [p["offset"] for p in own] == np.cumsum([0, *(p["length"] for p in own)])[:-1].tolist()
        assert sum(p["length"] for p in own) <= 256
    once = [i for i, *_ in rows if [r[0] for r in rows].count(i) == 1]
    for i, text, *_ in rows:
        if i in once:
            own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"])
            ids = np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist()
            assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    assert pack(empty, path).count() == 0


def test_packing_remembers_the_words_that_recur(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 100)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    vocabulary, tokenizer = WordTokens(path), Tokenizer.from_file(path)
    for k in range(3):
        words = ["the", "house.", *(f"{k}x{i}" for i in range(30))]
        parts = vocabulary.of(pa.array(words))
        ids = [[i for n in pair for i in vocabulary.pool[vocabulary.start[n] :][: vocabulary.size[n]]] for pair in zip(*parts)]
        assert ids == [tokenizer.encode(w, add_special_tokens=False).ids for w in words]
    for new in ([f"y{i}" for i in range(100)], ["z"]):
        vocabulary.of(pa.array(new))
    assert {"the", "house"} <= vocabulary.known.keys() and len(vocabulary.known) < 10


def test_packing_remembers_the_words_met_most(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 100)
    vocabulary = WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    words = [a + b for a in WORDS[:9] for b in WORDS[:10]]  # 90, more than half of what is remembered
    for some in (words, words, words[:20], words[:20], [f"y{i}" for i in range(20)], ["z"]):
        vocabulary.of(pa.array(some))
    assert set(words[:20]) <= vocabulary.known.keys() and len(vocabulary.known) < 50


def test_cuts_cost_no_more_than_any_other_choice():
    rng = random.Random(9)
    for _ in range(50):
        cuts = sorted(rng.sample(range(1, 60), 9))
        cost = [rng.choice([0, 3, 8]) for _ in cuts]
        if max(np.diff([0, *cuts])) > 20:
            continue
        best = {0: 0}
        for place, penalty in zip(cuts, cost):
            best[place] = min(best[p] + 20 - (place - p) + penalty for p in best if place - p <= 20)
        chosen = choose_cuts(np.array(cuts), np.array(cost), 20)
        total = sum(20 - (b - a) + cost[cuts.index(b)] for a, b in zip([0, *chosen], chosen))
        assert total == best[cuts[-1]]


def test_personal_data_spans_and_masks(spark):
    # Made-up data: none of these belongs to a person.
    texts = {
        1: "Write to a.b+c@mail.example.com. or x@y; 10.0.0.255 but not 10.0.0.256",
        2: "card 4111 1111 1111 1111, not 4111 1111 1111 1112; call +1 (555) 010-9999.",
        3: "IBAN GB82 WEST 1234 5698 7654 32 and GB82 WEST 1234 5698 7654 33",
        4: "ssn 123-45-6789 is one, " + "x " * 40 + "987-65-4321 and 123-45-6788 are parts",
        5: "a" * 50_000 + "1" * 50_000,
        6: None,
        7: "ü😀 q@w.ee",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = find_personal_data(docs).select("doc_id", span_list(F.col("personal_data")).alias("s")).collect()
    spans = {r["doc_id"]: [x for x in r["s"].split(",") if x] for r in found}
    cut = lambda i: [(s.split(":")[0], texts[i][int(s.split(":")[1]) : int(s.split(":")[2])]) for s in spans[i]]
    assert cut(1) == [("email", "a.b+c@mail.example.com"), ("ip", "10.0.0.255")]
    assert cut(2) == [("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert cut(3) == [("iban", "GB82 WEST 1234 5698 7654 32")]
    assert cut(4) == [("ssn", "123-45-6789")]
    assert cut(7) == [("email", "q@w.ee")]
    assert spans[5] == spans[6] == []
    masked = {r["doc_id"]: r["text"] for r in mask_personal_data(docs).collect()}
    assert masked[2] == "card <card>, not 4111 1111 1111 1112; call <phone>."
    assert masked[6] is None and masked[5] == texts[5] and masked[7] == "ü😀 <email>"


def test_fingerprints_follow_edits(docs, rows, empty):
    found = edit_resistance(docs).collect()
    assert len(found) == len(rows)
    order = sorted({(i, t or "") for i, t, *_ in rows if i is not None}, reverse=True)
    for k, (i, text) in enumerate(order):
        n = len(text) // 3
        edited = text[: len(text) - n] + order[(k + 1) % len(order)][1][:n]
        r = next(r for r in found if r["doc_id"] == i)
        assert (r["n_chars"], r["edited_text"]) == (len(text), edited)
        assert (r["fingerprint"] == r["edited_fingerprint"]) == (edited == text) == (r["near_edited"] == 1)
    assert edit_resistance(empty).count() == 0


def test_quality_on_held_out_documents(spark, empty):
    rng = random.Random(2)
    good = lambda: " ".join(prose(rng, rng.randint(20, 200)))
    bad = (lambda: f"{rng.choice(WORDS)} " * 50, lambda: good().upper().replace(" ", "!! "), lambda: good().replace(" ", "### "))
    made = [(i, good() if i % 3 else rng.choice(bad)(), int(i % 3 > 0)) for i in range(300)]
    table = spark.createDataFrame([*made, (300, None, 0)], "doc_id long, text string, quality int")
    scores = score_quality(table.drop("quality"), table.drop("text"), F.col("doc_id") < 150).collect()
    right = [(r["score"] >= 0.5) == bool(made[r["doc_id"]][2]) for r in scores if 150 <= r["doc_id"] < 300]
    assert len(scores) == 301 and np.mean(right) > 0.95
    assert score_quality(empty, table).count() == 0
    assert {r["score"] for r in score_quality(table, table.limit(0)).collect()} == {0.5}


def test_toxicity_on_held_out_documents(spark, empty):
    rng = random.Random(4)
    # Made-up stems that stand for abuse.
    made = []
    for i in range(400):
        words = prose(rng, rng.randint(10, 150))
        for _ in range(rng.randint(2, 6) if i % 4 == 0 else 0):
            words.insert(rng.randrange(len(words)), rng.choice(["zwork", "zwork", "qvexx"]) + rng.choice(WORDS))
        made.append((i, " ".join(words), 0, int(i % 4 == 0)))
    table = spark.createDataFrame(made, "doc_id long, text string, junk int, toxic int")
    scores = score_toxicity(table, table.where("doc_id < 250"), ("junk", "toxic")).collect()
    right = [(r["toxic"] >= 0.5) == bool(made[r["doc_id"]][3]) for r in scores if r["doc_id"] >= 250]
    assert np.mean(right) > 0.95
    assert score_toxicity(empty, table, ("junk", "toxic")).count() == 0
    assert {r["toxic"] for r in score_toxicity(table, table.limit(0), ("junk", "toxic")).collect()} == {0.0}


def test_mixture_meets_the_targets(spark, docs, empty):
    rng = random.Random(6)
    common = {"en": ["the", "of", "and"], "de": ["der", "und", "ein"]}
    language = lambda i: "en" if i % 4 else "de"
    text = lambda i: " ".join(f"{rng.choice(common[language(i)])} {w}" for w in prose(rng, 50))
    made = [(i, text(i), language(i)) for i in range(200)]
    table = spark.createDataFrame(made, "doc_id long, text string, domain string")
    found = mixing_rates(table, table.where("doc_id < 100"), {"en": 1.0, "de": 1.0}).collect()
    assert np.mean([(r["membership"][0] > 0.5) == (made[r["doc_id"]][2] == "en") for r in found]) == 1
    expected = np.sum([np.array(r["membership"]) * r["tokens"] * r["rate"] for r in found], axis=0)
    assert expected[1] / expected[0] == pytest.approx(1, abs=0.02)
    assert min(r["occurrences"] for r in found) >= 1
    assert mixing_rates(empty, table, {"en": 1.0, "de": 1.0}).count() == 0
    assert {r["occurrences"] for r in mixing_rates(docs, table.limit(0), {"en": 1.0, "de": 1.0}).collect()} == {1}


def test_url_rules_and_form(spark):
    rng = random.Random(8)
    word = lambda: rng.choice(WORDS) + rng.choice(WORDS)
    known = [(f"https://{word()}.example/{word()}", 0) for _ in range(150)]
    known += [(f"http://{word()}-{rng.randrange(10**8)}.example/?a={rng.randrange(999)}&b=1&c=2", 1) for _ in range(150)]
    labelled = spark.createDataFrame(known[::2], "url string, blocked int")
    rules = {"net/": "block", "shop.net/en/": "allow"}
    fixed = {
        "HTTPS://WWW.Shop.NET/en/1?x=1": ("www.shop.net", "/en/1", "shop.net/en/", "allow"),
        "http://shop.net/EN/": ("shop.net", "/EN/", "net/", "block"),
        "http://planet/": ("planet", "/", None, None),
        "http://a.net#top": ("a.net", "", None, None),
        "no address": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate([*fixed, *(u for u, _ in known[1::2])])], "page_id long, url string")
    found = {r["page_id"]: r for r in judge_urls(pages, labelled, rules).collect()}
    for i, (host, path, rule, verdict) in enumerate(fixed.values()):
        assert (found[i]["host"], found[i]["path"], found[i]["rule"]) == (host, path, rule)
        assert verdict is None or found[i]["verdict"] == verdict
    right = [(found[len(fixed) + k]["verdict"] == "block") == bool(b) for k, (_, b) in enumerate(known[1::2])]
    assert np.mean(right) > 0.95
    assert judge_urls(pages, labelled.limit(0), rules).where("rule IS NULL AND verdict = 'block'").count() == 0


def test_paths_that_do_not_branch_are_compacted(spark):
    rng = random.Random(8)
    passage, tail = prose(rng, 900), prose(rng, 200)
    texts = [passage, prose(rng, 80) + passage + prose(rng, 80), passage + tail, passage[:400] + tail, passage + passage]
    docs = spark.createDataFrame([(k, " ".join(t), 0) for k, t in enumerate(texts)], "doc_id long, text string, text_key long")
    stretches = _list_stretches(docs, 50)
    placed = stretches.drop("before", "after").join(_mark_paths(stretches), ["kmer", "content"]).where("first_doc < doc_id")
    paths = _compact(placed)
    covered = lambda df: {(r.doc_id, k) for r in df.collect() for k in range(r.first, r.last + 1)}
    assert covered(paths) == covered(placed)
    assert 4 <= paths.count() < placed.count() / 5
