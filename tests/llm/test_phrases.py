"""Phrase counts and collocations against a plain restatement, on texts made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from saleslake.llm import phrases
from saleslake.llm.jobs import phrase_collocations
from saleslake.llm.phrases import PhraseTrie, collocations


def plain(rows: list[tuple], top: int, least: int) -> list[tuple]:
    counts = defaultdict(Counter)
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                for k in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[k : k + size])] += 1
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        longest = Counter()
        for p, c in f.items():
            if len(p) == 3 and c >= least:
                for part in (p[:2], p[1:]):
                    longest[part] = max(longest[part], c)
        found = []
        for p, a in f.items():
            if len(p) > 1 and a >= least and not (longest[p] and 100 * longest[p] >= 50 * a):
                score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)
    words = ["New", "york", "city", "a", "B", "été", "É", " x", "z-1", "\U0001f600"]
    text = lambda n: "".join(rng.choices(words, range(10, 0, -1))[0] + rng.choice([" ", " ", " ", "\t ", ", ", ".", "\n", "\r\n"]) for _ in range(n))
    rows = [(rng.choice(["en", "en", "de", None]), text(rng.randrange(60))) for _ in range(150)]
    return rows + [("en", None), ("fr", ""), ("en", "new york city " * 3000), ("en", "a"), ("de", "b")] + rows[:5]


@pytest.mark.parametrize("merged_bytes", [2000, 1 << 24])
def test_collocations(spark, rows, merged_bytes, monkeypatch):
    monkeypatch.setattr(phrases, "MERGED_BYTES", merged_bytes)
    table = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, phrase int").repartition(5)
    for top, least in ((2000, 10), (7, 2)):
        assert sorted(map(tuple, collocations(table, top, least).collect())) == plain(rows, top, least)
    assert collocations(table.where("false")).collect() == []


def test_bursting_and_spilling(monkeypatch):
    """Subtrees that left a small trie add up to what was put in."""
    monkeypatch.setattr(phrases, "BURST", 5)
    rng, trie, want, got = random.Random(1), PhraseTrie(), Counter(), Counter()
    for _ in range(40):
        some = Counter((rng.randrange(3), rng.randrange(1, 4) << 42 | rng.randrange(6) << 21 | rng.randrange(6)) for _ in range(60))
        want += some
        for language in range(3):
            keys = sorted(k for lang, k in some if lang == language)
            trie.add(language, phrases.np.array(keys, "int64"), phrases.np.array([some[language, k] for k in keys]))
        for left in (50, 0)[: 1 + rng.randrange(2)]:
            for language, keys, counts in trie.spill(left):
                got.update({(language, k): n for k, n in zip(keys.tolist(), counts.tolist())})
            assert trie.phrases <= left
    for language, keys, counts in trie.spill(0):
        got.update({(language, k): n for k, n in zip(keys.tolist(), counts.tolist())})
    assert got == want and trie.phrases == 0 and not trie.burst


def test_given_table(spark, sf0001):
    docs = spark.read.parquet(sf0001 + "/documents.parquet")
    rows = [(r.lang, r.text) for r in docs.collect()]
    assert sorted(map(tuple, phrase_collocations(spark, sf0001).collect())) == plain(rows, 2000, 10)


def test_counting_keeps_few_rare_phrases_in_memory():
    rng = random.Random(5)
    counter, total = phrases._Counter(4), 0
    for k in range(8):
        counter.add("en", pa.array([" ".join(f"w{rng.randrange(100_000)}" for _ in range(100_000))]))
        for run in counter.runs(last=k == 7):
            if run["part"][0].as_py() >= 0:
                total += sum(pa.ipc.open_stream(run["run"][0].as_buffer()).read_all()["n"].to_pylist())
        assert counter.trie.phrases <= 300_000
    assert total == 800_000


def test_phrases_leave_a_task_in_few_runs():
    """Each run costs time of its own, so a full trie must not add one to every part."""
    rng = random.Random(6)
    counter, sizes = phrases._Counter(50), []
    for k in range(8):
        counter.add("en", pa.array([" ".join(f"w{rng.randrange(1000)}" for _ in range(100_000))]))
        for run in counter.runs(last=k == 7):
            if run["part"][0].as_py() >= 0:
                sizes.append(sum(pa.ipc.open_stream(run["run"][0].as_buffer()).read_all()["n"].to_pylist()))
    assert sum(sizes) == 800_000 and len(sizes) == 50


@pytest.mark.parametrize("waiting", [50, 1_000_000])
def test_many_parts_are_cut_in_two_steps(spark, rows, waiting, monkeypatch):
    monkeypatch.setattr(phrases, "MERGED_BYTES", 2000)
    monkeypatch.setattr(phrases, "MOST_PARTS", 3)
    monkeypatch.setattr(phrases, "WAITING_PHRASES", waiting)
    table = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    assert sorted(map(tuple, collocations(table, 2000, 2).collect())) == plain(rows, 2000, 2)
