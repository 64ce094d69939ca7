"""Phrases whose words occur together more often than their parts suggest.

All runs of up to three words are counted exactly, in memory that does not grow
with the corpus:

1. Each task counts in a trie over the digits of word ids.  Its leaves are containers,
   sorted arrays of phrases; one that grows too large bursts into one for each next digit.
2. When the trie is full, the containers with the rarest phrases leave it.  What has left
   is cut into runs by a hash of the first two words.  Large corpora have many such parts;
   they are cut in two steps, so that runs do not get shorter as the corpus grows.
3. Runs with equal prefixes meet in one task, which merges them.  A phrase of three
   words and the pair it begins with share a prefix, so pairs are sums over their runs,
   and only phrases that begin with a frequent pair need to be told apart.

Every position of a text is counted once, with as many of its next two words as
follow before the next punctuation mark.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslake.llm.tables import map_batches, stored
from saleslake.llm.words import Words, mix, split_words, text_slices, word_hashes

BREAKS = r"[.,;:!?\n-\r]"
ID_BITS = 21
ID = (1 << ID_BITS) - 1
#: Bits of a packed phrase that each level of the trie tells apart.
DIGIT = 3
#: Phrases of a container before it bursts.
BURST = 4096
#: Phrases, and distinct words, that one task remembers.
TRIE_PHRASES = 300_000
TRIE_WORDS = 200_000
#: Phrases that have left a task's trie and wait to be cut into runs, at 16 bytes each.
WAITING_PHRASES = 1_000_000
SLICE_BYTES = 2 << 20
#: Bytes of text, at most, whose phrases one task merges at a time.
MERGED_BYTES = 6 << 20
#: Parts into which a task cuts its phrases at once; more parts take a second step.
MOST_PARTS = 1000
SALTS = 64


class PhraseTrie:
    """Counts phrases of up to three word ids; id 0 stands for no word.

    Ids are packed into one integer, whose digits of ``DIGIT`` bits lead down the trie.
    ``children`` maps a language, the digits' shift and the digits so far to a container:
    phrases in ascending order and their counts.
    """

    def __init__(self) -> None:
        self.children: dict[tuple[int, int, int], tuple[np.ndarray, np.ndarray]] = {}
        self.burst: set[tuple[int, int, int]] = set()
        self.phrases = 0

    def add(self, language: int, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add distinct phrases in ascending order."""
        if len(keys):
            self._add((language, 3 * ID_BITS, 0), keys, counts)

    def _add(self, place: tuple[int, int, int], keys: np.ndarray, counts: np.ndarray) -> None:
        if place not in self.burst:
            if place in self.children:
                old = self.children.pop(place)
                self.phrases -= len(old[0])
                keys, counts = summed(np.concatenate((old[0], keys)), np.concatenate((old[1], counts)))
            if len(keys) <= BURST or not place[1]:
                self.children[place] = keys, counts
                self.phrases += len(keys)
                return
            self.burst.add(place)
        shift = place[1] - DIGIT
        ends = np.searchsorted(keys, (place[2] << DIGIT) + np.arange(1, 1 << DIGIT) << shift)
        start = 0
        for digit, end in enumerate([*ends.tolist(), len(keys)]):
            if end > start:
                self._add((place[0], shift, place[2] << DIGIT | digit), keys[start:end], counts[start:end])
            start = end

    def spill(self, left: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Remove whole containers, the rarest phrases first, until at most ``left`` phrases stay.

        Yields the phrases of each language, packed, and their counts.
        """
        taken: dict[int, list] = {}
        often = {place: counts.sum() / len(counts) for place, (_, counts) in self.children.items()}
        for place in sorted(often, key=often.get):
            if self.phrases <= left:
                break
            taken.setdefault(place[0], []).append(self.children.pop(place))
            self.phrases -= len(taken[place[0]][-1][0])
        if not self.children:
            self.burst.clear()
        for language, containers in taken.items():
            yield language, *map(np.concatenate, zip(*containers))


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order with the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[starts], np.add.reduceat(counts[order], starts)


def _packed(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


class _Counter:
    """Counts the phrases of one task and turns them into sorted runs."""

    def __init__(self, parts: int, width: int = 1) -> None:
        self.parts, self.width = parts, width
        self.languages: dict[str, int] = {}
        self._forget()

    def _forget(self) -> None:
        self.trie = PhraseTrie()
        self.ids: dict[str, int] = {".": 0}
        self.words: dict[int, np.ndarray] = {}
        self.waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

    def add(self, language: str, texts: pa.Array) -> None:
        spaced = pc.replace_substring_regex(pc.ascii_lower(texts), pattern=BREAKS, replacement=" . ")
        words = split_words(spaced)
        ids = self.ids
        table = np.fromiter([ids.setdefault(w, len(ids)) for w in words.distinct], np.int64, len(words.distinct))
        one = np.append(table[words.codes], (0, 0))
        two, three = one[1:].copy(), one[2:].copy()
        # The first word of a text does not follow the last one of the text before.
        starts = words.offsets[1:-1]
        two[starts[starts > 0] - 1] = 0
        three[starts[starts > 0] - 1] = 0
        three[starts[starts > 1] - 2] = 0
        one, two, three = one[:-2], two[:-1], three
        three = np.where(two == 0, 0, three)
        number = self.languages.setdefault(language, len(self.languages))
        counts = self.words.get(number, np.zeros(0, np.int64))
        new = np.bincount(one, minlength=len(ids))
        new[: len(counts)] += counts
        self.words[number] = new
        keys = (one << (2 * ID_BITS) | two << ID_BITS | three)[one > 0]
        self.trie.add(number, *np.unique(keys, return_counts=True))

    def runs(self, last: bool = False) -> Iterator[pa.RecordBatch]:
        """What has to leave memory: everything at the end, or with too many words or waiting phrases.

        Half of a full trie waits in plain arrays, so that runs are few and long.
        """
        everything = last or len(self.ids) > TRIE_WORDS
        if not everything and self.trie.phrases <= TRIE_PHRASES:
            return
        for number, keys, counts in self.trie.spill(0 if everything else TRIE_PHRASES // 2):
            self.waiting.setdefault(number, []).append((keys, counts))
        if not everything and sum(len(keys) for some in self.waiting.values() for keys, _ in some) <= WAITING_PHRASES:
            return
        texts = pa.array(list(self.ids), pa.string())
        hashes = word_hashes(Words(np.arange(len(texts)), np.array([0, len(texts)]), list(self.ids)))
        names = {number: language for language, number in self.languages.items()}
        while self.waiting:
            number, some = self.waiting.popitem()
            keys, counts = summed(*map(np.concatenate, zip(*some)))
            words = [keys >> (2 * ID_BITS), keys >> ID_BITS & ID, keys & ID]
            part = mix(hashes[words[0]] * np.uint64(3) + hashes[words[1]]) % np.uint64(self.parts)
            yield from self._cut(names[number], part.astype(np.int64), texts, words, counts)
        if everything:
            for number, counts in self.words.items():
                found = np.flatnonzero(counts)
                found = found[found > 0]
                # Runs of single words have parts of their own, below zero.
                part = (hashes[found] % np.uint64(self.parts)).astype(np.int64) - self.parts
                yield from self._cut(names[number], part, texts, [found], counts[found])
            self._forget()

    def _cut(self, language: str, part: np.ndarray, texts: pa.Array, words: list[np.ndarray], counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        order = np.argsort(part, kind="stable")
        columns = [texts.take(pa.array(ids[order])) for ids in words]
        table = pa.table([*columns, pa.array(counts[order])], names=[*"abc"[: len(words)], "n"])
        yield from _runs(language, part[order], table, self.width)


def _runs(language: str, part: np.ndarray, table: pa.Table, width: int = 1) -> Iterator[pa.RecordBatch]:
    """One run for every ``width`` parts of a table in their order; wide runs keep each row's part."""
    if width > 1:
        table = table.append_column("part", pa.array(part))
    numbers, starts = np.unique(part // width, return_index=True)
    for number, a, b in zip(numbers, starts, [*starts[1:], len(part)]):
        run = _packed(table.slice(a, b - a))
        yield pa.record_batch([[language], pa.array([number]), pa.array([run], pa.binary())], names=["lang", "part", "run"])


def _narrowed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut wide runs, which arrive in the order of their parts, into one run for each part."""
    now, tables = None, []

    def cut() -> Iterator[pa.RecordBatch]:
        table = pa.concat_tables(tables)
        part = table["part"].to_numpy()
        order = np.argsort(part, kind="stable")
        yield from _runs(now[0], part[order], table.drop_columns("part").take(pa.array(order)).combine_chunks())

    for batch in batches:
        for language, part, run in zip(*batch.columns):
            key = (language.as_py(), part.as_py())
            if tables and (key != now or sum(map(len, tables)) > WAITING_PHRASES):
                yield from cut()
                tables = []
            now = key
            tables.append(pa.ipc.open_stream(run.as_buffer()).read_all())
    if tables:
        yield from cut()


def _merged(runs: list[pa.Table]) -> pa.Table:
    keys = runs[0].column_names[:-1]
    sums = pa.concat_tables(runs).group_by(keys, use_threads=False).aggregate([("n", "sum")])
    return sums.rename_columns([*keys, "n"])


def _in_frequent_pairs(table: pa.Table, least: int) -> pa.Table:
    """The rows whose first two words occur ``least`` times; no phrase is more frequent than they are."""
    first, second = (table[c].combine_chunks().dictionary_encode() for c in "ab")
    pairs = first.indices.to_numpy().astype(np.int64) * len(second.dictionary) + second.indices.to_numpy()
    codes = pa.array(pairs).dictionary_encode().indices.to_numpy()
    sums = np.bincount(codes, table["n"].to_numpy())
    return table.filter(pa.array((sums >= least)[codes]))


def _phrase_rows(language: str, runs: list[pa.Table], least: int) -> Iterator[pa.RecordBatch]:
    """Frequent phrases of all runs, and for single words the sum over all of them."""

    def rows(found: pa.Table, size: int) -> Iterator[pa.RecordBatch]:
        found = found.filter(pc.greater_equal(found["n"], least)).combine_chunks()
        if size > 1:
            found = found.filter(pc.not_equal(found["abc"[size - 1]], "."))
        if found.num_rows:
            phrase = pc.binary_join_element_wise(*(found[c].combine_chunks() for c in "abc"[:size]), " ")
            yield pa.record_batch(
                [pa.array([language] * len(phrase)), phrase, pa.array([size] * len(phrase), pa.int32()), found["n"].combine_chunks()],
                names=["lang", "phrase", "size", "n"],
            )

    table = pa.concat_tables(runs)
    if table.num_columns == 2:
        yield from rows(_merged([table]), 1)
        total = pc.sum(table["n"]).as_py()
        yield pa.record_batch([[language], pa.array([None], pa.string()), pa.array([0], pa.int32()), [total]], names=["lang", "phrase", "size", "n"])
    else:
        table = _merged([_in_frequent_pairs(table, least)])
        yield from rows(table, 3)
        yield from rows(_merged([table.select(["a", "b", "n"])]), 2)


def count_phrases(docs: DataFrame, least: int) -> DataFrame:
    """Phrases of one to three words that occur ``least`` times in a language: ``lang, phrase, size, n``.

    Rows without a phrase, of size 0, add up to the number of words in each language.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // MERGED_BYTES + 1
    # A task cuts its phrases into few runs, however many parts there are.
    width = 1 if parts <= MOST_PARTS else math.isqrt(parts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _Counter(parts, width)
        for batch in batches:
            for rows, texts in text_slices(batch, SLICE_BYTES):
                for language in pc.unique(rows.column(0)).to_pylist():
                    counter.add(language, texts.filter(pc.equal(rows.column(0), language)))
                    yield from counter.runs()
        yield from counter.runs(last=True)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, runs, size = None, [], 0
        for batch in batches:
            for language, part, run in zip(*batch.columns):
                key = (language.as_py(), part.as_py())
                if key != now:
                    if runs:
                        yield from _phrase_rows(now[0], runs, least)
                    now, runs, size = key, [], 0
                runs.append(pa.ipc.open_stream(run.as_buffer()).read_all())
                size += runs[-1].num_rows
                if size > 2 * runs[0].num_rows + 500_000:
                    runs = [_merged(runs)]
                    size = runs[0].num_rows
        if runs:
            yield from _phrase_rows(now[0], runs, least)

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    schema = "lang string, part long, run binary"
    runs = map_batches(texts, count, schema).repartition("lang", "part").sortWithinPartitions("lang", "part")
    if width > 1:
        runs = map_batches(runs, _narrowed, schema).repartition("lang", "part").sortWithinPartitions("lang", "part")
    return map_batches(runs, merge, "lang string, phrase string, size int, n long")


def collocations(docs: DataFrame, top: int = 2000, least: int = 10) -> DataFrame:
    """The phrases of two or three words that hold together most, per language.

    ``docs`` needs ``lang`` and ``text``; other columns are ignored.  Words are what
    stands between spaces and tabs, with ASCII letters in lower case; phrases do not
    reach over punctuation marks or line breaks.

    A phrase that occurs ``a`` times, ``least`` or more, can be cut into two parts that
    occur ``l`` and ``r`` times.  Its score is ``a * a / (l * r)`` in millionths, rounded
    down, at the cut where that is lowest.  A pair that in half of its cases or more is
    part of one longer phrase is left out.  Returns the ``top`` phrases of each language:
    ``lang, rank, phrase, a, l, r, n, score``, where ``n`` counts the language's words.

    A null language counts as ``und``, a null text as empty.  Repeated rows count again.
    Ties go to the more frequent phrase, then to the one first in UTF-8 order.  An empty
    table gives an empty result.
    """
    counts = stored(count_phrases(docs, least), "phrase_counts")
    words = counts.where("size = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    known = counts.where("size > 0").select("lang", "phrase", "size", F.col("n").alias("a"))

    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")
    cuts = known.where("size > 1").select("lang", "phrase", "size", "a", cut)
    side = "substring_index(phrase, ' ', {})"
    cuts = cuts.withColumns({"left": F.expr(side.format("k")), "right": F.expr(side.format("k - size"))})
    part = lambda side, name: known.select("lang", F.col("phrase").alias(side), F.col("a").alias(name))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    # Products of counts can pass 64 bits; decimals hold 38 digits.
    wide = {c: f"CAST({c} AS DECIMAL(19, 0))" for c in "alr"}
    score = F.expr(f"(1000000 * {wide['a']} * {wide['a']}) DIV ({wide['l']} * {wide['r']})")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    longer = known.where("size = 3").select("lang", "a", F.explode(F.array(
        F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2)
    )).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where("within IS NULL OR 100 * within < 50 * a")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    rows = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    # First within shares of a language, so that no task ranks all of its phrases.
    rows = rows.withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(SALTS)))
    for keys in (["lang", "salt"], ["lang"]):
        rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    return rows.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
