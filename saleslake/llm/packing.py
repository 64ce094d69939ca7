"""Packing documents into fixed-length token sequences.

Documents keep the order in which they are read.  The token stream of a task is
cut into windows of at most ``length`` tokens; a dynamic programme chooses the
cuts among document ends, sentence ends and, where a sentence is long, word
ends, so that padding plus the penalties for cutting inside a document is
smallest.  The best earlier cut for each possible cut lies in a sliding window,
which a monotone queue searches in constant time on average.

Each task packs its own documents in chunks and carries the last, unfinished
window over to the next chunk.  What is left at the end is cut into lengths that
are powers of two, which need no padding.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from saleslake.llm.tables import map_batches
from saleslake.llm.words import code_words, text_slices

SENTENCE_PENALTY = 16
WORD_PENALTY = 256
#: Sentences of more tokens may be cut after a word, about every so many tokens.
LONG_SENTENCE = 128
SPACING = 32
#: Words whose ids are remembered before those met least are forgotten.
REMEMBERED_WORDS = 600_000
#: Bytes of text that are packed at a time.
SLICE_BYTES = 4 << 20
#: Words whose ids are put in place at a time.
PLACED_WORDS = 100_000
#: Latin letters without decomposed accents, perhaps followed by a full stop or comma.
PLAIN_WORD = "^[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+[.,]?$"


class WordTokens:
    """Token ids of single words, remembered across batches.

    The tokenizer drops white space and never merges across it, so a text's ids
    are those of its words in turn.  It also lower-cases, and splits a full stop or
    comma from the letters before it, so words of plain Latin letters are
    remembered in lower case and without that sign.

    Word ``k`` is ``words[k]``, has the ids ``pool[start[k]:start[k] + size[k]]`` and
    was asked for ``met[k]`` times, older times counting less.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.words = pa.array([], pa.string())
        self.pool = np.zeros(0, np.uint32)
        self.start = self.size = self.met = np.zeros(0, np.int64)
        self._numbers(pa.array(["", ".", ","]))

    @property
    def known(self) -> dict[str, int]:
        """The number of each remembered word."""
        return {word: k for k, word in enumerate(self.words.to_pylist())}

    def _forget(self) -> None:
        """Keep the words met more than once, at most half of what may be remembered."""
        kept = self.met > max(1, np.partition(self.met, -(REMEMBERED_WORDS // 2))[-(REMEMBERED_WORDS // 2)])
        kept[:3] = True  # the empty word and the two signs
        self.words = self.words.filter(pa.array(kept))
        self.pool = self.pool[np.repeat(kept, self.size)]
        self.size = self.size[kept]
        self.start = np.cumsum(self.size) - self.size
        self.met = self.met[kept] // 2

    def _remember(self, words: pa.Array) -> None:
        """Encode new words."""
        for first in range(0, len(words), 10_000):
            some = words.slice(first, 10_000).to_pylist()
            ids = [x.ids for x in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            size = np.fromiter(map(len, ids), np.int64, len(ids))
            self.start = np.concatenate((self.start, len(self.pool) + np.cumsum(size) - size))
            self.size = np.concatenate((self.size, size))
            self.pool = np.concatenate((self.pool, np.fromiter(chain.from_iterable(ids), np.uint32, int(size.sum()))))
        self.met = np.concatenate((self.met, np.zeros(len(words), np.int64)))
        self.words = pa.concat_arrays([self.words, words])

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """The number of each word, after encoding the new ones."""
        numbers = pc.index_in(words, value_set=self.words)
        if numbers.null_count:
            new, known = pc.unique(words.filter(pc.is_null(numbers))), len(self.words)
            self._remember(new)
            numbers = pc.coalesce(numbers, pc.add(pc.index_in(words, value_set=new), pa.scalar(known, pa.int32())))
        numbers = numbers.to_numpy()
        self.met[numbers] += 1
        return numbers

    def of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For each word the numbers of its two parts; the second is 0, the empty word, for most."""
        if len(self.words) > REMEMBERED_WORDS:
            self._forget()
        plain = pc.match_substring_regex(words, PLAIN_WORD)
        first = self._numbers(pc.if_else(plain, pc.utf8_lower(pc.utf8_rtrim(words, characters=".,")), words))
        second = np.zeros(len(words), np.int64)
        for number, sign in ((1, "."), (2, ",")):
            second[pc.and_(plain, pc.ends_with(words, sign)).to_numpy(zero_copy_only=False)] = number
        return first, second


@cache
def word_tokens(path: str) -> WordTokens:
    """One tokenizer for all tasks that a worker process runs, with one thread as each task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokens(path)


def _tokens(texts: pa.Array, vocabulary: WordTokens, end_id: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids of the texts, where each document ends, and the possible cuts with their penalties."""
    codes, offsets, distinct = code_words(texts)
    distinct = distinct.cast(pa.string())
    one, two = vocabulary.of(distinct)
    ending = pc.match_substring_regex(distinct, "[.!?]$").to_numpy(zero_copy_only=False)

    n_docs = len(offsets) - 1
    length = (vocabulary.size[one] + vocabulary.size[two])[codes]
    doc = np.repeat(np.arange(n_docs), np.diff(offsets))
    stop = np.cumsum(length) + doc  # each earlier document added its end id
    counts = np.bincount(doc, length, minlength=n_docs).astype(np.int64) + 1
    doc_ends = np.cumsum(counts)
    out = np.full(int(doc_ends[-1]), end_id, np.uint32)
    # Place the ids of all first parts, then those of the second parts behind them.
    for first in range(0, len(codes), PLACED_WORDS):
        some = slice(first, first + PLACED_WORDS)
        placed, begin = codes[some], stop[some] - length[some]
        for part, before in ((one, np.zeros_like(one)), (two, vocabulary.size[one])):
            size = vocabulary.size[part[placed]]
            within = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
            place = np.repeat(begin + before[placed], size) + within
            out[place] = vocabulary.pool[np.repeat(vocabulary.start[part[placed]], size) + within]
    sentences = stop[ending[codes]]
    return out, doc_ends, *_fewer_cuts(sentences, doc_ends, stop)


def _fewer_cuts(sentences: np.ndarray, docs: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cuts and penalties: ends of documents and sentences, and of some words within long sentences."""
    main = np.sort(np.concatenate((sentences, docs)), kind="stable")
    main = main[np.diff(main, prepend=-1) > 0]
    gap = np.diff(main, prepend=0)[np.minimum(np.searchsorted(main, words), len(main) - 1)]
    words = words[gap > LONG_SENTENCE]
    words = words[np.diff(words // SPACING, prepend=-1) > 0]
    words = words[main[np.searchsorted(main, words)] != words]  # a document's end follows every word
    cuts = np.concatenate((main, words))
    cost = np.where(docs[np.searchsorted(docs, main)] == main, 0, SENTENCE_PENALTY)
    order = np.argsort(cuts)
    return cuts[order], np.concatenate((cost, np.full(len(words), WORD_PENALTY)))[order]


def choose_cuts(cuts: np.ndarray, cost: np.ndarray, length: int) -> list[int]:
    """Ends of windows of at most ``length`` that minimise padding plus penalties.

    ``cuts`` are the possible ends in ascending order, the last being the end of
    the stream, and ``cost`` their penalties.  Where two neighbours lie further
    apart than a window, the gap gets cuts of its own.
    """
    cuts, cost = cuts[cuts > 0], cost[cuts > 0]
    gaps = np.flatnonzero(np.diff(cuts, prepend=0) > length)
    for k in gaps[::-1]:
        inner = np.arange((cuts[k - 1] if k else 0) + length, cuts[k], length)
        cuts, cost = np.insert(cuts, k, inner), np.insert(cost, k, np.full(len(inner), 2 * WORD_PENALTY))
    places, costs = [0, *cuts.tolist()], [0, *cost.tolist()]
    best, previous = [0] * len(places), [0] * len(places)
    queue = deque([0])  # cuts still in reach, by rising value of best + place
    for k in range(1, len(places)):
        while places[k] - places[queue[0]] > length:
            queue.popleft()
        previous[k] = queue[0]
        best[k] = best[queue[0]] + length - (places[k] - places[queue[0]]) + costs[k]
        value = best[k] + places[k]
        while queue and best[queue[-1]] + places[queue[-1]] >= value:
            queue.pop()
        queue.append(k)
    ends, k = [], len(places) - 1
    while k:
        ends.append(places[k])
        k = previous[k]
    return ends[::-1]


def pack(docs: DataFrame, tokenizer_path: str, length: int = 4096, end_id: int = 2) -> DataFrame:
    """Pack documents into sequences of at most ``length`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A
    document's tokens are those of ``tokenizer_path``, a file that every executor
    can read, without special tokens and followed by ``end_id``.  ``length`` is a
    power of two.  Returns one row per piece of a document: ``doc_id, start``
    (tokens of the document before the piece), ``length, ids`` (little-endian
    unsigned 32-bit), ``doc_tokens, sequence_id, offset`` (place in the sequence).
    Each token lies in exactly one piece and a sequence has no gaps.

    Null and empty texts consist of ``end_id`` alone.  Repeated rows, and rows
    without a ``doc_id``, are packed like any other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = word_tokens(tokenizer_path)
        sequence = TaskContext.get().partitionId() << 33
        # What the last chunk left: ids, cuts and, for each document piece, its id, start, end and size.
        ids, cuts, cost = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        owner, begun, ends_at, total = [], np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

        def emit(ends: list[int]) -> pa.RecordBatch:
            nonlocal sequence, ids, cuts, cost, owner, begun, ends_at, total
            ends = np.array(ends, np.int64)
            marks = np.unique(np.concatenate(([0], ends, ends_at[ends_at < ends[-1]])))
            start, stop = marks[:-1], marks[1:]
            doc, window = np.searchsorted(ends_at, stop), np.searchsorted(ends, stop)
            doc_start = np.concatenate(([0], ends_at))[doc]
            raw = ids.astype("<u4", copy=False)
            batch = pa.record_batch(
                [
                    pa.array([owner[d] for d in doc], pa.int64()),
                    pa.array(start - doc_start + begun[doc]),
                    pa.array(stop - start),
                    pa.array([raw[a:b].tobytes() for a, b in zip(start, stop)], pa.binary()),
                    pa.array(total[doc]),
                    pa.array(sequence + window),
                    pa.array(start - np.concatenate(([0], ends))[window]),
                ],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )
            sequence += len(ends)
            done = int(ends[-1])
            rest = int(np.searchsorted(ends_at, done, side="right"))
            if rest < len(ends_at):
                begun = begun[rest:].copy()
                begun[0] += done - (int(ends_at[rest - 1]) if rest else 0)
            else:
                begun = begun[rest:]
            owner, total, ends_at = owner[rest:], total[rest:], ends_at[rest:] - done
            ids, cost, cuts = ids[done:], cost[cuts > done], cuts[cuts > done] - done
            return batch

        for batch in batches:
            for rows, texts in text_slices(batch, SLICE_BYTES):
                more, doc_ends, more_cuts, more_cost = _tokens(texts, vocabulary, end_id)
                base = len(ids)
                ids = np.concatenate((ids, more))
                cuts, cost = np.concatenate((cuts, more_cuts + base)), np.concatenate((cost, more_cost))
                owner = owner + rows.column(0).to_pylist()
                begun = np.concatenate((begun, np.zeros(len(doc_ends), np.int64)))
                total = np.concatenate((total, np.diff(doc_ends, prepend=0)))
                ends_at = np.concatenate((ends_at, doc_ends + base))
                ends = choose_cuts(cuts, cost, length)
                if len(ends) > 1:
                    yield emit(ends[:-1])
        if len(ids):
            left = len(ids)
            yield emit(np.cumsum([1 << k for k in range(left.bit_length() - 1, -1, -1) if left >> k & 1]).tolist())

    return map_batches(
        docs.select("doc_id", "text"),
        run,
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )
