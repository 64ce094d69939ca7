"""Document fingerprints as Merkle trees over sections, paragraphs and clauses.

A text is cut into sections (after blank lines), paragraphs (after line breaks)
and clauses, without losing a character.  Clauses are hashed, and the hashes of
each level are hashed into the level above, up to the root.  Equal roots mean
equal texts; where roots differ, following the hashes that differ locates the edit.

A fingerprint is the tree in text order, as one string: ``root:`` and the sections
with ``/`` between them.  A section is its hash, ``=`` and its paragraphs with ``,``
between them; a paragraph is its hash, ``-`` and the hashes of its clauses.  Below
the root a hash has six hexadecimal digits.  Two stored fingerprints can be compared
without their texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslake.llm.tables import stored

SECTION = r"(?<=\n\n)(?!\n)"
PARAGRAPH = r"(?<=\n)(?!\n)"
CLAUSE = r"(?<=[.,;:!?|] )"


def merkle_tree(text: Column) -> Column:
    """Sections of paragraphs of clause hashes."""
    clauses = lambda p: F.transform(F.split(p, CLAUSE), lambda c: F.lower(F.lpad(F.hex(F.xxhash64(c)), 16, "0")))
    return F.transform(F.split(text, SECTION), lambda s: F.transform(F.split(s, PARAGRAPH), clauses))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def fingerprint(tree: Column) -> Column:
    """The root over the tree and the hashes below it, as one string."""

    def node(parts: Column, mark: str, between: str) -> Column:
        """Hash of the parts' hashes, and the parts' text behind its beginning."""
        digest = F.sha2(F.array_join(parts["hash"], ""), 256)
        below = F.array_join(parts["text"], between)
        return _once(digest, lambda h: F.struct(h.alias("hash"), F.concat(F.substring(h, 1, 6), F.lit(mark), below).alias("text")))

    clause = lambda c: F.struct(c.alias("hash"), F.substring(c, 1, 6).alias("text"))
    paragraph = lambda clauses: _once(F.transform(clauses, clause), lambda parts: node(parts, "-", ""))
    section = lambda paragraphs: _once(F.transform(paragraphs, paragraph), lambda parts: node(parts, "=", ","))
    return _once(
        F.transform(tree, section),
        lambda parts: F.concat(F.sha2(F.array_join(parts["hash"], ""), 256), F.lit(":"), F.array_join(parts["text"], "/")),
    )


def _differing(one: Column, other: Column, use: Callable[[Column, Column], Column]) -> Column:
    """``use(place, counterpart)`` for each place of ``one`` that differs from ``other``.

    Equal parts at the beginning and at the end are set aside, so that what follows
    an insertion does not count as changed.  The parts left are compared in order; one
    without a counterpart has null.
    """

    def equal_at_start(a: Column, b: Column, most: Column) -> Column:
        places = F.filter(F.sequence(F.lit(0), most), lambda k: (k == most) | (F.get(a, k) != F.get(b, k)))
        return F.get(places, F.lit(0))

    def after(start: Column) -> Column:
        most = F.least(F.size(one), F.size(other)) - start
        return _once(equal_at_start(F.reverse(one), F.reverse(other), most), lambda end: between(start, end))

    def between(start: Column, end: Column) -> Column:
        places = F.filter(F.sequence(F.lit(0), F.size(one)), lambda k: (k >= start) & (k < F.size(one) - end))
        counterpart = lambda k: F.when(k < F.size(other) - end, F.get(other, k))
        changed = F.filter(places, lambda k: ~F.get(one, k).eqNullSafe(counterpart(k)))
        return F.transform(changed, lambda k: use(k, counterpart(k)))

    return _once(equal_at_start(one, other, F.least(F.size(one), F.size(other))), after)


def changed_places(one: Column, other: Column) -> Column:
    """Where the text of fingerprint ``one`` differs from that of ``other``.

    An array of ``section, paragraph, clause``, counted from 0 in the text of ``one``;
    branches with equal hashes are not entered.  Clauses that only ``other`` has are
    found with the arguments swapped.  Equal texts give an empty array.  The line
    breaks that close a section are followed by an empty paragraph, which counts too.
    """
    empty = F.lit("")
    parts = lambda node, mark, between: F.split(F.substring_index(F.coalesce(node, empty), mark, -1), between)
    clauses = lambda p: F.regexp_extract_all(F.substring_index(F.coalesce(p, empty), "-", -1), F.lit("[0-9a-f]{6}"), F.lit(0))

    def in_section(a: Column, b: Column, s: Column) -> Column:
        return _once(F.struct(parts(a, "=", ",").alias("a"), parts(b, "=", ",").alias("b")), lambda x: F.flatten(
            _differing(x["a"], x["b"], lambda p, q: in_paragraph(F.get(x["a"], p), q, s, p))
        ))

    def in_paragraph(a: Column, b: Column, s: Column, p: Column) -> Column:
        place = lambda c, _: F.struct(s.alias("section"), p.alias("paragraph"), c.alias("clause"))
        return _once(F.struct(clauses(a).alias("a"), clauses(b).alias("b")), lambda x: _differing(x["a"], x["b"], place))

    sections = F.struct(parts(one, ":", "/").alias("a"), parts(other, ":", "/").alias("b"))
    found = _once(sections, lambda x: F.flatten(
        _differing(x["a"], x["b"], lambda s, t: in_section(F.get(x["a"], s), t, s))
    ))
    return F.when(one.isNotNull() & other.isNotNull(), found)


def likeness(one: Column, other: Column) -> Column:
    """Share of the clauses of the richer text that the other has too, 1 for equal roots."""
    leaves = lambda x: F.array_distinct(F.regexp_extract_all(F.substring_index(x, ":", -1), F.lit("[0-9a-f]{6}(?![=-])"), F.lit(0)))
    a, b = leaves(one), leaves(other)
    share = F.size(F.array_intersect(a, b)) / F.greatest(F.size(a), F.size(b))
    return F.when(F.substring_index(one, ":", 1) == F.substring_index(other, ":", 1), 1.0).otherwise(
        F.least(share, F.lit(0.999999))
    )


def fingerprints(docs: DataFrame) -> DataFrame:
    """Add ``fingerprint`` to ``docs``, of ``text``; a null text counts as empty."""
    return docs.withColumn("fingerprint", fingerprint(merkle_tree(F.coalesce("text", F.lit("")))))


def followers(rows: DataFrame) -> DataFrame:
    """For each distinct ``doc_id, text_key``, the next one in descending order, the first after the last.

    Ids are dealt out by ranges, ordered within each range, and the ranges are
    linked through their first rows, of which there is one per partition.
    """
    key = ["doc_id", "text_key"]
    dealt = rows.where("doc_id IS NOT NULL").groupBy(*key).agg(F.first("n_chars").alias("n_chars"))
    dealt = stored(dealt.repartitionByRange(F.desc("doc_id")).withColumn("part", F.spark_partition_id()), "id_ranges")
    order = [F.desc("doc_id"), F.asc("text_key")]
    inside = Window.partitionBy("part").orderBy(*order)
    entry = F.struct(*key)
    linked = dealt.withColumn("next", F.lead(entry).over(inside)).withColumn("place", F.row_number().over(inside))
    heads = linked.where("place = 1").select("part", entry.alias("head"))
    ranges = Window.partitionBy(F.lit(0)).orderBy("part")
    heads = heads.select(
        "part",
        F.coalesce(
            F.lead("head").over(ranges),
            F.first("head").over(ranges.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
        ).alias("next_head"),
    )
    return linked.join(heads, "part").select(*key, "n_chars", F.coalesce("next", "next_head").alias("next"))


def edit_resistance(docs: DataFrame) -> DataFrame:
    """Compare each document's fingerprint with that of an edited copy and of another document.

    The copy has its last third replaced by the beginning of the document that
    follows in descending order of ``doc_id``.  ``docs`` needs ``doc_id`` and
    ``text``; other columns are ignored.  Returns one row per input row:
    ``doc_id, n_chars, edited_text, fingerprint, edited_fingerprint,
    near_edited, near_next``.

    A null text counts as empty.  Repeated rows take one place in the order.  A
    row without a ``doc_id`` has no follower: its edited text stays unchanged and
    ``near_next`` is null.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text")).select(
        "doc_id", "text", F.xxhash64("text").alias("text_key"), F.length("text").cast("long").alias("n_chars")
    )
    order = stored(followers(rows), "followers")
    beginnings = order.select(
        F.col("next.doc_id").alias("doc_id"),
        F.col("next.text_key").alias("text_key"),
        F.struct("doc_id", "text_key").alias("before"),
        F.floor(F.col("n_chars") / 3).cast("int").alias("wanted"),
    )
    # Both joins read the same shuffled texts.
    texts = rows.where("doc_id IS NOT NULL").select("doc_id", "text_key", "text")
    beginnings = (
        fingerprints(texts.join(beginnings, ["doc_id", "text_key"]))
        .select(
            F.col("before.doc_id").alias("doc_id"),
            F.col("before.text_key").alias("text_key"),
            F.substring("text", F.lit(1), F.col("wanted")).alias("beginning"),
            F.col("fingerprint").alias("next_fingerprint"),
        )
        .dropDuplicates(["doc_id", "text_key"])
    )
    alone = rows.where("doc_id IS NULL").select("doc_id", "text_key", "text")
    both = texts.join(beginnings, ["doc_id", "text_key"], "left").unionByName(alone, allowMissingColumns=True)
    n = F.length("text")
    edited = F.when(
        F.col("next_fingerprint").isNotNull(),
        F.concat(F.substring("text", F.lit(1), n - F.floor(n / 3).cast("int")), "beginning"),
    ).otherwise(F.col("text"))
    marked = fingerprints(both.withColumn("edited_text", edited)).withColumn(
        "edited_fingerprint", fingerprint(merkle_tree(F.col("edited_text")))
    )
    return marked.select(
        "doc_id",
        n.cast("long").alias("n_chars"),
        "edited_text",
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
