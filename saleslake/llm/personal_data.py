"""Finding and masking personal data with column expressions only.

A regular expression proposes spans of each kind, a validator confirms them
(checksums for cards and IBANs, value ranges for addresses, digit counts for
phone numbers), and words near a span raise its score.  Email addresses, IP
addresses, cards and international phone numbers need no further evidence; the
other kinds are reported only from ``MIN_SCORE`` on, so a number in the form of
a social security number counts only near a word that says so.

Each pattern starts only where a run of its characters starts and never
backtracks into one, so that its cost is linear in the length of a text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_SCORE = 0.7
NEAR = 40  # code points on either side that are searched for context words


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: (F.ascii(d) - 48) * (1 + i % 2))
    return F.aggregate(each, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


def iban_valid(match: Column) -> Column:
    """Whether an IBAN's letters and digits leave the remainder 1 modulo 97."""
    compact = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.split(F.concat(F.substring(compact, 5, 99), F.substring(compact, 1, 4)), "")
    step = lambda rest, c: F.when(F.ascii(c) >= 65, rest * 100 + F.ascii(c) - 55).otherwise(rest * 10 + F.ascii(c) - 48)
    return F.aggregate(moved, F.lit(0), lambda rest, c: (step(rest, c) % 97).cast("int")) == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.  ``hint`` is a string that every match contains, if there is one."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    words: str
    hint: str = ""


LOCAL = "A-Za-z0-9._%+-"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
#: How many characters an IBAN has in each country, by the ISO 13616 registry.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}
IBAN = "|".join(f"(?:{'|'.join(c.split())})(?: ?[A-Z0-9]){{{n - 2}}}" for n, c in IBAN_LENGTHS.items())

BASE_KINDS = (
    Kind(
        "email",
        rf"(?:(?<![{LOCAL}])|\G)[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda m: F.lit(True),
        0.9,
        "e-?mail|contact|write",
        "@",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda m: m.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
        0.7,
        "address|host|server|ip",
    ),
    Kind(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        lambda m: F.when(F.length(_digits(m)).between(16, 19), luhn_valid(_digits(m))).otherwise(False),
        0.8,
        "card|visa|master|credit|pay",
    ),
    Kind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda m: F.length(_digits(m)).between(8, 15),
        0.7,
        "phone|tel|call|mobile|fax",
        "+",
    ),
)
MORE_KINDS = (
    Kind(
        "iban",
        f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{IBAN})(?![A-Za-z0-9])",
        iban_valid,
        0.8,
        "iban|account|bank",
    ),
    Kind(
        "ssn",
        "(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda m: ~m.rlike("^(?:000|666|9)|-00-|-0000$"),
        0.5,
        "ssn|social security",
    ),
)
KINDS = BASE_KINDS + MORE_KINDS


def _spans(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind with their scores, in text order."""
    # The texts between the matches and the matches themselves give every position.
    pieces = F.arrays_zip(
        F.split(text, kind.pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("hit")
    )
    none = F.lit(None).cast("array<struct<kind:string,start:int,end:int,score:double,hit:string>>")
    empty = F.coalesce(none, F.array().cast("array<struct<kind:string,start:int,end:int,score:double,hit:string>>"))

    def add(state: Column, piece: Column) -> Column:
        start = state["end"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["hit"]), F.lit(0))
        span = F.struct(
            F.lit(kind.name).alias("kind"),
            start.alias("start"),
            end.alias("end"),
            F.lit(kind.score).alias("score"),
            piece["hit"].alias("hit"),
        )
        good = F.coalesce(kind.valid(piece["hit"]), F.lit(False)) & piece["hit"].isNotNull()
        return F.struct(
            end.alias("end"), F.when(good, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans")
        )

    found = F.aggregate(pieces, F.struct(F.lit(0).alias("end"), empty.alias("spans")), add, lambda state: state["spans"])

    def scored(span: Column) -> Column:
        before = F.greatest(span["start"] - NEAR, F.lit(0))
        near = F.concat_ws(
            " ", text.substr(before + 1, span["start"] - before), text.substr(span["end"] + 1, F.lit(NEAR))
        )
        bonus = F.when(near.rlike(rf"(?i)\b(?:{kind.words})"), 0.2).otherwise(0.0)
        return F.struct(span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"), F.round(span["score"] + bonus, 2).alias("score"))

    found = F.filter(F.transform(found, scored), lambda span: span["score"] >= MIN_SCORE)
    return F.when(F.contains(text, F.lit(kind.hint)), found) if kind.hint else found


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``personal_data``: an array of ``kind, start, end, score`` by kind, then start.

    Positions are code points from 0, the end exclusive.  ``docs`` needs
    ``text``; all its columns stay, except that an own column
    ``personal_data`` is replaced.  Null and empty texts have no spans.
    """
    text = F.coalesce("text", F.lit(""))
    nothing = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
    return docs.withColumn("personal_data", F.concat(*(F.coalesce(_spans(text, kind), nothing) for kind in KINDS)))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each span of personal data in ``text`` by its kind in angle brackets.

    Overlapping spans become one mark.  The columns are those of ``docs``; texts
    without personal data, nulls included, stay as they are.
    """
    found = find_personal_data(docs.withColumn("_own", F.struct(*docs.columns)))
    text = F.col("text")
    in_order = F.array_sort(
        F.transform("personal_data", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    )

    def add(state: Column, span: Column) -> Column:
        mark = F.concat(text.substr(state["end"] + 1, span["start"] - state["end"]), F.lit("<"), span["kind"], F.lit(">"))
        return F.struct(
            F.greatest(state["end"], span["end"]).alias("end"),
            F.when(span["start"] >= state["end"], F.concat(state["out"], mark)).otherwise(state["out"]).alias("out"),
        )

    masked = F.aggregate(
        in_order,
        F.struct(F.lit(0).alias("end"), F.lit("").alias("out")),
        add,
        lambda state: F.concat(state["out"], text.substr(state["end"] + 1, F.length(text))),
    )
    masked = F.when(F.size("personal_data") > 0, masked).otherwise(text)
    return found.withColumn("_text", masked).select(
        *(F.col("_text").alias(c) if c == "text" else F.col("_own")[c].alias(c) for c in docs.columns)
    )


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
