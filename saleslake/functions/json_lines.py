"""Column expressions that read one raw JSON line as a sales record.

Parsing rules:

* A line is a record only if it is a single JSON object.  Anything else
  (truncated text, a bare ``null``, an array, a scalar) yields all fields null.
* Field names match case-sensitively; fields outside the fourteen are ignored.
* Text fields take a JSON string unchanged, or the JSON text of a number or
  boolean.
* ``quantity_sold`` takes a JSON integer within the 32-bit range, else null.
* ``unit_price`` and ``total_amount`` take any JSON number, and the strings
  ``NaN``, ``Infinity`` and ``-Infinity``; every other string is null.

Everything runs in the JVM: ``json_object_keys`` tells objects apart and
``from_json`` converts the fields with partial results, so one bad field
does not null its neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from saleslake.schemas import NUMERIC_FIELDS, RAW_SCHEMA, RECORD_FIELDS

# The only strings accepted as non-finite prices and totals.
NON_FINITE_TEXTS = ["NaN", "Infinity", "-Infinity"]
# A raw value that may stand for a non-finite number: one of those strings or a JSON number.
ACCEPTED_RAW_PATTERN = "^(" + "|".join(NON_FINITE_TEXTS) + "|-?[0-9].*)$"


def is_json_object(line: Column) -> Column:
    """True when the line is one JSON object; false for any other text.

    The readers behind ``from_json`` stop at the end of the first object and
    take single quotes.  As the only element of an array, a line must end with its
    object, and the strict parser takes double quotes only.
    """
    alone = F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1
    return F.coalesce(F.json_object_keys(line).isNotNull() & alone & F.try_parse_json(line).isNotNull(), F.lit(False))


def guard_non_finite(line: Column, value: Column, field: str) -> Column:
    """Null a non-finite price or total unless it came from an accepted form.

    ``from_json`` also accepts spellings such as ``"+INF"`` or ``"-NaN"``; a
    non-finite value is kept only when the raw value is one of the accepted
    strings or a JSON number.  The raw value is looked up only for the rare
    non-finite rows.
    """
    # The raw value appears once, inside the branch, so it is only looked up
    # for non-finite rows (a repeated lookup would be hoisted and run for all).
    accepted = F.get_json_object(line, f"$.{field}").rlike(ACCEPTED_RAW_PATTERN)
    non_finite = F.coalesce(F.isnan(value) | (F.abs(value) == F.lit(float("inf"))), F.lit(False))
    return F.when(non_finite, F.when(accepted, value)).otherwise(value)


# How a JSON number looks once it has been read as a double and written again, or lost its sign.
REWRITTEN = r'^(-?[0-9]+\.[0-9]+(E-?[0-9]+)?|"?-?Infinity"?|0)$'


def own_number_text(line: Column, value: Column, field: str) -> Column:
    """A text field's value; where it is a JSON number, its text as it stands in the line.

    ``from_json`` writes ``1.10`` as ``1.1`` and ``1e3`` as ``1000.0``.  Quotes inside a JSON
    string are escaped, so a bare quoted name before a colon is a field.
    """
    found = F.regexp_extract_all(line, F.lit(rf'(?<!\\)"{field}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    number = F.btrim(value, F.lit('"')).try_cast("double")
    own = F.try_element_at(F.filter(found, lambda text: text.try_cast("double") == number), F.lit(-1))
    return F.when(value.rlike(REWRITTEN), F.coalesce(own, value)).otherwise(value)


def record_struct(line: Column) -> Column:
    """The raw record as one struct, or null when the line is not a JSON object.

    Only one ``from_json`` call is made per line.  Callers should evaluate it
    once per row (see ``sources.raw.parse_lines``) and then apply
    ``guard_non_finite`` to the price and total.
    """
    return F.when(is_json_object(line), F.from_json(line, RAW_SCHEMA))


def parse_record(line: Column) -> Column:
    """The fourteen-field record of a line as a struct; all-null for non-objects.

    A self-contained expression for small inputs and single-row checks; bulk
    parsing goes through ``sources.raw.parse_lines``, which parses each line
    exactly once.
    """
    parsed = F.from_json(line, RAW_SCHEMA)
    fields = []
    for name in RECORD_FIELDS:
        value = parsed[name]
        if name in ("unit_price", "total_amount"):
            value = guard_non_finite(line, value, name)
        elif name not in NUMERIC_FIELDS:
            value = own_number_text(line, value, name)
        fields.append(value.alias(name))
    record = F.struct(*fields)
    empty = F.struct(*[F.lit(None).cast(RAW_SCHEMA[n].dataType).alias(n) for n in RECORD_FIELDS])
    return F.when(is_json_object(line), record).otherwise(empty)


def raw_value_present(line: Column, field: str) -> Column:
    """True when the object carries ``field`` with a non-null JSON value."""
    return F.get_json_object(line, f"$.{field}").isNotNull()


__all__ = [
    "NON_FINITE_TEXTS",
    "NUMERIC_FIELDS",
    "guard_non_finite",
    "is_json_object",
    "parse_record",
    "raw_value_present",
    "record_struct",
]
