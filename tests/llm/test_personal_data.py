"""Bank accounts among other text; the numbers are well-known examples, made up by their banks."""

from __future__ import annotations

from saleslake.llm.personal_data import find_personal_data


def test_bank_accounts(spark):
    texts = {
        "pay GB82 WEST 1234 5698 7654 32 BIC ABC": ["GB82 WEST 1234 5698 7654 32"],
        "DE89370400440532013000 AND MORE": ["DE89370400440532013000"],
        "NO93 8601 1117 947, FR14 2004 1010 0505 0001 3M02 606.": ["NO93 8601 1117 947", "FR14 2004 1010 0505 0001 3M02 606"],
        "GB82 WEST 1234 5698 7654 33": [],
        "XX82 WEST 1234 5698 7654 32": [],
    }
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    for text, spans in find_personal_data(table).collect():
        assert [text[s.start : s.end] for s in spans if s.kind == "iban"] == texts[text]
