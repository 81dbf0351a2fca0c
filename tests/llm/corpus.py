"""Document tables that the tests build themselves."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

#: Made up for the tests: NULLs, empty and blank texts, repeated rows, odd white space and characters.
ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "one two three", "one two three", "  two  blanks\tand\ta tab \n\n end\n",
    "it's <|endoftext|> here", "trailing blank ", "trailing line\n", " no-break space ", "emoji 😀 ok\x00nul",
    "日本語のテキスト 한국어 русский текст", "x" * 50_000, "word " * 30_000, "1" * 5000 + "@" + "2" * 5000, "A\r\nB\r\nC D\x85E",
]


def odd_documents(spark):
    """Odd texts with NULLs in the other columns too, one repeated row, and columns that clash with results."""
    rows = [(i, t, None, None, None) for i, t in enumerate(ODD_TEXTS)]
    return clashing(documents(spark, rows + [rows[5]]))


def documents(spark, rows):
    """``rows`` of (id, text) or of all five columns."""
    return spark.createDataFrame([r if len(r) == 5 else (*r, "en", "web", len(r[1] or "")) for r in rows], SCHEMA)


def clashing(docs):
    """``docs`` with extra columns named like columns that operators add."""
    from pyspark.sql import functions as F

    for name in ("size", "kept", "shard", "score", "start", "hash", "row", "id", "class_id", "bin_id", "lines", "count"):
        docs = docs.withColumn(name, F.lit("extra"))
    return docs
