"""Small tables with odd rows for the training-data operators."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents: null, blank, repeated and very long texts, repeated and null ids."""
    long_text = " ".join(f"word{i % 977}x{i % 31}" for i in range(30_000))
    rows = [(1, "a b  c\td", "en", "s1"), (2, "a b c d", "en", "s1"), (3, None, None, None), (4, "", "en", "s2"),
            (5, " ", "en", "s2"), (6, long_text, "en", "s1"), (7, long_text.replace(" ", "\n"), "en", "s3"),
            (8, "Größe ŒUVRE \U0001f600 𝔘 \x1c x", "de", ""), (9, "a b c d ", "en", None), (10, "one", None, "s3"),
            (10, "one", None, "s3"), (None, "one", "en", "s1"), (None, None, None, None), (11, "x" * 50_000, "en", "s2")]
    return spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
