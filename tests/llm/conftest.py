"""Helpers of the text operators' tests."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Makes a table of documents from (doc_id, text) or (doc_id, text, lang, source)."""

    def make(*rows):
        full = [(r[0], r[1], *(r[2:] or ("en", "web")), len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, DOCUMENTS)

    return make
