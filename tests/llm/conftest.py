from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from (id, text) pairs; the other columns are made up."""

    def build(rows, extra: str = ""):
        schema = "doc_id long, text string, lang string, source string, n_chars long"
        full = [(i, t, "en", "made-up", None if t is None else len(t)) for i, t in rows]
        return spark.createDataFrame(full, schema)

    return build
