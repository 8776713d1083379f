from __future__ import annotations

import pytest

from stratus.session import share_package


@pytest.fixture(scope="session")
def texts(spark):
    """Small documents made up for these tests, odd ones included, with a clashing extra column."""
    share_package(spark)
    rows = [
        (1, "The quick brown fox jumps over the lazy dog\nA shared line of text\nend"),
        (2, "  a SHARED line of text \nsomething else entirely, here\nshort"),
        (3, "the quick brown FOX jumps over the lazy dog\na shared line of text\nend"),
        (4, None),
        (5, ""),
        (6, " \n\n  "),
        (7, "Ünïcode Straße, déjà vu; don't stop | 12.5% ▁ end  "),
        (7, "Ünïcode Straße, déjà vu; don't stop | 12.5% ▁ end  "),
        (8, "word " * 30_000),
        (9, "a shared line of text\na shared line of text"),
        (9, "another text under the same id\nA shared line of text"),
        (None, "no id\nA shared line of text"),
    ]
    return spark.createDataFrame([(i, t, "x", k) for k, (i, t) in enumerate(rows)], "doc_id long, text string, row string, h int")


@pytest.fixture(scope="session")
def nothing(texts):
    return texts.where("false")

