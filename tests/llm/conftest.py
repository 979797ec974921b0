"""Small made-up documents that every text operator must take: odd values, ties and clashing columns."""

import pytest

PROSE = "The harbour was quiet when the last boat came in and the lamps along the quay went out one by one"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null, empty, wordless and repeated rows, with columns named like those that operators add."""
    rows = [(1, PROSE, "en", "a", 97), (2, None, None, None, None), (3, "", "en", "a", 0), (4, " \n\t ", "de", "b", 4),
            (5, PROSE, "en", "a", 97), (5, PROSE, "en", "a", 97), (6, "123 !!!  ", "fr", "b", 9),
            (7, "word " * 30_000, "en", "a", 150_000), (None, "ein kurzer Satz", "de", "b", 15)]
    clashing = "1 as id, 2 as node, 3 as spans, 4 as score, 5 as row, 6 as word, 7 as fingerprint, 8 as n_words, 9 as host"
    return (spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
            .selectExpr("*", *clashing.split(", ")))


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("false")
