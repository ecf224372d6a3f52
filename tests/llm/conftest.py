import pytest

#: Texts made up for the tests: nulls, blanks, copies, a text without spaces, accents and other scripts.
ODD_TEXTS = [
    (1, "The quick brown fox jumps over the lazy dog while the cat sleeps on the old red sofa.\nShared footer line of the site"),
    (2, "the quick brown fox jumps over the lazy dog while the cat sleeps on the old red sofa.\nShared footer line of the site"),
    (3, None),
    (4, ""),
    (5, " \n\t "),
    (6, "x" * 5000),
    (7, "é è 日本語   ñandú\r\n\n  don't  it's ok 🙂"),
    (8, "one"),
    (9, "spam spam spam spam spam spam spam\n\nspam spam spam spam spam spam spam"),
    (9, "spam spam spam spam spam spam spam\n\nspam spam spam spam spam spam spam"),
    (12, " ".join(f"word{k % 37}" for k in range(3000))),
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents with odd texts, a repeated row, and extra columns whose names operators use themselves."""
    rows = [(i, t, "en", None if i == 3 else "host", None if t is None else len(t), i, "x") for i, t in ODD_TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, n long, digest string")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
