import random
import string

import pytest

DOCS = "doc_id long, text string, lang string, source string, row string, text_sha256 string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Invented documents: copies, near copies, shared lines and passages, nulls, blanks, one long text, clashing columns."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices(string.ascii_letters + "éü", k=rng.randint(2, 8))) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choices(vocabulary, k=n))

    base, passage, line = prose(120), prose(60), "  A Line That Many Documents Share\t"
    texts = [None, "", "  \n ", "one", "one two", "One TWO", "a  b \n \n c", "x" * 3000, base, base, base.upper(), prose(30000)]
    for k in range(40):
        words = base.split()
        words[k % 100] = prose(1)
        texts += [" ".join(words), prose(50) + " " + passage + "\n" + line + "\n" + prose(20), prose(80) + "\n" + line]
    texts += [f"{passage} {prose(3)} {passage}", "🙂 漢字 don't it's 12345 -- ==\r\n\r\n\x0b\x0c end "]
    rows = [(k, t, "en", "host", "r", "s") for k, t in enumerate(texts)]
    rows += [rows[9], (None, "text without an id", None, None, None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="session")
def odd_rows(odd_docs):
    return [(r.doc_id, r.text or "") for r in odd_docs.collect()]


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
