"""Collocations against a count of all phrases in plain Python."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from hexsite.llm import phrases

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def expected(rows, longest, threshold, top, percent):
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= threshold}
        held = {p[i:j] for p, a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                if j - i < len(p) and 100 * a >= percent * found[p[i:j]]}
        ranked = []
        for p in found.keys() - held:
            score, _, left, right = min((10**6 * f[p]**2 // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -f[p], " ".join(p).encode(), left, right))
        out += [(lang, k + 1, p.decode(), -a, left, right, n[lang], -score)
                for k, (score, a, p, left, right) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    """Invented texts in which some words often follow each other."""
    rng = random.Random(8)
    parts = ["new york city", "New York", "of the", "the", "a", "b", "c d", "e,f", "g.\nh", "é\tè", "ad hoc;", "!?", " ", "x y z x y z"]
    rows = [(rng.choice(["en", "de", None, "a\nb"]), " ".join(rng.choices(parts, k=rng.randint(0, 30)))) for _ in range(150)]
    return rows + [("en", None), ("en", ""), (None, "  "), ("de", "long " * 5000), rows[0], rows[0]]


@pytest.mark.parametrize("longest,threshold,top", [(3, 10, 2000), (4, 3, 7)])
def test_collocations(spark, texts, longest, threshold, top):
    docs = spark.createDataFrame([(lang, text, "key", 1) for lang, text in texts], "lang string, text string, key string, shard int")
    found = phrases.collocations(docs.repartition(5), longest, threshold, top)
    assert sorted(map(tuple, found.collect())) == expected(texts, longest, threshold, top, 50)


def test_phrases_that_share_a_place_are_counted_right(spark, texts):
    docs = spark.createDataFrame(texts, "lang string, text string")
    crowded, roomy = ({(r.lang, r.phrase): r.n for r in phrases.frequent_phrases(docs, 3, 10, table_size=size)[0].collect()}
                      for size in (64, phrases.TABLE_SIZE))
    assert crowded == roomy


def test_no_documents(no_docs):
    assert phrases.collocations(no_docs).collect() == []


def test_words_go_on_only_within_a_piece():
    words, number, goes_on = phrases.split_pieces(pa.array(["A b,c", None, "d\te\n", " b"]))
    assert [words[i].as_py() for i in number] == [b"a", b"b", b"c", b"d", b"e", b"b"]
    assert goes_on.tolist() == [False, True, False, False, True, False]
    assert len(phrases.split_pieces(pa.array([None, ""], type=pa.string()))[1]) == 0


def test_places_are_those_that_spark_works_out(spark):
    keys = ["en\nnew york", "de\nü", "und\n"]
    found = spark.createDataFrame([(k,) for k in keys], "key string").selectExpr("crc32(key) % 1000 AS place").collect()
    assert phrases._places(pa.array([k.encode() for k in keys], pa.large_binary()), 1000).tolist() == [r.place for r in found]
