"""Token alignment against the public tokenizer libraries and a comparison of all tokens of a text."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from hexsite.llm.token_alignment import align, align_tokenizers, byte_level_side, gallop

DEFINITION = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_gallop_finds_what_a_full_search_finds():
    rng = np.random.default_rng(5)
    for n in (1, 2, 3, 7, 64, 1000):
        ends = np.cumsum(rng.integers(1, 9, 1000))
        values = np.sort(np.append(rng.choice(ends[-1], n - 1, replace=False), ends[-1]))
        assert gallop(values, ends).tolist() == np.searchsorted(ends, values).tolist()
    assert len(gallop(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64))) == 0


def test_links_are_the_tokens_that_overlap():
    rng = random.Random(6)
    for _ in range(200):
        last = rng.randint(1, 30)
        a, b = (sorted({*rng.choices(range(1, last + 1), k=rng.randint(0, 12)), last}) for _ in "ab")
        found = align(np.array(a), np.array(b))
        spans = lambda ends: list(zip([0, *ends], ends))
        assert sorted(zip(found.a.tolist(), found.b.tolist())) == [
            (i, j) for i, (s, e) in enumerate(spans(a)) for j, (x, y) in enumerate(spans(b)) if max(s, x) < min(e, y)]
        assert [a[i] for i in found.last_a] == [b[j] for j in found.last_b] == sorted({*a} & {*b})


def expected(rows):
    whole = Tokenizer.from_file(DEFINITION)
    whole.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    with open(DEFINITION, encoding="utf-8") as file:
        bytes_a = byte_level_side(file.read()).tokens
    docs, n_docs = [], Counter()
    for doc_id, text in rows:
        a, b = (whole.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)) if text else ([], [])
        ends = []
        for tokens in ([bytes_a[i] for i in a],
                       [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]):
            if b"".join(tokens) != (" " + text).encode():
                a = b = []
            ends.append(np.cumsum([len(t) for t in tokens]).tolist())
        spans = [list(zip(ids, [0, *e], e)) for ids, e in zip((a, b), ends)]
        common = sorted({*ends[0]} & {*ends[1]}) if a else []
        groups = ";".join("|".join(",".join(str(i) for i, _, e in side if x < e <= y) for side in spans) for x, y in zip([0, *common], common)
                          ) if len(text) < 5000 else None
        links, first = [], 0
        for i, s, e in spans[0]:
            while spans[1][first][2] <= s:
                first += 1
            at = first
            while at < len(b) and spans[1][at][1] < e:
                links.append((i, spans[1][at][0]))
                at += 1
        n_docs.update(set(links))
        docs.append((doc_id, len(a), len(b), len(common), links, groups))
    highest = defaultdict(int)
    for (i, _), n in n_docs.items():
        highest[i] = max(highest[i], n)
    return [(d, a, b, g, len(links), sum(n_docs[x] == highest[x[0]] for x in links), sum(n_docs[x] for x in links),
             groups and hashlib.sha256(groups.encode()).hexdigest()) for d, a, b, g, links, groups in docs]


def test_tokenizers_agree_with_their_libraries(spark, odd_docs, odd_rows, no_docs):
    odd = ["a ▁b", "  two  blanks ", "<s> </s><|endoftext|>", "nul\x00", " x　", "é ﬁ", "tab\t\tnew\n\nline"]
    rows = odd_rows + [(1000 + k, t) for k, t in enumerate(odd)]
    docs = odd_docs.select("doc_id", "text", "row").unionByName(spark.createDataFrame(rows[-len(odd):], "doc_id long, text string"), True)
    found = sorted(map(tuple, align_tokenizers(docs, DEFINITION, MODEL).collect()), key=str)
    wanted = sorted(expected(rows), key=str)
    assert [r[:7] for r in found] == [r[:7] for r in wanted]
    assert all(r[7] == w[7] for r, w in zip(found, wanted) if w[7] is not None)
    assert align_tokenizers(no_docs, DEFINITION, MODEL).collect() == []
