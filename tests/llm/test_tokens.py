"""Encoding against the public tokenizer libraries, token files, shards, archive and decontamination."""

import base64
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hexsite.llm import archive, byte_pairs
from hexsite.llm.decontamination import WORD, find_benchmark_passages
from hexsite.llm.shards import deal_positions, read_shards, row_bytes, write_shards
from hexsite.llm.token_files import TokenTable, read_token_files, write_token_files

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
DEFINITION = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def published():
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_merge_replay_equals_the_published_encoder(published):
    rng = random.Random(3)
    parts = ["a", "aa", "ab", "the", "ing", " ", "  ", "\n", "\t", "é", "🙂", "漢", "'s", "12", "--", "=", "THE", ".", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(3000)]
    texts += ["a" * 3000, "-" * 2001, " " * 999, "".join(rng.choices("eainot", k=20000))]
    with open(RANKS, "rb") as file:
        found = byte_pairs.encoder(file.read()).encode(texts)
    assert [x.tolist() for x in found] == [published.encode_ordinary(t) for t in texts]


def test_ids_decode_to_the_text(odd_docs, odd_rows, no_docs, published):
    encoded = byte_pairs.encode_texts(odd_docs, RANKS)
    expected = sorted(((d, published.encode_ordinary(t)) for d, t in odd_rows), key=str)
    assert sorted(((r.doc_id, r.ids) for r in encoded.collect()), key=str) == expected
    decoded = sorted(((r.doc_id, bytes(r.data).decode()) for r in byte_pairs.decode_ids(encoded, RANKS).collect()), key=str)
    assert decoded == sorted(odd_rows, key=str)
    checked = {r.doc_id: r for r in byte_pairs.check_round_trip(odd_docs, RANKS).collect()}
    for doc_id, text in odd_rows:
        assert checked[doc_id].decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert byte_pairs.encode_texts(no_docs, RANKS).collect() == []


def test_token_files(odd_docs, odd_rows, no_docs, tmp_path, spark):
    tokenizer = Tokenizer.from_file(DEFINITION)
    tokenizer.encode_special_tokens = True
    write_token_files(odd_docs, f"{tmp_path}/some", DEFINITION)
    found = sorted(read_token_files(spark, f"{tmp_path}/some").collect(), key=lambda r: r.start)
    assert [r.doc_id is None for r in found] == [True] + [False] * (len(found) - 1)
    assert [r.doc_id for r in found[1:]] == sorted(d for d, _ in odd_rows if d is not None)
    texts, start = dict(odd_rows), 0
    for r in found:
        ids = tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids + [0]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, dtype="<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    assert {r.doc_id for r in read_token_files(spark, f"{tmp_path}/some", [3, 8]).collect()} == {3, 8}
    write_token_files(no_docs, f"{tmp_path}/none", DEFINITION)
    assert read_token_files(spark, f"{tmp_path}/none").collect() == []


def test_shards(odd_docs, odd_rows, no_docs, tmp_path, spark, monkeypatch):
    monkeypatch.setattr("hexsite.llm.shards.BUCKET_BYTES", 20_000)
    places = []
    for name, seed in (("a", 1), ("b", 1), ("c", 2)):
        write_shards(odd_docs, f"{tmp_path}/{name}", shards=7, seed=seed)
        places.append(sorted(((r.shard, r.slot, r.row.doc_id, r.row.text or "")
                              for r in spark.read.parquet(f"{tmp_path}/{name}").collect()), key=str))
    assert places[0] == places[1] != places[2]
    assert sorted((x[2:] for x in places[0]), key=str) == sorted(odd_rows, key=str)
    slots = [sorted(x[1] for x in places[0] if x[0] == shard) for shard in range(7)]
    assert all(s == list(range(len(s))) for s in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    write_shards(no_docs, f"{tmp_path}/none")
    assert read_shards(spark, f"{tmp_path}/none", no_docs.schema).select("row.doc_id", "slot", "shard").collect() == []


def test_slots_of_many_rows(spark):
    n_rows = 1_000_000_007
    ends = spark.createDataFrame([(0,), (n_rows - 1,)], "position long")
    found = deal_positions(ends, n_rows, 16).collect()
    assert [(r.shard, r.slot) for r in found] == [(0, 0), (15, n_rows - 1 - 15 * n_rows // 16)]


def test_rows_without_text_have_a_size(spark):
    rows = [(1, None, None, None), (2, None, b"x" * 5000, None), (3, "é", None, ["y" * 3000])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, image binary, tags array<string>").select(F.struct("*").alias("row"))
    bare, image, tags = (r[0] for r in docs.orderBy("row.doc_id").select(row_bytes(docs.schema["row"].dataType)).collect())
    assert bare > 0 and image == bare + 5000 and tags >= bare + 3002


def test_archive_rebuilds_records(spark, tmp_path):
    page = "<html>é\r\n\r\nWARC/1.1\r\n</html>" * 60
    rows = [(1, "http://a.example/x\r\nWARC-Type: fake", page), (2, None, page), (3, "http://b.example", page), (4, "http://c.example", "short"),
            (5, "http://d.example", "short"), (6, "http://e.example", None), (None, "http://f.example", "")]
    records = archive.page_records(spark.createDataFrame(rows, "page_id long, url string, html string"))
    archive.store_records(records, f"{tmp_path}/archive")
    assert spark.read.parquet(f"{tmp_path}/archive/payloads").count() == 3
    back = archive.read_records(spark, f"{tmp_path}/archive")
    found = {tuple(r) for r in back.select(archive.page_of("WARC-Record-ID"), archive.header_field("WARC-Type"),
                                           archive.page_of("WARC-Refers-To"), "payload").collect()}
    payload = page.encode()
    assert found == {(1, "revisit", 3, payload), (2, "revisit", 3, payload), (3, "response", None, payload),
                     (4, "response", None, b"short"), (5, "response", None, b"short"), (6, "response", None, b""),
                     (None, "response", None, b"")}
    archive.write_warc_files(back, f"{tmp_path}/warc")
    read = []
    for name in sorted(os.listdir(f"{tmp_path}/warc")):
        if name.startswith("part-"):
            with open(f"{tmp_path}/warc/{name}", "rb") as file:
                data = file.read()
            while data:
                head, data = data.split(b"\r\n\r\n", 1)
                size = int(re.search(rb"Content-Length: (\d+)", head)[1])
                assert data[size:size + 4] == b"\r\n\r\n"
                read.append(data[:size])
                data = data[size + 4:]
    assert sorted(read) == sorted([b"", b"", payload, b"short", b"short", b"", b""])


def test_benchmark_passages(spark, odd_docs, odd_rows, no_docs, monkeypatch):
    long = next(t for _, t in odd_rows if len(t) > 100_000)
    items = [("a", " ".join(long.split()[500:530])), ("b", "ONE, two!"), ("c", None), ("d", "..."), (None, "漢字 don"),
             ("a", " ".join(long.split()[500:530])), ("e", " ".join(long.split()[520:534]))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    windows = {}
    for item_id, text in items:
        w = WORD.findall((text or "").translate(LOWER))
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(item_id or "")
    expected = []
    for doc_id, text in odd_rows:
        w, hit, own = WORD.findall(text.translate(LOWER)), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    own |= windows[tuple(w[i:i + n])]
        expected.append((doc_id, len(w), sorted(hit), sorted(own)))
    assert sum(bool(x[2]) for x in expected) >= 4
    texts = dict(odd_rows)
    for limit in (1 << 20, 100):
        monkeypatch.setattr("hexsite.llm.decontamination.AUTOMATON_BYTES", limit)
        found = find_benchmark_passages(odd_docs, benchmark).collect()
        seen = sorted(((r.row.doc_id, r.n_words, [h.word for h in r.hits], r.item_ids) for r in found), key=str)
        assert seen == sorted(expected, key=str)
        for r in found:
            w = WORD.findall(texts[r.row.doc_id].translate(LOWER))
            assert all(texts[r.row.doc_id][h.start:h.end].translate(LOWER) == w[h.word] for h in r.hits)
    assert find_benchmark_passages(no_docs, benchmark).collect() == []
    assert all(not r.hits for r in find_benchmark_passages(odd_docs, benchmark.limit(0)).collect())


def test_token_table_equals_whole_text_encoding():
    with open(DEFINITION, encoding="utf-8") as file:
        definition = file.read()
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    table, some = TokenTable(definition, limit=500), random.Random(5)
    # Made-up fragments that stand next to each other in every way.
    parts = list("ab' .,!\n\t é ß漢1９²Ж…<|>s　​🙂ǅʰº͸\x1c\x85_") + ["<|endoftext|>", " the", "'s", "n't", "  ", "\r\n"]
    for _ in range(5000):
        text = "".join(some.choice(parts) for _ in range(some.randrange(25)))
        assert np.frombuffer(table.encode(text), dtype=np.int32).tolist() == tokenizer.encode(
            text, add_special_tokens=False).ids, ascii(text)
