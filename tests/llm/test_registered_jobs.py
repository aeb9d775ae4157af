"""The jobs on a tables folder, as they are run, against plain Python on a table with nulls and repeated rows."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash

import corpus_pipeline
from linkflow.llm import byte_pairs, queries
from tests.conftest import tables
from tests.llm.test_text_operators import plain_spans

WORD = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def folder():
    return tables("odd")


@pytest.fixture(scope="module")
def docs(spark, folder):
    return {row.doc_id: row for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}


@pytest.fixture(scope="module")
def empty(spark, folder, tmp_path_factory):
    path = tmp_path_factory.mktemp("empty")
    for name in ("documents", "pages", "embeddings", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{path}/{name}.parquet")
    return str(path)


@pytest.fixture(scope="module")
def encoding():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=byte_pairs.read_ranks(path), special_tokens={})


def by_id(df, key="doc_id"):
    rows = df.collect()
    found = {row[key]: row for row in rows}
    assert len(found) == len(rows)
    return found


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def crc(number):
    return zlib.crc32(str(number).encode())


def test_token_digests(spark, folder, docs, encoding):
    got = by_id(queries.token_digests(spark, folder))
    assert got.keys() == docs.keys()
    for i, row in docs.items():
        ids = encoding.encode_ordinary(row.text or "")
        listed = hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert tuple(got[i]) == (i, len(ids), listed, hashlib.sha256((row.text or "").encode()).hexdigest())


def test_document_shards(spark, folder, docs):
    got = by_id(queries.document_shards(spark, folder))
    sizes, slots = Counter(), {}
    for i, row in docs.items():
        raw = (row.text or "").encode()
        assert (got[i].size, got[i].text_crc32, got[i].law, got[i].grown_shard) == (len(raw) + 16, zlib.crc32(raw), "bytes", None)
        sizes[got[i].shard] += got[i].size
        slots.setdefault(got[i].shard, []).append(got[i].slot)
    largest = max(row.size for row in got.values())
    assert max(sizes.values()) - min(sizes[shard] for shard in range(40)) <= 2 * largest
    assert all(sorted(numbers) == list(range(len(numbers))) for numbers in slots.values())


def test_near_duplicate_documents(spark, folder, docs):
    prints = {}
    for i, row in docs.items():
        words = re.findall(WORD, lowered(row.text))
        shingles = [" ".join(words[at : at + 3]) for at in range(max(1, len(words) - 2))] if words else []
        hashes = np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64)
        bits = (hashes[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)).sum(axis=0) * 2 > len(hashes)
        prints[i] = sum(1 << int(at) for at in np.flatnonzero(bits))
    ids = sorted(prints)
    codes = np.array([prints[i] for i in ids], np.uint64)
    group = list(range(len(ids)))
    near = np.bitwise_count(codes[:, None] ^ codes) <= 3
    while True:  # the smallest neighbour's group, until nothing changes
        smaller = [min(np.array(group)[linked]) for linked in near]
        if smaller == group:
            break
        group = smaller
    got = by_id(queries.near_duplicate_documents(spark, folder))
    assert {i: tuple(row)[:3] for i, row in got.items()} == {i: (i, f"{prints[i]:016x}", ids[group[at]]) for at, i in enumerate(ids)}


def test_document_languages(spark, folder, docs):
    got = by_id(queries.document_languages(spark, folder))
    assert got.keys() == docs.keys() and all(row.held_out == (crc(i) % 3 == 1) and 0 <= row.score <= 1 for i, row in got.items())
    letters = {i for i, row in docs.items() if any(c.isalpha() for c in row.text or "")}
    assert {i for i, row in got.items() if row.lang_pred != "und"} == letters
    held_out = [i for i in letters if got[i].held_out and docs[i].lang]
    assert np.mean([got[i].lang_pred == docs[i].lang for i in held_out]) > 0.9


def test_nearest_vectors(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    usable = [r for r in rows if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding)]
    ids, vectors = np.array([r.vec_id for r in usable]), np.floor(np.array([r.embedding for r in usable], float) * 256)
    want = set()
    for at in np.flatnonzero(ids % 50 == 0):
        scores = (vectors @ vectors[at]).astype(int)
        best = [i for i in np.lexsort((ids, -scores)) if i != at][:5]
        want |= {(ids[at], rank, ids[i], scores[i]) for rank, i in enumerate(best, 1)}
    assert {tuple(row)[:4] for row in queries.nearest_vectors(spark, folder).collect()} == want


def test_personal_data(spark, folder, docs):
    got = by_id(queries.personal_data_spans(spark, folder))
    for i, row in docs.items():
        spans = plain_spans(row.text or "")
        kinds = Counter(span.split(":")[0] for span in spans.split(",") if span)
        assert [got[i][f"n_{kind}"] for kind in ("email", "ip", "card", "phone")] == [kinds[kind] for kind in ("email", "ip", "card", "phone")]
        assert got[i].base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
        assert set(spans.split(",")) <= set(got[i].spans.split(",")) | {""}


def test_page_articles(spark, folder):
    pages = by_id(spark.read.parquet(f"{folder}/pages.parquet"), "page_id")
    got = by_id(queries.page_articles(spark, folder), "page_id")
    assert {i: row.url for i, row in got.items()} == {i: row.url for i, row in pages.items()}
    assert all(row.n_chars == len(row.text) for row in got.values())
    assert all(got[i].text == "" for i, row in pages.items() if not row.html)


def test_the_corpus_from_documents_to_ids(spark, folder, docs, encoding):
    kept = by_id(corpus_pipeline.run(spark, folder))
    groups = by_id(queries.near_duplicate_documents(spark, folder))
    leaks = {row.doc_id for row in queries.benchmark_documents(spark, folder).collect()}
    assert 0.5 * len(docs) < len(kept) < len(docs)
    assert len({groups[i].component_id for i in kept}) == len(kept)
    assert not leaks & kept.keys()
    clean = 0
    for i, row in kept.items():
        assert row.intact and row.n_tokens == len(row.ids) and (row.lang, row.source) == (docs[i].lang, docs[i].source)
        text = encoding.decode(row.ids)
        assert not plain_spans(text)
        clean += text == docs[i].text
    assert clean > 0.5 * len(kept)
