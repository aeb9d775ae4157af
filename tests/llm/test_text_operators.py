"""Operators on text tables against brute force, exact round trips and held-out accuracy.

All texts, pages, addresses and numbers here are made up for the tests.
"""

import math
import os
import random
import re
import sys
import time
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from linkflow.llm import (
    benchmark_leaks,
    byte_pairs,
    language_id,
    license_scan,
    page_text,
    personal_data,
    shards,
    simhash,
    vector_search,
)
from linkflow.llm.components import connected_components
from linkflow.llm.tables import remainder

SYLLABLES = "ka lo mi ru te so na vi pe du ha zo".split()


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(words))


#: Null, empty, blank, letterless, repeated, very long and odd texts.
ODD = [None, "", " \t\n", "123 !!", "One", "one", "One", "\x00 \x1c é 😀", "x" * 30_000, prose(1, 9000), "a b " * 3]


def docs_of(spark, texts, **more):
    rows = [(i, text, *(column[i] for column in more.values())) for i, text in enumerate(texts)]
    kinds = "".join(f", {name} {'int' if isinstance(column[0], int) else 'string'}" for name, column in more.items())
    return spark.createDataFrame(rows, f"doc_id long, text string{kinds}").repartition(3)


# --- shards ---------------------------------------------------------------------------------


def test_shards_are_contiguous_balanced_and_numbered_without_gaps(spark):
    draw = random.Random(3)
    rows = [(i, draw.randint(1, 900)) for i in range(2000)]
    got = sorted(map(tuple, shards.balanced_shards(spark.createDataFrame(rows, "doc_id long, size long").repartition(7), 12).collect()))
    assert [row[:2] for row in got] == rows
    assert [row[2] for row in got] == sorted(row[2] for row in got)
    sizes = Counter()
    for _, size, shard, slot in got:
        sizes[shard] += size
    assert len(sizes) == 12 and max(sizes.values()) - min(sizes.values()) <= 2 * 900
    for shard in sizes:
        assert [row[3] for row in got if row[2] == shard] == list(range(sum(row[2] == shard for row in got)))


def test_shards_with_nulls_one_hot_key_and_no_rows(spark):
    rows = [(None, None), (None, 5)] + [(7, 1)] * 300
    got = shards.balanced_shards(spark.createDataFrame(rows, "doc_id long, size long"), 3).collect()
    assert len(got) == 302 and max(Counter(row.shard for row in got).values()) <= 110
    assert shards.balanced_shards(spark.createDataFrame([], "doc_id long, size long"), 3).count() == 0
    assert {row.shard for row in shards.balanced_shards(spark.createDataFrame([(1, 0)], "doc_id long, size long"), 3).collect()} == {0}


# --- byte pairs -----------------------------------------------------------------------------


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_ids_equal_tiktoken_and_decode_to_the_text(spark, ranks):
    texts = ODD + ["it's  I'll 've 12½三 ٣", "aaaaaaaaa " * 9, "0" * 999, "a\x1cb \x1c\x1d c!!\x1c!! \x85 x  y  \t z", "zażółć gęślą\r\n\r\n jaźń"]
    known = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    decode = byte_pairs.decoder(spark, ranks)
    got = byte_pairs.encode(docs_of(spark, texts, ids=["old"] * len(texts)), ranks, decoded="text_again").withColumn("back", decode("ids")).collect()
    assert len(got) == len(texts)
    for row in got:
        assert row.ids == known.encode_ordinary(texts[row.doc_id] or "")
        assert row.back == row.text_again == (texts[row.doc_id] or "").encode()
    assert byte_pairs.encode(docs_of(spark, texts).limit(0), ranks).count() == 0


def test_encoding_holds_the_words_of_one_text_at_a_time():
    encoder = byte_pairs.Encoder({bytes([c]): c for c in range(256)})
    texts = ["some words again " * 1000] * 100
    tracemalloc.start()
    try:
        assert sum(map(len, encoder.encode(texts))) == 1_700_000
        assert tracemalloc.get_traced_memory()[1] < 5 << 20
    finally:
        tracemalloc.stop()


def test_spaces_of_all_kinds_next_to_each_other(ranks):
    known = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(1)
    texts = ["".join(draw.choices(" \t\n\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000\u200baя本'1!", k=draw.randint(0, 12))) for _ in range(3000)]
    assert list(byte_pairs.Encoder(ranks).encode(texts)) == [known.encode_ordinary(text) for text in texts]


def test_repeated_words_are_handled_as_arrays(ranks):
    encoder, calls = byte_pairs.Encoder(ranks), 0
    text = np.frombuffer(b" the same few words" * 50_000, np.uint8)

    def count(*_):
        nonlocal calls
        calls += 1

    sys.setprofile(count)
    try:
        ids = encoder.encode_all(np.array([0, len(text)]), text)
        back = encoder.decode_all(ids)
    finally:
        sys.setprofile(None)
    assert back[0].as_py() == text.tobytes() and len(ids[0]) >= 200_000
    assert calls < 5000


def test_merges_of_lower_rank_go_first_within_a_word():
    ranks = {bytes([c]): c for c in range(256)} | {b"bc": 300, b"ab": 310, b"abab": 302, b"aba": 305}
    known = tiktoken.Encoding("own", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(0)
    words = {"".join(draw.choices("abc", k=draw.randint(1, 12))) for _ in range(500)}
    got = byte_pairs.replay_merges([word.encode() for word in words], ranks)
    assert all(list(got[word.encode()]) == known.encode_ordinary(word) for word in words)


# --- near duplicates ------------------------------------------------------------------------


def plain_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [words[i : i + 3] for i in range(len(words) - 2)] or [words] * bool(words)
    hashes = [xxhash.xxh64_intdigest(" ".join(run).encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_of(prints: list[int], most: int) -> list[int]:
    label = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if bin(prints[i] ^ prints[j]).count("1") <= most and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


@pytest.mark.parametrize("large_group", [10_000, 2])
def test_near_duplicates_equal_brute_force(spark, large_group):
    base = prose(5, 400).split()
    texts = ODD + [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(0, 400, 9)] + [prose(i, 60) for i in range(40)] * 2
    prints = [plain_fingerprint(text) for text in texts]
    want = groups_of(prints, 3)
    got = simhash.near_duplicates(docs_of(spark, texts, bits=["x"] * len(texts)), large_group=large_group).collect()
    assert len(got) == len(texts) and len(set(want)) < len(set(prints))
    for row in got:
        assert (int(row.fingerprint, 16), row.component_id) == (prints[row.doc_id], want[row.doc_id])
    assert simhash.near_duplicates(docs_of(spark, texts).limit(0)).count() == 0


def test_close_pairs_of_random_bits_are_complete():
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 2**63, 60, dtype=np.uint64)
    bits = np.unique(np.concatenate([centres ^ (np.uint64(1) << rng.integers(0, 64, 60, dtype=np.uint64)) for _ in range(12)] + [centres]))
    keys = np.sort(rng.integers(0, 3, len(bits)))
    got = {(int(a), int(b)) for x, y in simhash.close_pairs(keys, bits, 3) for a, b in zip(x, y, strict=True)}
    want = {(i, j) for j in range(len(bits)) for i in range(j) if keys[i] == keys[j] and int(bits[i] ^ bits[j]).bit_count() <= 3}
    assert got == want and len(want) > 100


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 300)] + [(5, 5), (None, 3), (7, 6)]
    got = {row.node: row.component for row in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 300)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


# --- benchmark items ------------------------------------------------------------------------


def plain_shingles(text: str) -> set:
    words = re.findall(r"[^\W_]+", text.lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_benchmark_items_equal_brute_force(spark):
    items = [prose(100 + i, n) for i, n in enumerate([3, 5, 9, 12, 14, 30, 60, 200, 700])] + ["", None]
    texts = list(ODD)
    for i, item in enumerate(items[:-2]):
        words = item.split()
        texts += [
            f"{prose(i, 500)} {item.upper()} {prose(i + 50, 700)}",
            f"{prose(i, 2000)}\n{'!! '.join(words)}",
            " ".join(words[: len(words) * 6 // 7]),
            " ".join(words[: len(words) // 2]),
        ]
    tests = spark.createDataFrame([(i, text) for i, text in enumerate(items)] + [(90, items[0])], "item_id long, text string")
    want = {}
    for number, item in enumerate(items):
        own = plain_shingles(item or "")
        for doc, text in enumerate(texts):
            if own and len(own & plain_shingles(text or "")) / len(own) >= 0.8:
                want[doc, number] = len(own & plain_shingles(text or "")) / len(own)
    docs = docs_of(spark, texts, item_id=["x"] * len(texts))
    got = {(row.doc_id, row.item_id): row.containment for row in benchmark_leaks.benchmark_matches(docs, tests).collect()}
    assert got == pytest.approx(want) and len(want) >= 18
    kept = benchmark_leaks.without_benchmark(docs, tests)
    assert kept.columns == docs.columns
    assert {row.doc_id for row in kept.collect()} == set(range(len(texts))) - {doc for doc, _ in want}
    assert benchmark_leaks.benchmark_matches(docs, tests.limit(0)).count() == 0


def test_benchmark_items_between_typographic_signs(spark):
    words = prose(7, 9).split()
    plain = " ".join(words)
    apart = prose(8, 12).split()
    straight = " ".join(f"{word}'s" for word in apart)
    texts = [f"\u201c{plain}\u201d", f"x \u00ab{plain}\u00bb", f"x\u2014{plain}\u3002x", straight.replace("'", "\u2019"), f"\u00e9{plain}\u0301 x"]
    tests = spark.createDataFrame([(0, plain), (1, straight)], "item_id long, text string")
    docs = docs_of(spark, texts)
    got = {(row.doc_id, row.item_id): row.containment for row in benchmark_leaks.benchmark_matches(docs, tests).collect()}
    assert got == {(0, 0): 1, (1, 0): 1, (2, 0): 1, (3, 1): 1}  # letters and marks still belong to their words
    assert [row.doc_id for row in benchmark_leaks.without_benchmark(docs, tests).collect()] == [4]


# --- vectors --------------------------------------------------------------------------------


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "TILE_COMPONENTS", 64)
    draw = random.Random(1)
    rows = [(i, [float(draw.randint(-3, 3)) for _ in range(8 if i % 7 else 5)]) for i in range(150)]
    odd = [(200, None), (201, [1.0, None]), (202, [math.nan] * 8), (203, [math.inf] * 8), (204, []), (205, [1e30] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>").repartition(5)
    got = vector_search.top_k(table, table.where("vec_id % 10 = 0"), 4).collect()
    whole = {i: [int(x) for x in v] for i, v in rows + [odd[5]]}
    for query in range(0, 150, 10):
        scores = [(min(sum(map(int.__mul__, whole[query], v)), 2**63 - 1), i) for i, v in whole.items() if i != query and len(v) == len(whole[query])]
        scores = [(max(score, -(2**63)), i) for score, i in scores]
        best = sorted(scores, key=lambda x: (-x[0], x[1]))[:4]
        assert [(r.score, r.vec_id) for r in sorted(got, key=lambda r: r.rank) if r.query_id == query] == best
    assert vector_search.top_k(table.limit(0), table, 4).count() == 0


def test_tiles_do_not_pass_through_the_driver(spark):
    table = spark.range(200).select(F.col("id").alias("vec_id"), F.array(F.col("id").cast("double"), F.lit(1.0)).alias("vector"))
    found = vector_search.top_k(table, table.where("vec_id % 50 = 0"), 3)
    assert found.count() == 12
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


# --- languages ------------------------------------------------------------------------------


def test_languages_held_out(spark):
    kinds = {"aa": "the of and ing tion er", "bb": "der und ein sch keit ung", "cc": "le que eau tion oux est"}
    draw = random.Random(4)
    rows = []
    for i in range(360):
        lang = list(kinds)[i % 3]
        parts = kinds[lang].split()
        rows.append((i, " ".join("".join(draw.choices(parts, k=2)) for _ in range(25)), lang if i % 11 else None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(docs.where("doc_id < 240"), sample_rows=150)
    got = language_id.identify(docs.where("doc_id >= 240").drop("lang"), model).collect()
    assert np.mean([row.lang_pred == list(kinds)[row.doc_id % 3] for row in got]) > 0.97
    odd = {row.doc_id: row for row in language_id.identify(docs_of(spark, ODD, score=["x"] * len(ODD)), model).collect()}
    assert [odd[i].lang_pred for i in range(4)] == ["und"] * 4 and odd[4].lang_pred != "und"
    assert all(0 <= row.score <= 1 for row in odd.values())
    assert odd[4].lang_pred == odd[5].lang_pred == odd[6].lang_pred
    assert language_id.fit(docs.limit(0)) is None
    assert {row.lang_pred for row in language_id.identify(docs.limit(3), None).collect()} == {"und"}
    only = language_id.fit(docs.where("lang = 'bb'"))
    assert {row.lang_pred for row in language_id.identify(docs.limit(9), only).collect()} == {"bb"}


def test_languages_are_learned_from_all_texts(spark):
    # Made-up languages; what tells them apart in the last texts stands in texts that the first model doesn't see.
    draw = random.Random(8)
    early, late = {"aa": "ka lo mi", "bb": "ru te so"}, {"aa": "xy vu wo", "bb": "zi qa ji"}
    text = lambda parts: " ".join(draw.choices(parts.split(), k=30))
    langs = ["ab"[i % 2] * 2 for i in range(800)]
    docs = docs_of(spark, [text((early, late)[i % 20 > 1][lang]) for i, lang in enumerate(langs)], lang=langs)
    first = language_id._smallest_hashes(docs, docs.groupBy("lang").count(), 2)
    hidden = {row.doc_id for row in first.collect()}
    docs = docs.withColumn("text", F.when(F.col("doc_id").isin(hidden), F.when(F.col("lang") == "aa", early["aa"]).otherwise(early["bb"])).otherwise(F.col("text")))
    asked = docs_of(spark, [text(late["ab"[i % 2] * 2]) for i in range(60)])
    got = language_id.identify(asked, language_id.fit(docs, sample_rows=4)).collect()
    assert [row.lang_pred for row in sorted(got, key=lambda row: row.doc_id)] == ["aa", "bb"] * 30


def test_documents_in_a_language_stay(spark):
    kinds = {"aa": "the of and ing tion er", "bb": "der und ein sch keit ung"}
    draw = random.Random(5)
    texts = [" ".join("".join(draw.choices(kinds["ab"[i % 2] * 2].split(), k=2)) for _ in range(25)) for i in range(300)]
    langs = ["ab"[i % 2] * 2 if i < 200 else None for i in range(300)]
    # Meaningless on purpose: random letters, and nothing to read at all.
    texts += ["".join(draw.choices("qwrtzpsdfghjklxcvbnm  ", k=200)) for _ in range(20)] + [None, "", "123 !!"]
    docs = docs_of(spark, texts, lang=langs + [None] * 23)
    stay = lambda docs: sorted(row.doc_id for row in corpus_pipeline.in_a_language(spark, docs, "").collect())
    assert stay(docs) == list(range(300))
    assert stay(docs.withColumn("lang", F.lit(None).cast("string"))) == list(range(320))


def test_codewords_are_far_apart():
    code = language_id.codewords(30).astype(int)
    apart = (code.shape[1] - code @ code.T) // 2
    assert apart[~np.eye(30, dtype=bool)].min() >= 10 and (np.abs(code.sum(axis=0)) < 30).all()


# --- language model -------------------------------------------------------------------------


# --- personal data --------------------------------------------------------------------------


def plain_spans(text: str) -> str:
    def luhn(digits):
        total = 0
        for i, digit in enumerate(map(int, reversed(digits))):
            total += digit if i % 2 == 0 else 2 * digit - 9 * (digit > 4)
        return total % 10 == 0

    digits = lambda s: re.sub("[^0-9]", "", s)
    formats = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    ]
    found = [(m.start(), kind, m.end(), name) for kind, (name, form, valid) in enumerate(formats) for m in re.finditer(form, text) if valid(m[0])]
    return ",".join(f"{name}:{start}:{end}" for start, _, end, name in sorted(found))


CARD, PHONE, ADDRESS = "4012888888881881", "+1 (212) 555-0142", "10.20.30.40"  # made up; the card is a well-known test number


def test_personal_data_spans(spark):
    texts = ODD + [
        f"é😀 write to a.b@mail.example.org@x.example or {ADDRESS}",
        "a@b.co_x@d.com 1.2.3.4.5.6.7.8 256.1.1.1 001.002.003.0004 1.2.3",
        "4012 8888 8888 1881, 4012888888881882 and 12-34 5 6",
        f"{PHONE} then {PHONE}. +12 +1 () 2",
        "1 " * 9000,
        "x@" * 3000,
        f"at {ADDRESS} {CARD} ok",
        f"call {PHONE} {ADDRESS} now",
    ] + [f"{prose(i, 5)} {(CARD, PHONE, ADDRESS)[i % 3]} {prose(i + 1, 5)}" for i in range(60)]
    docs = docs_of(spark, texts, spans=["x"] * len(texts))
    model = personal_data.fit(docs)
    got = {
        row.doc_id: row
        for row in personal_data.find(docs, model)
        .select("doc_id", personal_data.listed(F.col("confirmed")).alias("sure"), personal_data.listed(F.col("spans")).alias("all"))
        .collect()
    }
    for i, text in enumerate(texts):
        assert got[i].sure == plain_spans(text or ""), text
        assert set(filter(None, got[i].sure.split(","))) <= set(filter(None, got[i].all.split(",")))
    # An address or a phone number with another number behind it hides one of them from the formats.
    first = len(ODD) + 6
    assert f"card:{3 + len(ADDRESS) + 1}:" in got[first].all
    assert f"phone:5:{5 + len(PHONE)}" in got[first + 1].all
    clean = {row.doc_id: row for row in personal_data.redact(docs, model).collect()}
    assert clean[first].text == "at [IP] [CARD] ok" and clean[first + 1].text == "call [PHONE] [IP] now"
    assert [clean[i].text for i in range(len(ODD))] == ODD and clean[0].spans == "x"
    assert personal_data.fit(docs.limit(0)) is None
    assert personal_data.find(docs.limit(0), None).count() == 0


def test_every_candidate_counts(spark):
    # Made-up addresses: 6,000 within range, and 1,500 out of range that look the same but for that.
    rows = spark.range(7500).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("on 10."), F.when(F.col("id") < 6000, "20").otherwise("999"), F.lit(".30."), F.col("id") % 200).alias("text")
    )
    shown = []
    fit = personal_data.GBTClassifier.fit
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(personal_data.GBTClassifier, "fit", lambda self, rows: shown.append(rows.groupBy("label").agg(F.sum("n")).collect()) or fit(self, rows))
        assert personal_data.fit(rows) is not None
    assert dict(map(tuple, shown[0])) == {1.0: 6000.0, 0.0: 7500.0}


# --- licences -------------------------------------------------------------------------------


def test_license_notices(spark):
    texts = ODD + [
        f"{prose(1, 300)}\nReleased under the MIT License.\n{prose(2, 300)}",
        "Licensed under the Apache License, Version 2.0. All rights reserved.",
        "LICENSED!! UNDER!! THE!! GNU!! GENERAL!! PUBLIC!! LICENSE,!! VERSION!! 3!!",
        "This is under the GNU Lesser General Public License v2.1 or later",
        "licensed under CC BY-NC-SA 4.0 and licensed under CC BY 3.0",
        "A driving license is needed; permission was reserved for later.",
    ]
    got: dict[int, list] = {}
    for row in license_scan.license_notices(docs_of(spark, texts, license=["x"] * len(texts))).orderBy("doc_id", "start").collect():
        got.setdefault(row.doc_id - len(ODD), []).append((row.license, row.version))
        assert texts[row.doc_id][row.start : row.end].split()
    assert got == {
        0: [("MIT", None)],
        1: [("Apache", "2.0"), ("reserved", None)],
        2: [("GPL", "3")],
        3: [("LGPL", "2.1")],
        4: [("CC BY-NC-SA", "4.0"), ("CC BY", "3.0")],
    }


# --- pages ----------------------------------------------------------------------------------


def test_blocks_of_broken_markup():
    page = """<!doctype html><title>t</title><p class='x'>a &amp; <b>b<br>c<p>d&nbsp;&lt;e&gt;<script>if (a<b) "</p>"</script><ul><li>f<li>g</ul
    ><!-- h --><a href="x>y">i</a> j<div>k<img alt="> z">l</div><p title="unclosed>m<p>n &am"""
    assert [block.text for block in page_text.blocks(page)][:6] == ["a & b c", "d <e>", "f", "g", "i j", "kl"]
    assert page_text.blocks("") == [] and page_text.blocks("<") and not page_text.blocks("<p")
    assert [block.text for block in page_text.blocks("plain")] == ["plain"]


@pytest.mark.parametrize(
    "page",
    [
        "<html><head><title>T</title><meta charset=utf-8><script>x</script><body><article><p>Text",
        "<head><title>T</title></head><svg class='icon' /><p>Text</p><svg><text>no</text></svg>",
        "<p><svg/>Text</p>",
        "<math><mi>x<p>Text</p>",
    ],
)
def test_hidden_elements_without_end_tags_hide_no_text(page):
    assert [block.text for block in page_text.blocks(page)] == ["Text"]


LAYOUTS = [
    "<html><body><nav><ul><li><a href=/>Home</a></ul></nav><article><h1>{0}</h1><p>{1}<p>{2}</article><footer>&copy; us</footer>",
    "<body><div class='cookie-notice'>We use cookies</div><header>Site</header><main><p>{0}</p><p>{1}</p><p>{2}</p></main><div id=comments><p>Nice one!</p></div>",
    "<div id='sidebar'><p>More news here.</p></div><div class=content><p>{0}<p>{1}<p>{2}</div><div class='ad'><p>Buy now</p></div><form>Name</form>",
]


def test_article_of_each_layout(spark):
    parts = [[prose(9 * i + j, 12 + 9 * j) + "." for j in range(3)] for i in range(90)]
    rows = [(i, "u", LAYOUTS[i % 3].format(*part)) for i, part in enumerate(parts)] + [(90, None, None), (91, "u", ""), (92, "u", "<nav>Menu</nav>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("x"))
    got = {row.page_id: row.text for row in page_text.main_text(pages, page_text.fit(pages)).collect()}
    assert [got[i] for i in range(90)] == ["\n".join(part) for part in parts]
    assert [got[i] for i in (90, 91, 92)] == ["", "", ""]


def test_all_names_of_an_element_count(spark):
    styles = "flex items-center justify-between px-4 py-2 bg-white rounded shadow text-sm"
    layout = f"<body><div class='{styles} {{0}}'><p>{{1}}</div><div class='{styles} {{2}}'><p>{{3}}<p>{{4}}</div>"
    rows, want = [], {}
    for i in range(90):
        menu, *own = (prose(7 * i + j, 12) + "." for j in range(3))
        rows.append((i, "u", layout.format(["sidebar", "menu"][i % 2], menu, ["content", "story"][i // 2 % 2], *own)))
        want[i] = "\n".join(own)
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    first, second = page_text.blocks(rows[0][2])[:2]
    assert page_text.named_label(first.path) == 0 and page_text.named_label(second.path) == 1
    # Here the order of the parts says nothing, only their names do.
    swapped = pages.withColumn("html", F.regexp_replace("html", "(<body>)(<div.*</div>)(<div.*</div>)", "$1$3$2"))
    got = {row.page_id: row.text for row in page_text.main_text(swapped, page_text.fit(pages.union(swapped))).collect()}
    assert got == want


def test_split_of_documents(spark):
    rows = spark.range(50).select("id", remainder(F.col("id"), 7).alias("part")).collect()
    assert all(row.part == zlib.crc32(str(row.id).encode()) % 7 for row in rows)


def test_quotes_within_values_hide_no_text():
    pages = ["<p class=lead\">One</p><p>Two</p><p class=\"x\">Three</p>", "<p title=don't>One</p><p id='a>b' \">Two</p><p title = \"it's > 1\">Three</p>"]
    for page in pages:
        assert [block.text for block in page_text.blocks(page)] == ["One", "Two", "Three"]


def test_deep_nesting_takes_no_longer_per_element():
    page = "".join(f"<div class=c{i % 7}>part {i}</span>" for i in range(20_000))
    start = time.process_time()
    found = page_text.blocks(page)
    assert len(found) == 20_000 and time.process_time() - start < 3
    assert len(found[-1].path) == page_text.NEAREST


def test_benchmark_items_in_scripts_without_blanks(spark):
    items = ["植物是怎样把阳光变成养分的", "พืชเปลี่ยนแสงแดดเป็นอาหารได้อย่างไร"]
    texts = [f"老师今天讲了{items[0]}并且提问", f"ครูสอนว่า{items[1]}ในวันนี้", "植物把水变成养分", items[0][:6] + " " + items[1][:9]]
    found = benchmark_leaks.benchmark_matches(docs_of(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {tuple(row) for row in found.collect()} == {(0, 0, 1.0), (1, 1, 1.0)}


def test_every_labelled_language_is_learned(spark):
    # 450 made-up languages with an alphabet of three letters each, the first with very many texts.
    letters = [chr(0x4E00 + 5 * i) + chr(0x4E01 + 5 * i) + chr(0x4E02 + 5 * i) for i in range(450)]
    rows = [(i, f"l{i % 450:03}", "".join(random.Random(i).choices(letters[i % 450], k=40))) for i in range(1350)]
    rows += [(2000 + i, "l000", letters[0] * 10) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(4)
    assert language_id.fit(docs).languages == [f"l{i:03}" for i in range(450)]
