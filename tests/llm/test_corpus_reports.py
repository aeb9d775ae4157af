"""Line dedup, filter audit and hard negatives over small tables, against plain Python.

All texts, labels and vectors here are made up for the tests.
"""

import hashlib
import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkflow.llm import filter_audit, hard_negatives, line_dedup, queries

NOTICE = "This very notice stands at the end of many a page.  "
WORDS = "road link slot speed count route vehicle message archive store".split()


def texts():
    """Texts with shared lines in several spellings, and null, empty, blank, short and very long ones."""
    draw = random.Random(4)
    line = lambda: " ".join(draw.choices(WORDS, k=draw.randint(1, 14)))
    rows = [None, "", "\n\n", " \x0b\n", "é" * 40 + "\nTAIL", NOTICE * 2000, "\n".join([NOTICE] * 3), "Short\nShort", *["é" * 40 + "\n"] * 5]
    for i in range(150):
        shared = [NOTICE, "\t" + NOTICE.upper(), NOTICE.strip() + "\r"][i % 3] if i % 2 else ""
        rows.append("\n".join([line() for _ in range(i % 9)] + [shared] + [line()]))
    return rows + rows[20:40] + ["CAPS AND #SIGNS " * 120, "word " * 300, "word " * 300]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    rows = [(i, text, None if i % 11 == 0 else f"src{i % 3}", "extra") for i, text in enumerate(texts())]
    spark.createDataFrame(rows, "doc_id long, text string, source string, line string").repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(i, i % 4 == 0 and 1 or 0, None if i % 5 else 1) for i in range(0, len(rows), 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    draw = random.Random(8)
    vectors = [[draw.uniform(-0.3, 0.3) + (j == i % 4) * 0.5 for j in range(6)] for i in range(700)]
    vectors[30:60] = [vectors[100]] * 30  # ties
    vectors[7], vectors[8], vectors[9] = None, [0.1, None], [float("nan")] * 6
    rows = [(i, vector, None if i % 50 == 1 else i % 4) for i, vector in enumerate(vectors)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(4).write.parquet(f"{path}/embeddings.parquet")
    return str(path)


@pytest.fixture(scope="module")
def empty(spark, folder, tmp_path_factory):
    path = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "embeddings"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))


def test_shared_lines_stay_in_the_last_document_only(spark, folder):
    holders = defaultdict(set)
    for i, text in enumerate(texts()):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    last = {line: max(ids) for line, ids in holders.items() if len(line) >= 40 and len(ids) >= 5}
    assert len(last) > 1
    want = set()
    for i, text in enumerate(texts()):
        lines = (text or "").split("\n")
        kept = [line for line in lines if last.get(key(line), i) == i]
        want.add((i, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    assert set(map(tuple, queries.deduplicated_lines(spark, folder).collect())) == want


def test_a_line_over_many_ranges_is_counted_once(spark):
    rows = [(i, "\n".join([NOTICE * 2, f"only here {i} " * 5])) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    bitmaps = {row.doc_id: [tuple(run) for run in row.keep] for row in line_dedup.keep_bitmaps(docs).collect()}
    assert bitmaps == {i: [(1, 2**31 - 2)] for i in range(399)}
    assert line_dedup.keep_bitmaps(docs, min_docs=401).count() == 0


def test_rows_without_an_id_or_with_a_shared_one(spark):
    line = "the same words once more and again and again"
    rows = [(None, line), (1, line), (1, f"{line}\nmore"), (1, line), (2, line), (3, line)]
    cut = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_docs=3)
    assert sorted((row.doc_id or 0, row.n_dropped, row.kept_text) for row in cut.collect()) == [
        (0, 0, line), (1, 1, ""), (1, 1, ""), (1, 1, "more"), (2, 1, ""), (3, 0, line),
    ]


def test_filters_in_every_order(spark, folder):
    docs = texts()
    first = {}
    for i, text in enumerate(docs):
        first.setdefault(text or "", i)
    want = defaultdict(lambda: [0] * 6)
    for i, text in enumerate(docs):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200,
            "B": len(set(words)) * 100 < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": re.search(r"[#$%&*|]", text) is not None,
            "E": first[text] < i,
        }
        part = "" if i % 11 == 0 else f"src{i % 3}"
        for order in itertools.permutations("ABCDE"):
            gone = False
            for step, name in enumerate(order, 1):
                row = want[part, "".join(order), step]
                if fails[name]:
                    row[2 if gone else 1] += 1
                    row[4] += not gone and i % 4 == 0
                    row[5] += not gone and i % 10 == 0
                    gone = True
                row[0] += not gone
                row[3] += fails[name] and sum(fails.values()) == 1
    shapley = Counter()
    for (part, order, step), row in want.items():
        shapley[part, order[step - 1]] += row[1]
    got = {tuple(row[:3]): list(row[3:]) for row in queries.filter_interactions(spark, folder).collect()}
    assert got == {at: [*row, shapley[at[0], at[1][at[2] - 1]]] for at, row in want.items()}


def test_filters_that_nothing_or_everything_fails(spark):
    docs = spark.sql("SELECT id row, 'a' part, id = 1 good, CAST(NULL AS BOOLEAN) toxic FROM range(4)")
    rows = filter_audit.interactions(docs, {"X": docs, "Y": docs.limit(0)}).orderBy("filter_order", "step").collect()
    assert [(r.filter_order, r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley) for r in rows] == [
        ("XY", 0, 4, 0, 4, 1, 0, 8), ("XY", 0, 0, 0, 0, 0, 0, 0), ("YX", 4, 0, 0, 0, 0, 0, 0), ("YX", 0, 4, 0, 4, 1, 0, 8),
    ]


def hard_pairs(rows, every, positives=5, negatives=10):
    ids, labels, vectors = (np.array(column) for column in zip(*rows))
    found = []
    for anchor in np.flatnonzero(ids % every == 0):
        scores = (vectors @ vectors[anchor]).astype(int)
        order = [i for i in np.lexsort((ids, -scores)) if i != anchor]
        for near in [i for i in order if labels[i] == labels[anchor]][:positives]:
            fits = [i for i in order if labels[i] != labels[anchor] and 30 * scores[near] <= 100 * scores[i] <= 90 * scores[near]]
            found += [(ids[anchor], ids[near], n, ids[i], scores[near], scores[i]) for n, i in enumerate(fits[:negatives], 1)]
    return sorted(found)


def test_hard_negatives(spark, folder):
    rows = []
    for row in spark.read.parquet(f"{folder}/embeddings.parquet").collect():
        if row.label is not None and row.embedding and all(x is not None and x == x for x in row.embedding):
            label = (row.label + 1) % 10 if row.vec_id % 7 == 0 else row.label
            rows.append((row.vec_id, label, np.floor(np.array(row.embedding) * 256)))
    want = hard_pairs(rows, 100)
    assert len(want) > 100
    assert sorted(map(tuple, queries.hard_negative_pairs(spark, folder).collect())) == want


def test_ranges_rule_out_blocks_without_losing_any(spark):
    draw = np.random.default_rng(2)
    centres = draw.integers(-90, 90, (8, 3))
    rows = [(i, i % 8 // 2, (centres[i % 8] + draw.integers(-4, 5, 3)).astype(float)) for i in range(1600)]
    table = spark.createDataFrame([(i, label, vector.tolist()) for i, label, vector in rows], "vec_id long, label long, vector array<double>")
    assert sorted(map(tuple, hard_negatives.mine(table, F.col("vec_id") % 160 == 0).collect())) == hard_pairs(rows, 160)
    # One block for each centre: an anchor's five nearest lie in its own.
    matrix = np.array([vector for _, _, vector in rows])
    blocks = [matrix[at::8] for at in range(8)]
    zones = {"low": np.array([b.min(axis=0) for b in blocks]), "high": np.array([b.max(axis=0) for b in blocks]), "rows": np.full(8, 200)}
    zones |= {"low_label": np.arange(8) // 2, "high_label": np.arange(8) // 2}
    anything = {"floors": np.array([hard_negatives.LEAST]), "ceilings": np.array([hard_negatives.MOST]), "owners": np.array([0])}
    tile = {"vectors": matrix[:1], "labels": np.array([0])} | anything
    wanted = hard_negatives.wanted_blocks(tile, zones, 5, same_label=True)[0]
    scores = [(b @ matrix[0]).max() for b in blocks[:2]]
    assert wanted[int(np.argmax(scores))] and wanted.sum() == 1


@pytest.mark.parametrize(("dims", "bits"), [(2, 3), (3, 2), (2, 5)])
def test_neighbours_on_the_curve_are_neighbours_in_space(dims, bits):
    points = np.array(list(itertools.product(range(2**bits), repeat=dims)))
    keys = hard_negatives.hilbert_keys(points, bits)
    order = sorted(range(len(points)), key=keys.__getitem__)
    assert len(set(keys)) == len(points) and np.abs(np.diff(points[order], axis=0)).sum(axis=1).max() == 1


def test_empty_tables_give_no_rows(spark, empty):
    for query in (queries.deduplicated_lines, queries.filter_interactions, queries.hard_negative_pairs):
        assert query(spark, empty).count() == 0
