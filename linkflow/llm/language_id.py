"""Language identification with error-correcting output codes.

Every language has a codeword.  One binary classifier over hashed character
n-grams predicts each bit, and the language whose codeword fits the predictions
best wins; the better a bit did in training, the more it counts.
"""

from __future__ import annotations

import math
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkflow.llm.tables import text_slices

UNDETERMINED = "und"
#: Texts that the classifiers start from, shared out evenly among the languages; then they learn from all texts.
SAMPLE_ROWS = 2000
#: Likelihoods are made as sharp as fits the texts best.
SHARPNESS = (0.05, 0.1, 0.2, 0.4, 0.7, 1.0)
#: Hash buckets of n-grams.
BUCKETS = 4096
#: Lengths of n-grams, in UTF-8 bytes.
ORDERS = (2, 3, 4)
#: A decision is ambiguous if the runner-up is at least this likely in comparison.
AMBIGUOUS = 0.5

#: Letters stay, all else is a blank; bytes of non-ASCII characters count as letters.
_LETTERS = np.array([c if c >= 0x80 or chr(c).isalpha() else 0x20 for c in range(256)], np.uint8)


def ngram_features(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """A unit vector for each lower-cased text: square roots of its hashed n-gram shares."""
    rows = len(offsets) - 1
    letters = _LETTERS[data].astype(np.uint32)
    base = np.repeat(np.arange(rows, dtype=np.int64) * BUCKETS, np.diff(offsets))
    counts = np.zeros(rows * BUCKETS + 1)
    gram = letters.copy()
    for order in range(2, max(ORDERS) + 1):
        gram[: 1 - order] |= letters[order - 1 :] << np.uint32(8 * (order - 1))
        if order in ORDERS:
            bucket = base + ((gram ^ np.uint32(order)) * np.uint32(0x9E3779B1) >> np.uint32(20))
            over = offsets[1:, None] - np.arange(1, order)  # n-grams that would run into the next text
            bucket[over[over >= offsets[:-1, None]]] = rows * BUCKETS
            counts += np.bincount(bucket, minlength=rows * BUCKETS + 1)
    counts = counts[:-1].reshape(rows, BUCKETS)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32)


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """A row of +1 and -1 for each language, far apart from each other, without constant columns."""
    bits = max(15, int(np.ceil(10 * np.log2(max(languages, 2)))))
    rng = np.random.default_rng(seed)
    best, distance = None, -1
    for _ in range(200 if languages <= 50 else 5):
        columns = rng.permuted(np.tile(np.arange(languages) % 2, (bits, 1)), axis=1).T
        code = 2 * columns.astype(np.int8) - 1
        apart = (bits - code.astype(np.int32) @ code.T) // 2 + bits * np.eye(languages, dtype=np.int32)
        if apart.min() > distance:
            best, distance = code, apart.min()
    return best


@dataclass
class LanguageModel:
    """Bit classifiers and codewords; made by ``fit``."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray  #: how much each bit counts
    sharpness: float = 1.0  #: makes the likelihoods agree with how often they are right

    def likelihoods(self, features: np.ndarray) -> np.ndarray:
        """For each text how likely each language is."""
        return self.fitting(features @ self.weights + self.bias)

    def fitting(self, margins: np.ndarray) -> np.ndarray:
        """How likely each language is by the losses of its codeword's bits."""
        loss = np.logaddexp(0, -margins) @ (self.trust[:, None] * (self.code.T > 0))
        loss += np.logaddexp(0, margins) @ (self.trust[:, None] * (self.code.T < 0))
        fit = np.exp(self.sharpness * (loss.min(axis=1, keepdims=True) - loss))
        return fit / fit.sum(axis=1, keepdims=True)


def train(features: np.ndarray, labels: np.ndarray, languages: list[str]) -> LanguageModel:
    """Fit a model on four fifths of the texts and set its sharpness by the last fifth."""
    order = np.argsort(np.arange(len(labels)) % 5 == 4, kind="stable")
    features, labels = features[order].astype(np.float32), labels[order]
    most = len(labels) - len(labels) // 5
    model = _fitted(features[:most], labels[:most], languages)
    if most < len(labels):
        right = np.arange(len(labels) - most), labels[most:]

        def log_loss(sharpness: float) -> float:
            model.sharpness = sharpness
            return -np.log(model.likelihoods(features[most:])[right] + 1e-9).mean()

        model.sharpness = min(SHARPNESS, key=log_loss)
    return model


def _fitted(features: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = 150) -> LanguageModel:
    """Fit all bit classifiers together by logistic regression (Adam, full batches)."""
    code = codewords(len(languages))
    target = (code[labels] > 0).astype(np.float32)
    weights = np.zeros((features.shape[1] + 1, code.shape[1]), np.float32)  # the last row is the bias
    margins = lambda: features @ weights[:-1] + weights[-1]
    share = (1 / np.bincount(labels, minlength=len(languages))[labels] / len(np.unique(labels))).astype(np.float32)[:, None]
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        error = share * (1 / (1 + np.exp(-margins())) - target)
        gradient = np.vstack([features.T @ error, error.sum(axis=0)]) + 1e-6 * weights
        first += 0.1 * (gradient - first)
        second += 0.01 * (gradient**2 - second)
        weights -= 0.3 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    right = (share * ((margins() > 0) == (target > 0))).sum(axis=0)
    trust = np.maximum(right - 0.5, 0.01)
    return LanguageModel(languages, code, weights[:-1], weights[-1], trust / trust.mean())


def _with_meaningless(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of lang and text, and after each a meaningless text."""
    for batch in batches:
        for first in range(0, batch.num_rows, 256):
            part = batch.slice(first, 256)
            langs = [lang for known in part.column("lang").to_pylist() for lang in (known, UNDETERMINED)]
            texts = [text for known in part.column("text").to_pylist() for text in (known, _meaningless(known))]
            yield pa.RecordBatch.from_pydict({"lang": langs, "text": texts}, schema=batch.schema)


def _lower(batch: pa.RecordBatch, text: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pc.utf8_lower(batch.column(text).cast(pa.large_string()))], ["text"])


def _meaningless(text: str) -> str:
    """A text of the same length that says nothing: its characters in random order, or random letters and digits."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    draw = np.random.default_rng(zlib.crc32(text.encode()))
    if draw.random() < 0.5:
        return draw.permutation(points).tobytes().decode("utf-32-le")
    signs = draw.permutation(np.frombuffer((string.ascii_lowercase + string.digits).encode(), np.uint8))[: draw.integers(12, 37)]
    return draw.choice(np.append(signs, np.uint8(0x20)), len(points)).tobytes().decode()


def _smallest_hashes(usable: DataFrame, counted: DataFrame, each: int) -> DataFrame:
    """The ``each`` rows of every language whose doc_id has the smallest hashes: doc_id, lang.

    Hashes are spread evenly, so a language's count tells below which bound these
    rows lie, with a margin that practically never fails.  Only what is below
    the bound is dealt by language and ranked, however many texts one has.
    """
    enough = each + 8 * math.sqrt(each) + 16
    bounds = counted.select("lang", (F.least(F.lit(1.0), enough / F.col("count")) * 2.0**64 - 2.0**63).alias("bound"))
    key = F.xxhash64("doc_id")
    near = usable.select("doc_id", "lang").join(F.broadcast(bounds), "lang").where(key.cast("double") <= F.col("bound"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(key, "doc_id"))
    return near.withColumn("place", place).where(F.col("place") <= each).select("doc_id", "lang")


def learn_from_all(texts: DataFrame, counts: dict[str, int], model: LanguageModel, meaningless: bool = False) -> LanguageModel:
    """Let ``model`` go on learning from every row of ``texts`` (lang, text), of which ``counts`` gives the number for each language.

    Every task goes over its own texts, a few at a time, and the tasks'
    classifiers are averaged in the cluster.  Each text is judged before
    anything is learned from it; how far a bit is trusted and how sharp the
    likelihoods are follow from that.  Languages count alike, however many texts they have.
    With ``meaningless``, a task also learns a text without meaning after each of its own.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)
    share = np.array([1 / counts[name] for name in model.languages])
    share *= sum(counts.values()) / len(counts)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        weights = np.vstack([model.weights, model.bias])
        steps = np.full_like(weights, 1e-6)
        right, loss, seen = np.zeros(weights.shape[1]), np.zeros(len(SHARPNESS)), 0.0
        # Made here and not in a step before, for which every task would keep a second Python worker.
        for batch in _with_meaningless(batches) if meaningless else batches:
            langs = np.searchsorted(model.languages, np.array(batch.column("lang").to_pylist(), str))
            for first, offsets, data in text_slices(_lower(batch, "text"), "text"):
                features, labels = ngram_features(offsets, data), langs[first : first + len(offsets) - 1]
                each, target = share[labels], model.code[labels] > 0
                margins = np.empty(target.shape, np.float32)
                for start in range(0, len(labels), 32):
                    now = slice(start, start + 32)
                    margins[now] = features[now] @ weights[:-1] + weights[-1]
                    error = each[now, None] / each[now].sum() * (1 / (1 + np.exp(-margins[now])) - target[now])
                    gradient = np.vstack([features[now].T @ error.astype(np.float32), error.sum(axis=0, dtype=np.float32)])
                    steps += gradient**2
                    weights -= 0.2 * gradient / np.sqrt(steps)
                right += each @ ((margins > 0) == target)
                for i, sharpness in enumerate(SHARPNESS):
                    likely = replace(model, sharpness=sharpness).fitting(margins)
                    loss[i] -= each @ np.log(likely[np.arange(len(labels)), labels] + 1e-9)
                seen += each.sum()
        if seen:
            columns = [*(weights.T * seen).astype(np.float64), loss]  # one for each bit, and the losses
            yield pa.RecordBatch.from_pydict(
                {
                    "bit": pa.array(range(len(columns)), pa.int32()),
                    "seen": [seen] * len(columns),
                    "right": [*right.tolist(), 0.0],
                    "total": [column.tobytes() for column in columns],
                }
            )

    def add(key: tuple[pa.Scalar, ...], parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, right, total = 0.0, 0.0, 0.0
        for batch in parts:
            for row in batch.to_pylist():
                seen, right, total = seen + row["seen"], right + row["right"], total + np.frombuffer(row["total"])
        mean = {"bit": pa.array([key[0].as_py()], pa.int32()), "seen": [seen], "right": [right / seen], "total": [(total / seen).tobytes()]}
        yield pa.RecordBatch.from_pydict(mean)

    schema = "bit int, seen double, right double, total binary"
    *bits, losses = texts.select("lang", "text").mapInArrow(learn, schema).groupBy("bit").applyInArrow(add, schema).toArrow().sort_by("bit").to_pylist()
    weights = np.stack([np.frombuffer(row["total"]) for row in bits], axis=1).astype(np.float32)
    trust = np.maximum(np.array([row["right"] for row in bits]) - 0.5, 0.01)
    sharpness = SHARPNESS[int(np.frombuffer(losses["total"]).argmin())]
    return replace(model, weights=weights[:-1], bias=weights[-1], trust=trust / trust.mean(), sharpness=sharpness)


def fit(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, meaningless: bool = False) -> LanguageModel | None:
    """Learn from the rows of ``labelled`` (doc_id, text, lang) that have a language and a letter.

    A first model comes from the texts of each language with the smallest hashes of
    their ids, ``sample_rows`` in all but at least one of each; it then learns from all
    texts.  None if there is nothing to learn from.  With ``meaningless``, the model
    also learns texts without meaning, one made from each text, under the name
    ``und``; rows of that name are then left out.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    if meaningless:
        usable = usable.where(F.col("lang") != UNDETERMINED)
    counted = usable.groupBy("lang").count().toArrow()  # a row for each language
    if not len(counted):
        return None
    names = sorted(counted.column("lang").to_pylist())
    chosen = _smallest_hashes(usable, labelled.sparkSession.createDataFrame(counted), max(1, sample_rows // len(names)))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _with_meaningless(batches) if meaningless else batches:
            for first, offsets, data in text_slices(_lower(batch, "text"), "text"):
                features = [row.astype(np.float16).tobytes() for row in ngram_features(offsets, data)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").slice(first, len(features)), pa.array(features, pa.binary())], ["lang", "features"]
                )

    rows = (
        usable.select("doc_id", "lang", "text")
        .join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi")  # at most sample_rows ids
        .select("lang", "text")
        .mapInArrow(describe, "lang string, features binary")
        .toArrow()
        .sort_by([("lang", "ascending"), ("features", "ascending")])
    )
    if meaningless:
        names = sorted([*names, UNDETERMINED])
    labels = np.searchsorted(names, np.array(rows.column("lang").to_pylist(), str))
    features = [np.frombuffer(b"".join(rows.column("features").to_pylist()), np.float16).reshape(-1, BUCKETS)]
    del rows
    model = train(features.pop(), labels, names)  # the only copy, so that it goes once it has been put in order
    counts = dict(zip(*(counted.column(name).to_pylist() for name in ("lang", "count")), strict=True))
    if meaningless:
        counts[UNDETERMINED] = sum(counts.values())
    return learn_from_all(usable.select("lang", "text"), counts, model, meaningless)


def identify(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """``docs`` with lang_pred, score (how likely it is, 0 to 1) and ambiguous.

    The whole text counts, and nothing but the text.  A null text and one
    without a letter get ``und`` with score 0, and so does every text if there
    is no model; these aren't ambiguous.  Columns of the same names are
    replaced.  Texts stay where they are.
    """
    names = ["lang_pred", "score", "ambiguous"]
    docs = docs.drop(*names)
    if model is None:
        values = F.lit(UNDETERMINED), F.lit(0.0), F.lit(False)
        return docs.withColumns(dict(zip(names, values, strict=True)))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kinds = T.StringType(), T.DoubleType(), T.BooleanType()
    schema = T.StructType([*docs.schema.fields, *map(T.StructField, names, kinds)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        languages = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            for first, offsets, data in text_slices(_lower(batch, text), "text"):
                likely = model.likelihoods(ngram_features(offsets, data))
                best = likely.argmax(axis=1)
                score = likely.max(axis=1)
                second = np.partition(likely, -2, axis=1)[:, -2] if likely.shape[1] > 1 else np.zeros(len(best))
                rows = batch.slice(first, len(best))
                letters = pc.fill_null(pc.match_substring_regex(rows.column(text), r"\p{L}"), False).to_numpy(False)
                columns = [
                    pa.array(languages[np.where(letters, best, len(model.languages))], pa.string()),
                    pa.array(np.where(letters, score, 0.0), pa.float64()),
                    pa.array(letters & (second >= AMBIGUOUS * score)),
                ]
                yield pa.RecordBatch.from_arrays([*rows.columns, *columns], [*rows.schema.names, *names])

    return docs.mapInArrow(run, schema)
