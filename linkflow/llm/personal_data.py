"""Personal data in texts: formats, further candidates judged by boosted trees, and redaction.

Spans that match a format and its check are always personal data.  Formats miss
some: a card number after an address with a blank between them reads as one long
number.  Generators therefore propose more spans, which may overlap.  Boosted
trees, fitted on how confirmed spans look and what stands around them, score
each one, and those above their kind's threshold are added.

Everything is column expressions: the fitted trees become expressions too, so
texts are neither moved nor handed to Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkflow.session import checkpoint_root

KINDS = ("email", "ip", "card", "phone")

#: What a format matches, leftmost first.  Possessive quantifiers and the look at the
#: character before a match change no match; they keep long runs linear and off the stack.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: Spans worth a look, whatever stands next to them.
GENERATORS = (
    ("card", r"(?<![0-9])[0-9]{12,19}(?![0-9])"),
    ("card", r"(?<![0-9])[0-9]{4}(?:[\x20-][0-9]{4}){3}(?![0-9])"),
    ("phone", r"\+[0-9]{1,3}[\x20.-]?\(?[0-9]{1,4}\)?[\x20.-]?[0-9]{2,4}[\x20.-]?[0-9]{2,4}(?![0-9])"),
    ("phone", r"\+[0-9]{1,3}(?:[\x20.-]?\(?[0-9]{2,4}\)?){4,5}(?![0-9])"),
    ("ip", r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])"),
)

#: A leaf of a tree stands for so many candidates at least.
LEAF_SPANS = 5
#: Share of a kind's candidates above its threshold that must be confirmed ones.
PRECISION = 0.95

_SPAN = "struct<kind:string,start:int,end:int,match:string>"
FEATURES = ("kind", "valid", "digits", "other", "groups", "letter_before", "digit_before", "letter_after", "digit_after", "named")


def _struct(**fields: Column) -> Column:
    """A struct whose names also hold inside a lambda function."""
    return F.named_struct(*(part for name, value in fields.items() for part in (F.lit(name), value)))


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """The non-overlapping matches with their places: code points from 0, end exclusive."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    steps = F.zip_with(gaps, found, lambda gap, match: _struct(gap=gap, match=match))

    def step(done: Column, x: Column) -> Column:
        start = done["end"] + F.length(x["gap"])
        end = start + F.length(x["match"])
        span = _struct(kind=F.lit(kind), start=start, end=end, match=x["match"])
        return _struct(end=end, spans=F.concat(done["spans"], F.array(span).cast(f"array<{_SPAN}>")))

    none = _struct(end=F.lit(0), spans=F.array().cast(f"array<{_SPAN}>"))
    return F.aggregate(steps, none, step, lambda done: done["spans"])


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits ends with its Luhn check digit."""
    places = F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1)))

    def add(total: Column, place: Column) -> Column:
        digit = F.coalesce(F.try_to_number(F.substr(digits, -place, F.lit(1)), F.lit("9")).cast("int"), F.lit(0)) * (2 - place % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(places, F.lit(0), add) % 10 == 0


def is_valid(span: Column) -> Column:
    """The check that goes with a span's format."""
    digits = _digits(span["match"])
    parts = F.split(span["match"], r"\.")
    small = F.forall(parts, lambda part: part.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    return (
        F.when(span["kind"] == "card", F.length(digits).between(12, 19) & passes_luhn(digits))
        .when(span["kind"] == "phone", F.length(digits).between(9, 15))
        .when(span["kind"] == "ip", small)
        .otherwise(True)
    )


def confirmed_spans(text: Column) -> Column:
    """The spans of each kind that match its format and pass its check, in order of start and kind."""
    needed = {"email": "@", "ip": ".", "phone": "+"}
    none = F.array().cast(f"array<{_SPAN}>")
    some = text.rlike("[0-9@]")
    found = [
        F.when(text.contains(needed[kind]) if kind in needed else F.lit(True), _matches(text, kind, FORMATS[kind])).otherwise(none)
        for kind in KINDS
    ]
    return F.when(some, _in_order(F.filter(F.concat(*found), is_valid))).otherwise(none)


def _place(span: Column) -> Column:
    kind = F.array_position(F.array(*map(F.lit, KINDS)), span["kind"])
    return _struct(start=span["start"], kind=kind, end=span["end"], span=span)


def _in_order(spans: Column) -> Column:
    return F.transform(F.array_sort(F.transform(spans, _place)), lambda x: x["span"])


def candidate_spans(text: Column) -> Column:
    """What the generators propose; spans may overlap and repeat."""
    found = F.array_distinct(F.concat(*(_matches(text, kind, pattern) for kind, pattern in GENERATORS)))
    return F.when(text.rlike("[0-9]{2}"), found).otherwise(F.array().cast(f"array<{_SPAN}>"))


def span_features(text: Column, span: Column) -> Column:
    """A struct with the numbers in ``FEATURES`` for one span: its format and the characters around it."""
    before = F.when(span["start"] > 0, F.substr(text, span["start"], F.lit(1))).otherwise("")
    after = F.substr(text, span["end"] + 1, F.lit(1))
    lead = F.lower(F.substr(text, F.greatest(span["start"] - 15, F.lit(1)), F.least(span["start"], F.lit(16))))
    digits = _digits(span["match"])
    values = (
        F.array_position(F.array(*map(F.lit, KINDS)), span["kind"]),
        is_valid(span),
        F.length(digits),
        F.length(span["match"]) - F.length(digits),
        F.size(F.split(span["match"], "[^0-9]+")),
        before.rlike(r"\p{L}"),
        before.rlike("[0-9]"),
        after.rlike(r"\p{L}"),
        after.rlike("[0-9]"),
        lead.rlike("tel|phone|call|fax|card|visa|pay|addr|host|server"),
    )
    return _struct(**{name: value.cast("double") for name, value in zip(FEATURES, values, strict=True)})


@dataclass
class SpanModel:
    """Boosted trees as nested (feature, threshold, left, right) or leaf values, and a bound for each kind."""

    trees: list[tuple[float, tuple | float]]
    bounds: dict[str, float]

    def score(self, features: Column) -> Column:
        """How likely a span with these features (a struct) is personal data."""

        def branch(node: tuple | float) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, threshold, left, right = node
            return F.when(features[FEATURES[feature]] <= threshold, branch(left)).otherwise(branch(right))

        margin = sum((branch(tree) * weight for weight, tree in self.trees), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * margin))

    def accepts(self, text: Column, span: Column) -> Column:
        bound = F.coalesce(*(F.when(span["kind"] == kind, bound) for kind, bound in self.bounds.items()), F.lit(2.0))
        return self.score(span_features(text, span)) >= bound


def _nodes(node) -> tuple | float:
    if node.numDescendants() == 0:
        return float(node.prediction())
    split = node.split()
    return split.featureIndex(), float(split.threshold()), _nodes(node.leftChild()), _nodes(node.rightChild())


def fit(docs: DataFrame, text: str = "text") -> SpanModel | None:
    """Fit the trees on all candidates of ``docs``; None if no candidate is confirmed.

    A candidate counts as personal data if it is a confirmed span.  Each
    confirmed one is also shown with its check failed, as a counterexample.
    Candidates that look alike are one row with their number as its weight, so
    what the trees are fitted on doesn't grow with the texts.
    """
    checkpoint_root(docs.sparkSession)
    source = F.col(text)
    spans = docs.where(source.rlike("[0-9]{2}")).select(
        source.alias("text"), confirmed_spans(source).alias("sure"), F.explode(candidate_spans(source)).alias("span")
    )
    seen = (
        spans.select(span_features(F.col("text"), F.col("span")).alias("x"), F.array_contains("sure", F.col("span")).cast("double").alias("label"))
        .groupBy(*(F.col("x")[name].alias(name) for name in FEATURES), "label")
        .agg(F.count("*").cast("double").alias("n"))
        .coalesce(1)
        .sortWithinPartitions(*FEATURES, "label")
        .checkpoint()
    )
    wrong = seen.where("label = 1").withColumns({"label": F.lit(0.0), "valid": F.lit(0.0)})
    if wrong.isEmpty():
        return None
    shown = seen.unionByName(wrong)
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(shown.coalesce(1))
    least = min(0.49, LEAF_SPANS / shown.agg(F.sum("n")).first()[0])
    trees = GBTClassifier(maxIter=8, maxDepth=4, maxBins=32, minWeightFractionPerNode=least, weightCol="n", stepSize=0.5, seed=11)
    fitted = trees.fit(vectors)
    model = SpanModel([(float(w), _nodes(t.rootNode())) for w, t in zip(fitted.treeWeights, fitted._java_obj.trees(), strict=True)], {})
    # The lowest score from which on up enough of the candidates are confirmed.
    downwards = Window.partitionBy("kind").orderBy(F.desc("score"))
    bounds = (
        seen.withColumn("score", model.score(F.struct(*FEATURES)))
        .withColumn("precision", F.sum(F.col("label") * F.col("n")).over(downwards) / F.sum("n").over(downwards))
        .where((F.col("precision") >= PRECISION) & (F.col("score") >= 0.5))
        .groupBy("kind")
        .agg(F.min("score").alias("bound"))
        .collect()
    )
    model.bounds = {KINDS[int(row.kind) - 1]: row.bound for row in bounds}
    return model


def _without_overlaps(spans: Column) -> Column:
    """Of spans in order of start, each that begins at or after the end of the last one kept."""
    none = _struct(end=F.lit(0), kept=F.array().cast(f"array<{_SPAN}>"))

    def step(done: Column, span: Column) -> Column:
        more = _struct(end=span["end"], kept=F.concat(done["kept"], F.array(span)))
        return F.when(span["start"] >= done["end"], more).otherwise(done)

    return F.aggregate(spans, none, step, lambda done: done["kept"])


def find(docs: DataFrame, model: SpanModel | None, text: str = "text") -> DataFrame:
    """``docs`` with ``confirmed`` and ``spans``: arrays of (kind, start, end, match).

    ``spans`` holds the confirmed spans and those that the model adds, in order
    of start and then kind.  An added span overlaps no other one.  Places are
    code points from 0, the end exclusive.  Null, empty and clean texts have
    empty arrays; without a model nothing is added.  Columns of these names are
    replaced.
    """
    docs = docs.drop("confirmed", "spans").withColumn("confirmed", confirmed_spans(F.coalesce(F.col(text), F.lit(""))))
    if model is None:
        return docs.withColumn("spans", F.col("confirmed"))
    source = F.coalesce(F.col(text), F.lit(""))
    apart = lambda span: ~F.exists("confirmed", lambda sure: (sure["start"] < span["end"]) & (span["start"] < sure["end"]))
    more = F.filter(F.filter(candidate_spans(source), apart), lambda span: model.accepts(source, span))
    return docs.withColumn("_more", more).withColumn(
        "spans", F.when(F.size("_more") == 0, F.col("confirmed")).otherwise(_in_order(F.concat("confirmed", _without_overlaps(_in_order(F.col("_more"))))))
    ).drop("_more")


def listed(spans: Column) -> Column:
    """The spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, model: SpanModel | None, text: str = "text") -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind, such as ``[EMAIL]``.

    Overlapping spans become one, named after the first.  Texts without personal
    data stay as they are, null ones included, and so do all other columns.
    """
    source = F.col("_text")
    start = _struct(end=F.lit(0), parts=F.array().cast("array<string>"))

    def step(done: Column, span: Column) -> Column:
        gap = F.substr(source, done["end"] + 1, span["start"] - done["end"])
        parts = F.concat(done["parts"], F.array(gap, F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))))
        longer = _struct(end=F.greatest(done["end"], span["end"]), parts=done["parts"])
        return F.when(span["start"] >= done["end"], _struct(end=span["end"], parts=parts)).otherwise(longer)

    finish = lambda done: F.concat(F.array_join(done["parts"], ""), F.substr(source, done["end"] + 1))
    found = find(docs.select(F.struct(*docs.columns).alias("_row"), F.col(text).alias("_text")), model, "_text")
    clean = F.when(F.size("spans") > 0, F.aggregate("spans", start, step, finish)).otherwise(source)
    return found.select(*(clean.alias(name) if name == text else F.col("_row")[name].alias(name) for name in docs.columns))
