"""Personal data and secrets in texts, found by patterns and boosted trees.

Four patterns with checks give the certain spans: e-mail addresses, IP addresses,
payment cards and phone numbers. Two generous generators propose more, which may
overlap: long numbers in groups, and long codes that mix letters and digits.
Gradient-boosted trees judge these by their format and by what stands around
them; those above a calibrated threshold that touch no certain span are added.

There are no labels to learn from. The trees are fitted on candidates whose
nature is known: they overlap a certain span, follow a name such as
``password =``, or have the form of an access key. They then also find such
data where nothing announces it. All of this runs as built-in expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snowmart.llm.storage import stored

PRECISION = 0.98  # of the spans above the threshold, on candidates kept from fitting
CONTEXT = 24

_NAME = "[A-Za-z0-9._%+-]"
#: A match may begin where the last one ended or where a run of its characters begins, so long runs are read once.
#: Possessive groups keep long matches off the stack.
EMAIL = rf"(?:\G|(?<!{_NAME})){_NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
NUMBER = r"(?<![0-9])(?<![0-9][ .()-])[0-9](?:[ .()-]{0,2}[0-9]){7,30}+"
SECRET = r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{16,}+"
ANNOUNCED = r"(?i)(password|passwd|pwd|secret|token|api.?key)[\"' ]*[:=][\"' ]*$"
ACCESS_KEY = r"^AKIA[0-9A-Z]{16}$"

FEATURES = ["is_number", "length", "digits", "capitals", "marks", "hex", "letter_before", "sign_before", "quoted"]


def _matches(text: Column, pattern: str, needs: str | None = None) -> Column:
    """All matches in order: array of (start, end, match, before, after), in characters."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    empty = F.array().cast("array<struct<start:int,end:int,match:string,before:string,after:string>>")
    steps = F.zip_with(found, F.slice(between, 1, F.size(found)), lambda m, b: F.struct(m.alias("match"), b.alias("before")))
    following = F.slice(between, F.lit(2), F.size(found))
    steps = F.zip_with(steps, following, lambda s, a: F.struct(s["match"].alias("match"), s["before"].alias("before"), F.left(a, F.lit(8)).alias("after")))

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + F.length(step["before"])
        end = start + F.length(step["match"])
        span = F.struct(start.alias("start"), end.alias("end"), step["match"].alias("match"),
                        F.right(step["before"], F.lit(CONTEXT)).alias("before"), step["after"].alias("after"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    spans = F.aggregate(steps, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda s: s["spans"])
    some = F.regexp_like(text, F.lit(pattern))
    return F.when(some if needs is None else text.contains(needs) & some, spans).otherwise(empty)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


#: Kind, pattern, a text that every match contains, and the check that a match must pass, in order of output.
BASE = [
    ("email", EMAIL, "@", lambda m: F.lit(True)),
    ("ip", IP, ".", lambda m: F.regexp_like(m, F.lit(r"^(0*+(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?(\.|$)){4}$"))),
    ("card", CARD, None, lambda m: F.call_function("luhn_check", _digits(m))),
    ("phone", PHONE, "+", lambda m: F.length(_digits(m)).between(8, 15)),
]


def _places(spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))


def _with_spans(texts: DataFrame) -> DataFrame:
    """Add the certain spans of each kind and the candidates."""
    def certain(pattern: str, needs: str | None, check) -> Column:
        return _places(F.filter(_matches(F.col("text"), pattern, needs), lambda s: check(s["match"])))

    out = texts
    for kind, pattern, needs, check in BASE:
        out = out.withColumn(kind, certain(pattern, needs, check))
    for kind, pattern in (("number", NUMBER), ("secret", SECRET)):
        out = out.withColumn(kind, _matches(F.col("text"), pattern))
    return out


def _certain() -> Column:
    return F.concat(*[F.col(kind) for kind, *_ in BASE])


def _overlaps(span: Column) -> Column:
    return F.exists(_certain(), lambda c: (c["start"] < span["end"]) & (span["start"] < c["end"]))


def _features(kind: str, span: Column) -> list[Column]:
    """The values of FEATURES for a candidate."""
    match, length = span["match"], F.length(span["match"]).cast("double")
    share = lambda pattern: F.length(F.regexp_replace(match, pattern, "")) / length
    return [F.lit(1.0 if kind == "number" else 0.0), length, share("[^0-9]"), share("[^A-Z]"), share("[A-Za-z0-9]"),
            share("[^0-9a-f]"), F.regexp_like(span["before"], F.lit(r"\p{L}$")).cast("double"),
            F.regexp_like(span["before"], F.lit(r"[:=#][\"' ]*$")).cast("double"),
            (F.regexp_like(span["before"], F.lit("[\"']$")) & F.regexp_like(span["after"], F.lit("^[\"']"))).cast("double")]


@dataclass
class SpanJudge:
    """Boosted trees as (weight, tree) and the margin from which a candidate counts.

    A tree is a prediction, or (feature, threshold, tree up to it, tree above it).
    """

    trees: list = field(default_factory=list)
    least: float = 0.0

    def accepts(self, kind: str, span: Column) -> Column:
        values = _features(kind, span)

        def walk(tree) -> Column:
            if isinstance(tree, float):
                return F.lit(tree)
            index, threshold, low, high = tree
            return F.when(values[index] <= threshold, walk(low)).otherwise(walk(high))

        if not self.trees:
            return F.lit(False)
        return reduce(lambda a, b: a + b, [F.lit(weight) * walk(tree) for weight, tree in self.trees]) >= self.least


def _tree(node):
    if node.getClass().getSimpleName() == "LeafNode":
        return float(node.prediction())
    split = node.split()
    return split.featureIndex(), float(split.threshold()), _tree(node.leftChild()), _tree(node.rightChild())


def fit(docs: DataFrame, text_col: str = "text") -> SpanJudge:
    """Fit the trees on the candidates of all documents.

    Candidates with equal features and label are counted together, and the
    trees weigh them by their number. A third of the candidates sets the
    threshold. Without candidates of both natures, or if no threshold reaches
    the precision, nothing is added to the certain spans.
    """
    texts = _with_spans(docs.select(F.col(text_col).cast("string").alias("text")))

    def examples(kind: str) -> Column:
        return F.transform(F.col(kind), lambda s: F.struct(
            (_overlaps(s) | F.regexp_like(s["before"], F.lit(ANNOUNCED)) | F.regexp_like(s["match"], F.lit(ACCESS_KEY)))
            .cast("double").alias("label"), (F.pmod(F.xxhash64(s["match"], s["start"]), F.lit(3)) == 0).alias("held"),
            *[v.alias(name) for name, v in zip(FEATURES, _features(kind, s))]))

    candidates = texts.select(F.explode(F.concat(examples("number"), examples("secret"))).alias("c")).select("c.*")
    rows = stored(candidates.groupBy("label", "held", *FEATURES).agg(F.count(F.lit(1)).cast("double").alias("n")), "span-candidates")
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    if vectors.where("not held").select("label").distinct().count() < 2:
        return SpanJudge()
    model = GBTClassifier(maxIter=12, maxDepth=4, seed=1, weightCol="n").fit(vectors.where("not held"))
    trees = [(float(w), _tree(t._call_java("rootNode"))) for w, t in zip(model.treeWeights, model.trees)]
    # Raw predictions are twice the sum of the trees. Rounded, they are few, however many candidates there are.
    margin = F.round(vector_to_array("rawPrediction")[1] / 2, 4)
    seen = model.transform(vectors.where("held")).groupBy(margin.alias("margin")).agg(
        F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("n")).orderBy(F.desc("margin")).collect()
    right, total, least = 0.0, 0.0, None
    for r in seen:
        right, total = right + r["right"], total + r["n"]
        if right >= PRECISION * total:
            least = r["margin"]
    return SpanJudge() if least is None else SpanJudge(trees, least - 5e-5)


def find_personal_data(docs: DataFrame, judge: SpanJudge, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, the certain spans of each kind, and the added ``number`` and ``secret`` spans.

    Spans are arrays of (start, end) in characters, the end exclusive, in
    order. NULL and empty texts have none. Every row is handled on its own.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))

    def accepted(kind: str) -> Column:
        return _places(F.filter(F.col(kind), lambda s: judge.accepts(kind, s) & ~_overlaps(s))).alias(kind)

    return _with_spans(texts).select("doc_id", *[kind for kind, *_ in BASE], accepted("number"), accepted("secret"))


def span_list(*kinds: str) -> Column:
    """``kind:start:end`` of all spans, joined by commas: kind by kind, then by start."""
    def named(kind: str) -> Column:
        return F.transform(F.col(kind), lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    return F.array_join(F.concat(*[named(kind) for kind in kinds]), ",")
