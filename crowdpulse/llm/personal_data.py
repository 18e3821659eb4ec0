r"""Personal data: strict patterns, and boosted trees over what looser patterns propose.

Strict patterns find e-mail and IP addresses, payment cards with a valid checksum and
international phone numbers; these spans always count. Looser generators then propose
whatever might be an address of either sort or a number from seven digits, once for each meaning that it could have, so
proposals overlap. Gradient-boosted trees rate each proposal by its format and the words
around it. A proposal is selected if its probability passes the threshold of its kind,
which is calibrated on examples that the trees have not seen, if no strict span overlaps
it, and if no likelier meaning of the same span is selected.

Everything that touches documents is a column expression over the row: nothing is
shuffled. The trees are fitted with Spark ML and become an expression as well.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdpulse.llm.labelled_spans import HINTS, labelled_spans

KINDS = ["email", "ip", "card", "phone"]
# The lookbehinds spare the search from starting anew inside a run that has failed; \G
# allows a start right after the match before. Possessive runs never give characters back.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTES_OF_IP = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"
LOOSE_NUMBER = r"(?<![A-Za-z0-9.,])\(?[0-9](?:[\x20()./-]{0,2}+[0-9]){6,18}+(?![A-Za-z0-9])"
LOOSE_EMAIL = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++(?:\x20?[(\[]at[)\]]\x20?|\x20@\x20)"
    r"[A-Za-z0-9-]++(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[A-Za-z0-9-]++)++"
)
# Version 6 addresses, and version 4 addresses with a dot in brackets or written out.
LOOSE_IP = (
    r"(?<![A-Za-z0-9:.])(?:(?=[:\[\]]{0,6}[0-9A-Fa-f])(?:[0-9A-Fa-f]{0,4}+(?::|\[:\])){2,8}+[0-9A-Fa-f]{0,4}+"
    r"|[0-9]{1,3}+(?:(?:\.|\x20?[(\[](?:\.|dot)[)\]]\x20?)[0-9]{1,3}+){3})(?![A-Za-z0-9:])"
)
MAYBE_IP = r":[0-9A-Fa-f]{0,4}:|\[:\]|[0-9]\x20?[(\[](?:\.|dot)[)\]]"
IP_OF_8 = r"^(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}$"
IP_WITH_GAP = r"^(?!.*::.*::)(?!.*:::)(?!:[^:])(?!.*[^:]:$)(?=(?:[^:]*:){2,7}[^:]*$).*::"
AROUND = 24
BLOCK = 256


def _running_ends(lengths: Column) -> Column:
    """Running sums of an array, summed block by block so that long arrays stay cheap."""
    add = lambda total, x: total + x
    def block(k: Column) -> Column:
        before = F.aggregate(F.slice(lengths, 1, k * BLOCK), F.lit(0), add)
        sums = F.aggregate(
            F.slice(lengths, k * BLOCK + 1, BLOCK), F.array(before), lambda s, x: F.concat(s, F.array(F.element_at(s, -1) + x))
        )
        return F.slice(sums, 2, BLOCK)
    blocks = F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / BLOCK).cast("int"))
    return F.when(F.size(lengths) > 0, F.flatten(F.transform(blocks, block))).otherwise(F.array().cast("array<int>"))


def _locate(df: DataFrame, name: str, pattern: str, when: Column) -> DataFrame:
    """Add ``name``: matches of ``pattern`` in column ``text`` with their place in code points and the text around them."""
    none = F.array().cast("array<string>")
    df = df.withColumn("found", F.when(when, F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).otherwise(none))
    df = df.withColumn("gaps", F.when(F.size("found") > 0, F.split("text", pattern, -1)).otherwise(none))
    df = df.withColumn("ends", _running_ends(F.transform("found", lambda m, i: F.length(F.get("gaps", i)) + F.length(m))))
    spans = F.transform(
        "found",
        lambda m, i: F.struct(
            (F.get("ends", i) - F.length(m)).alias("start"), F.get("ends", i).alias("end"), m.alias("value"),
            F.right(F.get("gaps", i), F.lit(AROUND)).alias("before"), F.left(F.get("gaps", i + 1), F.lit(AROUND)).alias("after"),
        ),
    )
    return df.withColumn(name, spans).drop("found", "gaps", "ends")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    n = F.length(_digits(value))
    return {
        "email": F.lit(True), "ip": value.rlike(BYTES_OF_IP),
        "card": n.between(14, 19) & F.call_function("luhn_check", _digits(value)), "phone": n.between(10, 15),
    }[kind]


def _features(kind: Column, s: Column) -> dict[str, Column]:
    """Format and context of a proposal as numbers."""
    value, before, after = s["value"], F.lower(s["before"]), s["after"]
    digits = _digits(value)
    yes = lambda c: c.cast("double")
    colons = F.regexp_replace(value, r"[\[\]]", "")
    address = colons.rlike(IP_OF_8) | colons.rlike(IP_WITH_GAP) | F.regexp_replace(value, "[^0-9]+", ".").rlike(BYTES_OF_IP)
    hints = {f"after a word for {k}": yes(before.rlike(rf"\b(?:{'|'.join(map(re.escape, v))})\b[^a-z]*$")) for k, v in HINTS.items()}
    return {
        "as card": yes(kind == "card"), "as phone": yes(kind == "phone"), "as ip": yes(kind == "ip"), "valid address": yes((kind == "ip") & address), "digits": yes(F.length(digits)),
        "checksum": yes(F.call_function("luhn_check", digits)), "groups": yes(F.size(F.split(value, "[^0-9]+"))), "four by four": yes(value.rlike(r"^[0-9]{4}([ .-]?[0-9]{4})+$")),
        "bracket": yes(value.rlike(r"[(]")), "dots": yes(F.length(value) - F.length(F.replace(value, F.lit("."), F.lit("")))),
        "zero first": yes(digits.startswith("0")), "like a date": yes(digits.rlike("^(19|20)[0-9]{2}(0[1-9]|1[0-2])[0-3][0-9]")),
        "day first": yes(value.rlike(r"^[0-3]?[0-9][./-][01]?[0-9][./-](19|20)[0-9]{2}$")), "two years": yes(value.rlike(r"^(1[0-9]|20)[0-9]{2}\D(1[0-9]|20)[0-9]{2}$")),
        "thousands": yes(value.rlike(r"^[0-9]{1,3}([ .][0-9]{3})+$")),
        "book number": yes(digits.rlike("^97[0-9]{11}$")), "after a sign": yes(before.rlike(r"[=#$\"'/_-]\s*$")), "before a sign": yes(after.rlike(r"^[\"'/_%=-]")),
        "sign at": yes(value.contains("@")), "written at": yes(value.rlike(r"[(\[]at[)\]]")), "known ending": yes(value.rlike(r"(com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$")),
        **hints,
    }


def _propose(df: DataFrame) -> DataFrame:
    """Add ``proposals``: every loose match, once for each kind it may be, with its features."""
    numbers = df["text"].rlike("[0-9]")
    df = _locate(df, "numbers", LOOSE_NUMBER, numbers)
    df = _locate(df, "addresses", LOOSE_EMAIL, df["text"].rlike(r"[(\[]at[)\]]|\x20@\x20"))
    df = _locate(df, "hosts", LOOSE_IP, df["text"].rlike(MAYBE_IP))

    def read(kind: str, column: str) -> Column:
        return F.transform(column, lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind"),
            *[f.alias(f"f{i}") for i, f in enumerate(_features(F.lit(kind), s).values())],
        ))

    proposals = F.concat(read("card", "numbers"), read("phone", "numbers"), read("email", "addresses"), read("ip", "hosts"))
    return df.withColumn("proposals", proposals).drop("numbers", "addresses", "hosts")


def _tree(lines: list[str], at: int, value: list[Column]) -> tuple[Column, int]:
    """The expression of the tree that starts at ``lines[at]``, and the line after it."""
    split = re.match(r"If \(feature (\d+) (<=|in) (.+)\)$", lines[at])
    if not split:
        return F.lit(float(lines[at].removeprefix("Predict: "))), at + 1
    left, after = _tree(lines, at + 1, value)
    right, after = _tree(lines, after + 1, value)
    return F.when(value[int(split[1])] <= float(split[3]), left).otherwise(right), after


class Model:
    """Boosted trees as a column expression, and a threshold for each kind."""

    def __init__(self, trees: GBTClassificationModel, thresholds: dict[str, float]):
        self.weights = trees.treeWeights
        self.trees = [[x.strip() for x in t.toDebugString.splitlines()[1:]] for t in trees.trees]
        self.thresholds = thresholds

    def probability(self, proposal: Column, features: int) -> Column:
        value = [proposal[f"f{i}"] for i in range(features)]
        margin = sum((_tree(t, 0, value)[0] * w for t, w in zip(self.trees, self.weights, strict=True)), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * margin))


def train(spark: SparkSession, examples: list[tuple[int, str, str, float]] | None = None, precision: float = 0.97) -> Model:
    """Fit trees to labelled examples; by default those that ship with the library.

    A quarter of the examples is held out. Each kind's threshold is the lowest at which the
    selected held-out proposals reach ``precision``; without such a threshold nothing of
    that kind is added.
    """
    rows = spark.createDataFrame(examples or labelled_spans(), "id bigint, text string, asked string, label double")
    proposed = _propose(rows).select("id", "label", "asked", F.explode("proposals").alias("p")).where("p.kind = asked")
    names = [f for f in proposed.schema["p"].dataType.names if re.fullmatch(r"f\d+", f)]
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(proposed.select("id", "label", "asked", "p.*")).coalesce(1).cache()
    fitted = GBTClassifier(maxIter=16, maxDepth=4, stepSize=0.3, seed=1).fit(vectors.where("id % 4 <> 0"))
    model = Model(fitted, {})
    held_out = vectors.where("id % 4 = 0").select("label", "asked", model.probability(F.struct(*names), len(names)).alias("p")).orderBy(F.desc("p")).collect()
    vectors.unpersist()
    for kind in KINDS:
        right = count = 0
        for row in (r for r in held_out if r["asked"] == kind):
            right, count = right + row["label"], count + 1
            if right >= precision * count and row["p"] >= 0.5:
                model.thresholds[kind] = row["p"]
    return model


def find_personal_data(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, strict, added`` for each row of ``docs``: spans as ``array<struct<start, kind, end>>``.

    Positions are code points, ends exclusive; ``kind`` is an index into ``KINDS``. Both
    arrays are sorted by start, then kind. A null text counts as empty and has no spans;
    repeated rows give repeated results.
    """
    df = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    number = df["text"].rlike("[0-9]")
    for kind, pattern, when in (("email", EMAIL, df["text"].contains("@")), ("ip", IP, number), ("card", CARD, number), ("phone", PHONE, df["text"].contains("+"))):
        df = _locate(df, kind, pattern, when)
    span = lambda s, kind: F.struct(s["start"].alias("start"), kind.alias("kind"), s["end"].alias("end"))

    def valid_spans(kind: str) -> Column:
        valid = F.filter(kind, lambda s: _valid(kind, s["value"]))
        return F.transform(valid, lambda s: span(s, F.lit(KINDS.index(kind))))

    strict = [valid_spans(kind) for kind in KINDS]
    df = _propose(df.withColumn("strict", F.array_sort(F.concat(*strict))).drop(*KINDS))
    features = sum(1 for f in df.schema["proposals"].dataType.elementType.names if re.fullmatch(r"f\d+", f))
    threshold = F.create_map(*[F.lit(x) for k in KINDS for x in (k, model.thresholds.get(k, 2.0))])
    rated = F.transform("proposals", lambda p: F.struct(
        p["start"].alias("start"), p["end"].alias("end"), p["kind"].alias("kind"), model.probability(p, features).alias("p")))
    overlaps = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    df = df.withColumn("rated", rated)
    df = df.withColumn("likely", F.filter("rated", lambda p: (p["p"] >= threshold[p["kind"]]) & ~F.exists("strict", lambda s: overlaps(s, p))))
    best = F.filter("likely", lambda p: ~F.exists("likely", lambda q: overlaps(p, q) & ((q["p"] > p["p"]) | ((q["p"] == p["p"]) & (q["kind"] < p["kind"])))))
    order = F.array(*[F.lit(k) for k in KINDS])
    added = F.transform(best, lambda p: span(p, (F.array_position(order, p["kind"]) - 1).cast("int")))
    return df.select("doc_id", "strict", F.array_sort(added).alias("added"))


def count_of(spans: Column, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("bigint")


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; of overlapping spans, the first is replaced."""
    names = F.array(*[F.lit(k) for k in KINDS])
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    def step(done: Column, s: Column) -> Column:
        put = F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit("["), F.get(names, s["kind"]), F.lit("]"))
        return F.when(s["start"] < done["at"], done).otherwise(F.struct(put.alias("out"), s["end"].alias("at")))
    return F.aggregate(spans, start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
