"""Personal data in texts: rule-checked spans, and further ones scored by boosted trees.

Patterns with a check decide four kinds: e-mail and IP addresses, card numbers
and phone numbers. Generators with high recall then propose address-like words
and every run of digit groups as long as a card or phone number, so that numbers
side by side are proposed one by one as well as together. Boosted trees score
these spans by format and context; they learn from the rules, where candidates
that a rule confirms are positive and all others negative. Of candidates that
overlap the best one stays, if it reaches a threshold calibrated on documents
apart from those learnt from. Spans of the rules always stay.

Everything is DataFrame expressions: a document's spans are arrays in its row,
and the trees become CASE expressions over them. Texts are read once; candidates
are kept with their features, and the trees learn from all of them, equal ones
as one example with a weight.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.documents import read_documents
from rivulet.session import materialise

# Kind and pattern, in the order that breaks ties. A match starts where the last
# one ended or where its first run of characters starts, and runs don't give
# characters back, so long runs are read once.
PATTERNS = {
    "email": r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?=[0-9])(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SIGNS = {"email": "@", "phone": "+"}  # what every match of a pattern contains
ADDRESS = r"(?<![^\s@<>])[^\s@<>]++@[^\s@<>]++"
# Up to 19 digit groups side by side, 7 digits or more. Runs start at any group of
# such a row and may reach beyond it, so rows that follow one another hide none.
MOST_GROUPS = 19
GROUP = r"[+(]?[0-9]++"
ROW_OF_GROUPS = (r"[+(]?(?=[0-9](?:[\x20()./-]{0,2}[0-9]){6})[0-9]++"
                 rf"(?:[\x20()./-]{{1,2}}[0-9]++){{0,{MOST_GROUPS - 1}}}+")
NUMBER = r"^[+(]?[0-9](?:[\x20()./-]{0,2}[0-9]){6,18}$"
LONGEST_NUMBER = 56  # 19 digits, two separators between each, and a first sign
# How card numbers are written: in one piece, or in groups of 4-4-4-4 or 4-6-5 digits.
CARD_LAYOUT = r"^[0-9]{13,19}$|^[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}$|^[0-9]{4}([ -])[0-9]{6}\2[0-9]{5}$"
# Words that announce personal data.
CUES = r"(?i)\b(call|phone|tel|telephone|mobile|fax|dial|card|account|mail|email|contact|reach)\b"
CONTEXT = 24  # characters looked at before a candidate
CELL = 512  # characters for which the rules' spans are listed together
TABLES = 400  # texts of random numbers that are learnt from besides the documents


def _once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that it names several times but that is worked out once."""
    return F.transform(F.array(value), body)[0]


def running_sums(values: Column) -> Column:
    """Sums of an array's first elements. An append copies the array so far, so sums
    are made in blocks of about the square root of its size."""

    def append(sums: Column, value: Column) -> Column:
        return F.concat(sums, F.array(F.element_at(sums, -1) + value))

    def of(v: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(v))).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), F.size(v) - 1, width), lambda at: F.slice(v, at + 1, width))
        return _once(blocks, lambda b: _once(
            F.aggregate(b, F.array(F.lit(0)), lambda sums, block: append(
                sums, F.aggregate(block, F.lit(0), lambda total, value: total + value))),
            lambda starts: F.flatten(F.transform(b, lambda block, i: F.slice(
                F.aggregate(block, F.array(F.get(starts, i)), append), F.lit(2), F.size(block))))))

    return _once(values, lambda v: F.when(F.size(v) > 0, of(v)).otherwise(F.slice(v, 1, 0)))


def matches(text: Column, pattern: str, sign: str | None = None) -> Column:
    """Leftmost non-overlapping matches as ``start, end, found, before, after``.

    Ends are exclusive; ``before`` and ``after`` are the texts up to the neighbouring matches.
    Most texts hold none, so only those with a match are split. If every match contains
    ``sign``, texts without it aren't searched at all.
    """

    def parts(found: Column) -> Column:
        gaps = F.when(F.size(found) > 0, F.split(text, pattern, -1))
        return _once(gaps, lambda g: F.transform(found, lambda f, i: F.struct(
            f.alias("found"), F.get(g, i).alias("before"), F.get(g, i + 1).alias("after"))))

    def place(parts: Column) -> Column:
        ends = running_sums(F.transform(parts, lambda p: F.length(p["before"]) + F.length(p["found"])))
        return F.zip_with(parts, ends, lambda p, end: F.struct(
            (end - F.length(p["found"])).alias("start"), end.alias("end"), p["found"], p["before"], p["after"]))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    if sign:
        found = F.when(~text.contains(sign), F.array().cast("array<string>")).otherwise(found)
    return _once(_once(found, parts), place)


def _passes_luhn(digits: Column) -> Column:
    """Every second digit from the right is doubled, less nine beyond nine; the sum ends in 0."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, digit).when(digit < 5, digit * 2).otherwise(digit * 2 - 9)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def is_valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    part = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return {
        "email": F.lit(True),
        "ip": found.rlike(rf"^{part}(\.{part}){{3}}$"),
        "card": F.when(F.length(digits).between(12, 19), _passes_luhn(digits)).otherwise(False),
        "phone": F.length(digits).between(9, 15),
    }[kind]


def _spans_of(text: Column, kind: str, rank: int) -> Column:
    return F.transform(F.filter(matches(text, PATTERNS[kind], SIGNS.get(kind)), lambda m: is_valid(kind, m["found"])),
                       lambda m: F.struct(m["start"], F.lit(rank).alias("rank"), m["end"], F.lit(kind).alias("kind")))


def rule_spans(text: Column) -> Column:
    """The checked spans of all kinds: ``start, rank, end, kind`` by start, then kind."""
    return F.array_sort(F.concat(*[_spans_of(text, kind, rank) for rank, kind in enumerate(PATTERNS)]))


def candidate_features(found: Column) -> dict[str, Column]:
    """Format, check digit and context of a candidate."""
    word, before = found["found"], found["before"]
    return {
        "digits": F.length(F.regexp_replace(word, "[^0-9]", "")),
        "separators": F.length(F.regexp_replace(word, "[^ ()./-]", "")),
        "letters": F.length(F.regexp_replace(word, "[^A-Za-z]", "")),
        "checked": is_valid("card", word).cast("int"),
        "card_layout": word.rlike(CARD_LAYOUT).cast("int"),
        "at": F.instr(word, "@"),
        "dot_after_at": word.rlike(r"@.+\..").cast("int"),
        "bracket": F.instr(word, "("),
        "plus": F.instr(word, "+"),
        "cue": before.rlike(CUES).cast("int"),
        "joined": before.rlike(r"[\p{L}0-9_=\"]$").cast("int"),
        "numbers_beside": before.rlike(r"[0-9][\x20()./-]{1,2}$").cast("int")
                          + found["after"].rlike(r"^[\x20()./-]{1,2}[0-9]").cast("int"),
    }


def _overlaps(spans: Column, found: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"] < found["end"]) & (found["start"] < s["end"]))


def spans_by_cell(spans: Column, length: Column, coarse: int = 1 << 15, fine: int = CELL) -> Column:
    """For each ``fine`` characters of a text the spans that reach into them, told apart in two steps."""

    def within(held: Column, start: Column, width: int) -> Column:
        return F.filter(held, lambda s: (s["start"] < start + width) & (s["end"] > start))

    cells = F.flatten(F.transform(F.sequence(F.lit(0), length, F.lit(coarse)), lambda c: _once(
        within(spans, c, coarse), lambda held: F.transform(
            F.sequence(c, c + coarse - fine, F.lit(fine)), lambda f: within(held, f, fine)))))
    return F.when(F.size(spans) > 0, cells).otherwise(F.array(F.slice(spans, 1, 0)))


def number_runs(text: Column) -> Column:
    """For each row of digit groups all runs of whole groups with 7 to 19 digits that
    start in it, overlapping ones too: ``start, end, found, before, after``."""

    def runs(row: Column, following: Column) -> Column:
        beyond = F.concat(F.left(row["after"], F.lit(LONGEST_NUMBER + 1)),
                          F.coalesce(F.left(following["found"], F.lit(LONGEST_NUMBER + 1)), F.lit("")))
        near = F.concat(row["found"], F.left(beyond, F.lit(LONGEST_NUMBER + 1)))
        context = F.right(row["before"], F.lit(CONTEXT))

        def from_group(near: Column, groups: Column, first: Column, i: Column) -> Column:
            reach = F.filter(F.slice(groups, i + 1, F.lit(MOST_GROUPS)),
                             lambda last: last["end"] - first["start"] <= LONGEST_NUMBER)
            before = F.right(F.concat(context, F.left(near, first["start"])), F.lit(CONTEXT))
            return F.transform(reach, lambda last: F.struct(
                (row["start"] + first["start"]).alias("start"), (row["start"] + last["end"]).alias("end"),
                F.substring(near, first["start"] + 1, last["end"] - first["start"]).alias("found"),
                before.alias("before"), F.substring(near, last["end"] + 1, F.lit(3)).alias("after")))

        found = _once(near, lambda n: _once(matches(n, GROUP), lambda groups: F.flatten(
            F.transform(groups, lambda first, i: from_group(n, groups, first, i)))))
        return F.filter(found, lambda m: (m["start"] < row["end"]) & m["found"].rlike(NUMBER))

    return _once(matches(text, ROW_OF_GROUPS), lambda rows: F.transform(
        rows, lambda row, i: runs(row, F.get(rows, i + 1))))


def addresses(text: Column) -> Column:
    """Words with an ``@`` inside, each in an array of its own."""
    return F.transform(matches(text, ADDRESS, "@"), lambda m: F.array(F.struct(
        m["start"], m["end"], m["found"], F.right(m["before"], F.lit(CONTEXT)).alias("before"),
        F.left(m["after"], F.lit(3)).alias("after"))))


def candidates(text: Column, spans: Column) -> Column:
    """Proposed spans, in an array for each row of digit groups and each address, with their
    features, whether a rule confirms them and whether they overlap its spans.

    A rule confirms the very number it found, not a part of it, and any address around its own. It also
    confirms what it accepts alone but missed in the text, where it took more digits at once.
    """

    def describe(m: Column, cells: Column) -> Column:
        first = F.floor(m["start"] / CELL).cast("int")
        near = F.flatten(F.slice(cells, first + 1, F.floor(m["end"] / CELL).cast("int") - first + 1))
        same = F.exists(near, lambda s: (s["start"] == m["start"]) & (s["end"] == m["end"]))
        taken = _overlaps(near, m)
        alone = reduce(or_, [m["found"].rlike(f"^(?:{pattern})$") & is_valid(kind, m["found"])
                             for kind, pattern in PATTERNS.items()])
        confirmed = F.when(taken, same | m["found"].contains("@")).otherwise(alone)
        return F.struct(m["start"], m["end"], confirmed.alias("confirmed"),
                        taken.alias("taken"),
                        *[c.alias(name) for name, c in candidate_features(m).items()])

    return _once(spans_by_cell(spans, F.length(text)), lambda cells: F.transform(
        F.concat(number_runs(text), addresses(text)), lambda row: F.transform(row, lambda m: describe(m, cells))))


def best_apart(rows: Column, scorer: SpanScorer) -> Column:
    """Of candidates that overlap the one with the best score, then the longest: ``rank, size, start, end, c``.

    Rows are settled from left to right, so a number that starts in one row of
    digit groups comes before those of the next row that it reaches into.
    """

    def ranked(row: Column) -> Column:
        return F.array_sort(F.transform(row, lambda c: F.struct(
            (-scorer.score(c)).alias("rank"), (c["start"] - c["end"]).alias("size"), c["start"], c["end"], c.alias("c"))))

    def settle(kept: Column, row: Column) -> Column:
        last = F.slice(kept, -F.least(F.size(kept), F.lit(MOST_GROUPS)), F.lit(MOST_GROUPS))
        near = F.when(F.size(kept) > 0, last).otherwise(kept)
        return F.concat(kept, _once(near, lambda before: F.aggregate(
            F.filter(row, lambda c: ~_overlaps(before, c)), F.slice(row, 1, 0),
            lambda own, c: F.when(_overlaps(own, c), own).otherwise(F.concat(own, F.array(c))))))

    filled = F.array_sort(F.filter(rows, lambda row: F.size(row) > 0))
    return _once(F.transform(filled, ranked), lambda r: F.aggregate(r, F.slice(F.flatten(r), 1, 0), settle))


@dataclass(frozen=True)
class SpanScorer:
    """Trees as nested ``(feature, threshold, low, high)`` or leaf values, and the calibrated threshold."""

    trees: list[tuple[float, object]]
    threshold: float

    def score(self, candidate: Column) -> Column:
        def value(node: object) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, at, low, high = node
            return F.when(candidate[feature] <= at, value(low)).otherwise(value(high))

        return sum((F.lit(weight) * value(tree) for weight, tree in self.trees), F.lit(0.0))


def number_table(seed: Column, numbers: int = 60) -> Column:
    """A text of random numbers side by side, some tables with numbers of one length."""

    def draw(below: int, *keys: Column | str) -> Column:
        return F.pmod(F.xxhash64(seed, *[F.lit(k) if isinstance(k, str) else k for k in keys]), F.lit(below)).cast("int")

    digits = F.transform(F.sequence(F.lit(1), F.lit(numbers)), lambda i: F.left(
        (F.lit(10 ** 7) + draw(9 * 10 ** 7, "number", i)).cast("string"),
        1 + draw(5, "least") + F.pmod(draw(3, "length", i), 1 + draw(3, "spread"))))
    return F.array_join(digits, " ")


def keep_in_rows(rows: Column, test: Callable[[Column], Column]) -> Column:
    return F.transform(rows, lambda row: F.filter(row, test))


def propose(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, base, found``: the rules' spans and all candidates of every document."""
    text = F.coalesce(docs[text_col], F.lit(""))
    ruled = docs.select(docs[id_col].alias("doc_id"), text.alias("text"), rule_spans(text).alias("base"))
    return ruled.select("doc_id", "base", candidates(F.col("text"), F.col("base")).alias("found"))


def fit_scorer(docs: DataFrame, precision: float = 0.98, id_col: str = "doc_id",
               text_col: str = "text") -> SpanScorer | None:
    """Boosted trees and their threshold from all documents, see ``fit_to_proposals``."""
    return fit_to_proposals(materialise(propose(docs, id_col, text_col), "personal-data"), precision)


def fit_to_proposals(proposed: DataFrame, precision: float = 0.98) -> SpanScorer | None:
    """Boosted trees from the candidates of three documents in four, and a threshold from all others.

    The threshold is the lowest score from which ``precision`` of the best candidates
    in the other documents are confirmed; parts of the rules' spans, which are never
    added, don't count. Tables of random numbers, in which nothing is personal though a
    tenth of the numbers pass the card check by chance, weigh as much as one
    for every ten documents. There is no scorer where rules confirm no candidate.
    """
    spark = proposed.sparkSession
    apart = (F.pmod(F.xxhash64("doc_id", F.lit("apart")), F.lit(4)) == 0).alias("apart")
    tables = propose(spark.range(TABLES).select(F.col("id").alias("doc_id"), number_table(F.xxhash64("id")).alias("text")))
    tables = tables.select(apart, F.lit(False).alias("real"), F.lit(proposed.count() / 10 / TABLES).alias("weight"), "found").cache()
    found = proposed.where("size(found) > 0").select(
        apart, F.lit(True).alias("real"), F.lit(1.0).alias("weight"), "found").union(tables)
    label = (F.col("real") & F.col("c.confirmed")).cast("double").alias("label")
    names = [c for c in found.schema["found"].dataType.elementType.elementType.names
             if c not in ("start", "end", "confirmed", "taken")]
    examples = (found.where("not apart").select("real", "weight", F.explode(F.flatten("found")).alias("c"))
                     .groupBy(label, *[F.col(f"c.{name}").alias(name) for name in names])
                     .agg(F.sum("weight").alias("weight")).cache())
    try:
        if examples.select("label").distinct().count() < 2:
            return None
        learner = GBTClassifier(maxIter=8, maxDepth=3, stepSize=0.3, seed=1, weightCol="weight")
        model = learner.fit(VectorAssembler(inputCols=names, outputCol="features").transform(examples))

        def tree(node: object) -> object:
            if node.subtreeDepth() == 0:
                return float(node.prediction())
            split = node.split()
            return names[split.featureIndex()], float(split.threshold()), tree(node.leftChild()), tree(node.rightChild())

        scorer = SpanScorer([(float(w), tree(t._java_obj.rootNode())) for w, t in zip(model.treeWeights, model.trees)], 0)
        whole = keep_in_rows(F.col("found"), lambda c: c["confirmed"] | ~c["taken"])
        best = found.where("apart").select("real", "weight", F.explode(best_apart(whole, scorer)).alias("b")).select(
            "real", "weight", "b.rank", "b.c")
        tallies = (best.select("rank", "weight", label).groupBy(F.round(-F.col("rank"), 2).alias("score"))
                       .agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("all"))
                       .orderBy(F.desc("score")).collect())
    finally:
        examples.unpersist()
        tables.unpersist()
    right = every = 0
    threshold = float("inf")
    for t in tallies:  # one row per distinct score of few small trees
        right, every = right + t.right, every + t["all"]
        if right >= precision * every:
            threshold = t.score - 0.005
    return SpanScorer(scorer.trees, threshold)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, scorer: SpanScorer | None, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans`` per document.

    Counts and the digest cover the rules' spans, ``spans`` lists all, written as
    ``kind:start:end`` in code points. Added spans never overlap those of the rules; numbers
    among them are cards if they pass the card check, else phones. Null and empty texts have none.
    """
    return settle_proposals(propose(docs, id_col, text_col), scorer)


def settle_proposals(proposed: DataFrame, scorer: SpanScorer | None) -> DataFrame:
    """The result of ``find_personal_data`` from the spans and candidates of ``propose``."""
    spans = F.col("base")
    if scorer is not None and scorer.threshold < float("inf"):
        free = keep_in_rows(F.col("found"), lambda c: ~c["taken"] & (scorer.score(c) >= scorer.threshold))
        spans = F.array_sort(F.concat(spans, F.transform(best_apart(free, scorer), lambda b: F.struct(
            b["start"], F.lit(len(PATTERNS)).alias("rank"), b["end"],
            F.when(b["c"]["at"] > 0, "email").when(b["c"]["checked"] > 0, "card").otherwise("phone").alias("kind")))))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, other)) for other in PATTERNS]
    counts = [(F.size("base") - n).cast("bigint").alias(f"n_{kind}") for n, kind in zip(counts, PATTERNS)]
    return proposed.select("doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                           _listed(spans).alias("spans"))


def find_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document."""
    proposed = materialise(propose(read_documents(spark, folder)), "personal-data")
    return settle_proposals(proposed, fit_to_proposals(proposed))
