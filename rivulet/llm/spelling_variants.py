"""Spelling variants: words one edit apart, found in k-d trees over letter counts.

Two words are near when they differ by exactly one inserted, deleted or replaced
letter. Such an edit changes a word's letter counts by at most one up and one
down, so the near words of a word lie in a small box around its count vector.
Words are searched for per pair of lengths, as an edit changes the length by at
most one:

* The top levels of a length's tree cut the same letter in all branches, where
  the letter's counts over the whole vocabulary split most evenly. Their
  branches are cells of bounded size, which Spark deals to tasks. A word is held
  by one cell and asks all cells that its box touches.
* In a cell the tree goes on with cuts of its own. All words that ask descend
  together and leave branches that their boxes miss. At the leaves letter counts
  are compared, and then the order of letters.

Of its near words, a word takes the most frequent one as its form if that one is
frequent enough. Following forms leads to the root of a group of variants.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.documents import id_and_bytes, pieces
from rivulet.session import materialise

WORD = re.compile("[A-Za-zÀ-ÿ]+")
FOLDS = 32  # letters are counted by code point modulo this; edits stay as small
CELL_LETTERS = 1 << 18  # letters of the words that a cell holds, about
LEAF = 64  # words
_MOST_PAIRS = 1 << 22  # letters compared at once

Cuts = dict[int, list[tuple[int, int]]]  # for a length: letter and count that each level cuts at


def count_words(docs: DataFrame, shortest: int = 5, text_col: str = "text") -> DataFrame:
    """``word, n``: how often each run of letters occurs, A-Z lower-cased."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in pieces(batch):
                found: Counter[str] = Counter()
                for text in texts:
                    found.update(WORD.findall(text.lower().decode()))
                words = [w for w in found if len(w) >= shortest]
                yield pa.record_batch([pa.array(words, pa.string()), pa.array([found[w] for w in words], pa.int64())],
                                      names=["word", "n"])

    # The column that stands for the id is not used here.
    texts = id_and_bytes(docs.select(F.lit(0).alias("doc_id"), docs[text_col].alias("text")))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letters(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row each."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    return codes.reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    rows = np.arange(len(codes))[:, None] * FOLDS
    counts = np.bincount((rows + codes % FOLDS).ravel(), minlength=len(codes) * FOLDS)
    return counts.reshape(len(codes), FOLDS).astype(np.float32)


def by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        yield int(length), np.flatnonzero(lengths == length)


def top_cuts(vocabulary: DataFrame) -> Cuts:
    """The cuts of the top levels, for lengths with more words than a cell holds.

    They come from counts over the whole vocabulary: a few numbers for each length.
    """
    most = 3

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0).to_pylist()
            for length, at in by_length(words):
                counts = letter_counts(letters([words[i] for i in at]))
                low = [(counts <= cut).sum(axis=0).tolist() for cut in range(most)]
                yield pa.record_batch([pa.array([length]), pa.array([len(at)]), pa.array([sum(low, [])])],
                                      names=["length", "words", "low"])

    parts = vocabulary.select("word").mapInArrow(describe, "length long, words long, low array<long>")
    large = parts.groupBy("length").agg(F.sum("words").alias("words")).where(
        F.col("words") * F.col("length") > CELL_LETTERS)
    sums = (parts.select("length", F.posexplode("low")).groupBy("length", "pos").agg(F.sum("col").alias("low"))
                 .join(large, "length").groupBy("length", "words")
                 .agg(F.sort_array(F.collect_list(F.struct("pos", "low"))).alias("low")))
    cuts: Cuts = {}
    for length, words, low in sums.collect():
        levels = int(np.ceil(np.log2(words * length / CELL_LETTERS)))
        uneven = np.abs(np.array([r["low"] for r in low]) / words - 0.5).reshape(most, FOLDS)
        best = uneven.argmin(axis=0)
        order = np.argsort(uneven.min(axis=0), kind="stable")[:levels]
        cuts[length] = [(int(fold), int(best[fold])) for fold in order]
    return cuts


def touched_cells(counts: np.ndarray, cuts: list[tuple[int, int]], replace: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(words, cells)`` for all cells within one added letter and, to ``replace``
    one, one removed letter. Each word's own cell comes first."""
    cell = np.zeros(len(counts), np.int64)
    up, down = [], []
    for level, (fold, cut) in enumerate(cuts):
        value = counts[:, fold]
        cell |= (value > cut).astype(np.int64) << level
        up.append(value == cut)
        down.append(value == cut + 1)
    yield np.arange(len(counts)), cell
    for i, more in enumerate(up):
        yield np.flatnonzero(more), cell[more] ^ (1 << i)
    if replace:
        for j, less in enumerate(down):
            yield np.flatnonzero(less), cell[less] ^ (1 << j)
            for i, more in enumerate(up):
                both = more & less  # never where i is j
                yield np.flatnonzero(both), cell[both] ^ (1 << i) ^ (1 << j)


def candidates(held: np.ndarray, asking: np.ndarray, removed: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs ``(asking, held)`` whose letter counts differ by one letter added and
    at most ``removed`` letters taken away, from one descent through a k-d tree."""
    sizes = (held ** 2).sum(axis=1), (asking ** 2).sum(axis=1)
    none = np.zeros(len(asking), np.float32)
    stack = [(np.arange(len(held)), np.arange(len(asking)), none, none,
              np.zeros(FOLDS, np.float32), np.full(FOLDS, np.inf, np.float32))]
    while stack:
        points, words, up, down, low, high = stack.pop()
        if not len(words) or not len(points):
            continue
        values = held[points]
        middle = np.median(values, axis=0) if len(points) > LEAF else None
        if middle is not None:
            middle = np.where(middle == values.max(axis=0), middle - 1, np.floor(middle))
            uneven = np.abs((values <= middle).mean(axis=0) - 0.5)
            fold = int(uneven.argmin())
        if middle is None or uneven[fold] == 0.5:  # a leaf, or words of equal counts
            step = max(1, _MOST_PAIRS // len(points))
            for i in range(0, len(words), step):
                some = words[i:i + step]
                apart = sizes[1][some][:, None] + sizes[0][points] - 2 * (asking[some] @ values.T)
                a, b = np.nonzero(apart <= 1 + removed[some][:, None])
                yield some[a], points[b]
            continue
        cut, value = middle[fold], asking[words, fold]
        # How far words lie outside the branch, in this letter, before and after the cut.
        more = down - np.maximum(value - high[fold], 0) + np.maximum(value - cut, 0)
        fewer = up - np.maximum(low[fold] - value, 0) + np.maximum(cut + 1 - value, 0)
        left, right = more <= removed[words], fewer <= 1
        lower, upper = high.copy(), low.copy()
        lower[fold], upper[fold] = cut, cut + 1
        below = values[:, fold] <= cut
        stack.append((points[below], words[left], up[left], more[left], low, lower))
        stack.append((points[~below], words[right], fewer[right], down[right], upper, high))


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether each row of ``long`` is that of ``short`` with one letter replaced, or inserted."""
    if short.shape[1] == long.shape[1]:
        return (short != long).sum(axis=1) == 1
    size = short.shape[1]
    ahead = np.concatenate([short != long[:, :-1], np.ones((len(short), 1), bool)], axis=1)
    behind = np.concatenate([np.ones((len(short), 1), bool), short != long[:, 1:]], axis=1)
    return ahead.argmax(axis=1) >= size - behind[:, ::-1].argmax(axis=1)


def near_words(words: list[str], n: np.ndarray, held: np.ndarray, length: int) -> Iterator[tuple[int, int, int]]:
    """``(word, near, best)``: for the words of a cell, how many near words it adds
    and which of them comes first, by frequency and then by code points."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    order = sorted(range(len(words)), key=lambda i: (-n[i], words[i]))
    rank = np.empty(len(words), np.int64)
    rank[order] = np.arange(len(words))
    same, shorter = np.flatnonzero(sizes == length), np.flatnonzero(sizes < length)
    codes = {length: letters([words[i] for i in same])}
    counts = np.zeros((len(words), FOLDS), np.float32)
    counts[same] = letter_counts(codes[length])
    if len(shorter):
        codes[length - 1] = letters([words[i] for i in shorter])
        counts[shorter] = letter_counts(codes[length - 1])
    row = np.empty(len(words), np.int64)
    row[same], row[shorter] = np.arange(len(same)), np.arange(len(shorter))
    held = np.flatnonzero(held)

    near, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    step = max(1, _MOST_PAIRS // length)
    for asked, found in candidates(counts[held], counts, (sizes == length).astype(np.float32)):
        found = held[found]
        for size in (length, length - 1):
            pick = sizes[asked] == size
            a, b = asked[pick], found[pick]
            for i in range(0, len(a), step):
                x, y = a[i:i + step], b[i:i + step]
                right = one_edit(codes[size][row[x]], codes[length][row[y]])
                x, y = x[right], y[right]
                np.add.at(near, x, 1)
                np.minimum.at(best, x, rank[y])
                if size < length:  # the other way round nobody asks
                    np.add.at(near, y, 1)
                    np.minimum.at(best, y, rank[x])
    for i in np.flatnonzero(near):
        yield int(i), int(near[i]), order[best[i]]


def spelling_variants(docs: DataFrame, shortest: int = 5, least: int = 3, ratio: int = 2,
                      text_col: str = "text") -> DataFrame:
    """``word, n, n_near, form, form_n, root`` for each frequent word of ``docs``.

    Words are runs of Latin letters with A-Z lower-cased, of at least
    ``shortest`` letters and ``least`` occurrences ``n``. ``n_near`` counts the
    near words. The most frequent one (of equal ones the first by code points) is
    the word's ``form`` if it occurs at least ``ratio`` times as often; otherwise
    form and ``form_n`` are null. ``root`` is the last word reached by following
    forms, or the word itself. Null and empty texts have no words; a table
    without frequent words gives no rows. ``ratio`` must exceed 1, so that forms
    lead to no circle.
    """
    vocabulary = materialise(count_words(docs, shortest, text_col).where(F.col("n") >= least), "spelling-words")
    cuts = top_cuts(vocabulary)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = batch.column(0).to_pylist(), batch.column(1).to_numpy()
            for size, at in by_length(words):
                counts = letter_counts(letters([words[i] for i in at]))
                for length in (size, size + 1):
                    for first, (some, cells) in enumerate(touched_cells(counts, cuts.get(length, []), length == size)):
                        if len(some):
                            yield pa.record_batch([
                                pa.array(np.full(len(some), length)), pa.array(cells),
                                pa.array(np.full(len(some), length == size and first == 0)),
                                pa.array([words[i] for i in at[some]]), pa.array(n[at[some]])],
                                names=["length", "cell", "held", "word", "n"])

    def search(cell: pa.Table) -> pa.Table:
        words, n, held = cell["word"].to_pylist(), cell["n"].to_numpy(), cell["held"].to_numpy()
        found = list(near_words(words, n, held, cell["length"][0].as_py())) if held.any() else []
        return pa.table({"word": pa.array([words[i] for i, _, _ in found], pa.string()),
                         "near": pa.array([near for _, near, _ in found], pa.int64()),
                         "less": pa.array([-n[b] for _, _, b in found], pa.int64()),
                         "form": pa.array([words[b] for _, _, b in found], pa.string())})

    near = (vocabulary.mapInArrow(deal, "length long, cell long, held boolean, word string, n long")
                      .groupBy("length", "cell").applyInArrow(search, "word string, near long, less long, form string")
                      .groupBy("word").agg(F.sum("near").alias("near"), F.min(F.struct("less", "form")).alias("best")))
    often = -F.col("best.less") >= ratio * F.col("n")
    words = materialise(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(often, F.col("best.form")).alias("form"), F.when(often, -F.col("best.less")).alias("form_n")),
        "spelling-forms")
    return words.join(follow_forms(words), "word", "left").withColumn("root", F.coalesce("root", "word"))


def follow_forms(words: DataFrame) -> DataFrame:
    """``word, root`` for the words that have a form. Each round doubles the steps taken."""
    links = words.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = materialise(links.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        links = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return links
