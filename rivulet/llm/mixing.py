"""Mix sources to target weights by thresholds on a hash of the document.

A document's place on the hash line decides whether its source takes it once
more than the source's whole copies. The threshold of each source is found
from histograms: words are summed by source and hash bucket, the bucket in
which the running sum crosses the source's budget is found, and only that
bucket is summed again in finer buckets. Nothing is sorted but the buckets, a
larger budget always takes a superset of a smaller one, and every run decides
alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.documents import read_documents
from rivulet.session import materialise

LEVEL_BITS = 12  # 4,096 buckets a level
LEVELS = 3


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_copies: int) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size`` rows.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    the total. A target stops at ``most_copies`` times its source's size and
    the rest is shared again by weight. The final share per weight is the
    largest of those that follow from capping the sources with the least
    capacity per weight first, which one ordered pass over the sources gives.
    """
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    weighed = sizes.select("source", "source_size", weight.alias("weight"))
    room = F.lit(most_copies) * F.col("source_size")
    order = Window.orderBy(room / F.col("weight"), F.asc_nulls_last("source"))
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    share = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(room).over(earlier), F.lit(0)))
             / F.sum("weight").over(later))
    shared = weighed.withColumn("share", share)
    target = F.least(F.max("share").over(everything) * F.col("weight"), room.cast("double"))
    return shared.select("source", "source_size", target.alias("target"))


def _sized(docs: DataFrame, text_col: str, source_col: str, place_cols: tuple[str, ...], seed: int) -> list[Column]:
    """``source, size, place``: the place is a hash of ``place_cols``."""
    place = F.shiftrightunsigned(F.xxhash64(*[docs[c] for c in place_cols], F.lit(seed)), 64 - LEVEL_BITS * LEVELS)
    return [docs[source_col].alias("source"), word_count(docs[text_col]).alias("size"), place.alias("place")]


def plan_sources(sized: DataFrame, weights: tuple[float, ...], most_copies: int) -> DataFrame:
    """``source, source_size, target, copies, below`` from rows with ``source, size, place``:
    a document is taken ``copies`` times, and once more if its place is under ``below``."""
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, most_copies)
    copies = F.when(F.col("source_size") > 0,
                    F.least(F.floor(F.col("target") / F.col("source_size")), F.lit(most_copies))).otherwise(0)
    plan = targets.withColumn("copies", copies.cast("bigint"))
    # One row per source; later levels read it again.
    plan = materialise(plan.withColumn("budget", F.col("target") - F.col("copies") * F.col("source_size")), "mixing")

    edge = plan.select("source", F.col("budget").alias("left"), F.lit(0).cast("bigint").alias("bucket"))
    for level in range(1, LEVELS + 1):
        edge = _refine(sized, edge, level)
    return materialise(plan.alias("p").join(edge.alias("e"), F.expr("p.source <=> e.source"), "left").select(
        "p.*", F.coalesce("e.bucket", F.lit(0)).alias("below")), "mixing")


def _copies() -> Column:
    return F.col("p.copies") + (F.col("d.place") < F.col("p.below")).cast("bigint")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_copies: int = 3,
                seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, taken, copies``.

    ``size`` counts words, ``taken`` the words the mix takes with repeats, which
    is ``size`` times ``copies``: the source's whole copies, and one more below
    the threshold.
    Null texts and texts without words have size 0 and take 0; a null source is
    a source of its own; repeated rows share one hash and so one decision. An
    empty table gives no rows.
    """
    sized = materialise(docs.select(docs[id_col].alias("doc_id"),
                                    *_sized(docs, text_col, source_col, (id_col,), seed)), "mixing")
    plan = plan_sources(sized, weights, most_copies)
    return (sized.alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source"))
                 .select("d.doc_id", "d.size", "p.source_size", "p.target",
                         (F.col("d.size") * _copies()).alias("taken"), _copies().alias("copies")))


def mixed_rows(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_copies: int = 3,
               seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
               source_col: str = "source") -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, with the same columns.

    Decisions follow from a row's source and the hash of its id and text, so texts are
    neither numbered nor shuffled: the one row per source joins them where they are.
    Ids may be null or repeated; an empty table stays empty.
    """
    sizes = _sized(docs, text_col, source_col, (id_col, text_col), seed)
    plan = plan_sources(materialise(docs.select(*sizes), "mixing"), weights, most_copies)
    source, _, place = sizes
    return (docs.select(F.struct("*").alias("row"), source, place).alias("d")
                .join(plan.alias("p"), F.expr("d.source <=> p.source"))
                .select("d.row", F.explode(F.array_repeat(F.lit(0), _copies().cast("int"))))
                .select("row.*"))


def _refine(sized: DataFrame, edge: DataFrame, level: int) -> DataFrame:
    """The finer bucket of each source in which its remaining budget runs out.

    ``bucket`` is the bucket's number at this level; at the last level it is the
    threshold, past the bucket if that comes closer to the budget.
    """
    shift = LEVEL_BITS * (LEVELS - level)
    inside = sized.alias("d").join(edge.alias("e"), F.expr(
        f"d.source <=> e.source and shiftright(d.place, {shift + LEVEL_BITS}) = e.bucket"))
    sums = (inside.groupBy("d.source", F.shiftright("d.place", shift).alias("bucket"))
                  .agg(F.sum("d.size").alias("words"), F.first("e.left").alias("left")))
    order = Window.partitionBy("source").orderBy("bucket")
    through = sums.withColumn("through", F.sum("words").over(order))
    crossing = through.where(F.col("through") > F.col("left"))
    first = crossing.groupBy("source").agg(F.min(F.struct("bucket", "words", "through", "left")).alias("at"))
    rest = F.col("at.left") - (F.col("at.through") - F.col("at.words"))
    bucket = F.col("at.bucket")
    if level == LEVELS:
        bucket = bucket + (rest * 2 > F.col("at.words")).cast("bigint")
    return first.select("source", rest.alias("left"), bucket.alias("bucket"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document contributes to a 5:2:1 mix of the sources."""
    return mix_sources(read_documents(spark, folder))
