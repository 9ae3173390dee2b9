"""From raw documents to token ids: a corpus pipeline of five stages.

    language          documents in no known language go
    exact duplicates  one document of each set of equal texts stays
    near duplicates   one document of each class of near copies stays
    mixing            documents are left out or repeated towards source weights
    encoding          texts become token ids, described by counts and digests

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is what the stage
before it kept; all but the last return rows with the columns of ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import byte_bpe, exact_dedup, language_id, mixing, ngram_join
from rivulet.llm.documents import read_documents, read_vocabulary
from rivulet.session import materialise


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = language_id.fit_languages(docs)
    return language_id.keep_identified(docs, model, language_id.fit_least_shares(docs, model))


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a key for each row, as ids may be null or repeated, and the key's
    name, which no other column has. It is written, so that every reader sees the same keys."""
    taken = {c.lower() for c in docs.columns}
    key = next(name for name in (f"row_{i}" for i in range(len(taken) + 1)) if name not in taken)
    return materialise(docs.withColumn(key, F.monotonically_increasing_id()), "numbered-rows"), key


def one_of_each(rows: DataFrame, key: str, groups: DataFrame) -> DataFrame:
    """Of each group (``row, group``) the row with the smallest id, null ids last."""
    ids = rows.select(F.col(key).alias("row"), F.struct(F.col("doc_id").isNull(), "doc_id", key).alias("place"))
    first = groups.join(ids, "row").groupBy("group").agg(F.min("place")[key].alias(key))
    return rows.join(first, key, "left_semi").drop(key)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    rows, key = numbered(docs)
    groups = exact_dedup.equal_text_groups(rows, id_col=key)
    return one_of_each(rows, key, groups.select(F.col("doc_id").alias("row"), F.col("keep_id").alias("group")))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    rows, key = numbered(docs)
    groups = ngram_join.near_duplicates(rows, id_col=key)
    return one_of_each(rows, key, groups.select(F.col("doc_id").alias("row"), F.col("component_id").alias("group")))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A document that the mix takes twice or three times is repeated."""
    return mixing.mixed_rows(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return byte_bpe.encoding_digests(docs, read_vocabulary("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("language", known_languages),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("mixing", mixed_sources),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = materialise(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
