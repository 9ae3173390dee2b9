"""Text sources: raw TPC-H ``.tbl`` files and plain line files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources.tables import LAYOUTS, ddl


def read_tbl(spark: SparkSession, path: str, tag: str) -> DataFrame:
    """A headerless, pipe-delimited table in TPC-H ``.tbl`` form.

    Each line ends with a pipe, which reads as one extra empty column; it is
    dropped. Values keep their spaces and quotes have no special meaning.
    """
    schema = ddl(LAYOUTS[tag]) + ", _filler string"
    df = (spark.read.schema(schema)
          .options(sep="|", header="false", quote="\u0000", escape="\u0000",
                   ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
                   dateFormat="yyyy-MM-dd", mode="PERMISSIVE")
          .csv(path))
    return df.drop("_filler")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files with ``line_no``, increasing in file order within
    each file (not dense across files; see the numbering operator)."""
    return (spark.read.text(path)
            .select(F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line")))
