"""Small document tables that the tests build, odd rows included."""

from pyspark.sql import DataFrame, SparkSession

LONG = "A long text, " * 4000


def documents(spark: SparkSession, texts: list[str | None], **columns: list) -> DataFrame:
    """Documents 0, 1, ... with these texts; further columns may clash with names a job uses."""
    rows = [(i, text, *(values[i] for values in columns.values())) for i, text in enumerate(texts)]
    kinds = {str: "string", int: "bigint", float: "double"}
    extra = "".join(f", `{name}` {kinds[type(next(v for v in values if v is not None))]}"
                    for name, values in columns.items())
    return spark.createDataFrame(rows, f"doc_id bigint, text string{extra}")
