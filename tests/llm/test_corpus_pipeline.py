import hashlib
from collections import Counter

import corpus_pipeline
from rivulet.llm.mixing import mix_sources

SCHEMA = "doc_id bigint, text string, lang string, source string"


def test_repeated_rows_and_null_ids(spark):
    # Texts made up for the test; ids are repeated or missing.
    texts = [f"word{i} " + " ".join(f"w{i}x{j}" for j in range(30)) for i in range(4)]
    rows = [(1, texts[0], "en", "web")] * 3 + [(None, texts[1], "en", "web"), (None, texts[2], "en", "web"),
                                               (2, texts[3], "en", "web"), (None, texts[3], "en", "web")]
    docs = spark.createDataFrame(rows, SCHEMA)
    expected = sorted([(1, texts[0]), (-1, texts[1]), (-1, texts[2]), (2, texts[3])])
    for stage in (corpus_pipeline.without_copies, corpus_pipeline.without_near_copies):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        assert sorted((-1 if r.doc_id is None else r.doc_id, r.text) for r in kept.collect()) == expected


def test_mixing_repeats_each_row_by_its_own_copies(spark):
    # Rows made up for the test: one is repeated four times, one has no id.
    rows = ([(1, "a b c", "en", "books")] * 4 + [(None, "d e f", "en", "books")]
            + [(i, "g h i " * 9, "en", "web") for i in range(2, 40)])
    docs = spark.createDataFrame(rows, SCHEMA)
    copies = Counter(r.text for r in corpus_pipeline.mixed_sources(spark, docs, "").collect())
    assert mix_sources(docs).where("source_size = 15").first() is not None
    assert copies["a b c"] == 4 * 3 and copies["d e f"] == 3


def test_columns_of_any_name_pass_through(spark):
    # Texts made up for the test; the further columns have names that stages might use.
    rows = [(i, f"word{i % 3} " + "and so on " * 20, "en", "web", i, f"p{i}", "x") for i in range(9)]
    docs = spark.createDataFrame(rows, SCHEMA + ", row_0 int, place string, Row_1 string")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        assert {tuple(r) for r in kept.collect()} <= set(rows)


def test_empty_table_passes_all_stages(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0


def test_whole_run_on_odd_rows(spark, odd):
    texts = {r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").select("text").collect()}
    digests = {hashlib.sha256(t.encode()).hexdigest(): t for t in texts}
    rows = corpus_pipeline.run(spark, odd).collect()
    kept = {digests[r.decoded_sha256] for r in rows}
    assert len(texts) / 3 < len(kept)
    assert len({t.encode().lower() for t in kept}) == len(kept)
    assert max(Counter(r.decoded_sha256 for r in rows).values()) <= 3
