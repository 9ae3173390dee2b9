from rivulet.llm.language_id import (fit_languages, fit_least_shares, identify, identify_documents,
                                     keep_identified)
from tests.llm.rows import LONG, documents


def test_held_out_accuracy(spark, sf):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "lang").collect()}
    rows = [r for r in identify_documents(spark, sf).collect() if r.held_out]
    assert len(rows) > 200
    assert sum(r.lang_pred == truth[r.doc_id] for r in rows) >= 0.98 * len(rows)


def test_odd_rows(spark, odd):
    model = fit_languages(spark.read.parquet(f"{odd}/documents.parquet"))
    docs = documents(spark, [None, "", "12 !?", "a", LONG], lang=["en"] * 5, score=[1.0] * 5)
    rows = {r.doc_id: r for r in identify(docs, model).collect()}
    assert [rows[i].lang_pred for i in range(3)] == ["und"] * 3
    assert rows[4].lang_pred == "en" and all(0 <= r.score <= 1 for r in rows.values())
    kept = keep_identified(docs, model)
    assert kept.columns == docs.columns and 4 in {r.doc_id for r in kept.collect()}
    assert identify(docs.limit(0), model).count() == 0


def test_without_labels_everything_is_undetermined(spark):
    docs = documents(spark, ["some text"]).selectExpr("*", "cast(null as string) lang")
    assert identify(docs, fit_languages(docs)).first().lang_pred == "und"


def test_only_known_languages_stay(spark, sf):
    known = spark.read.parquet(f"{sf}/documents.parquet")
    model = fit_languages(known)
    least = fit_least_shares(known, model)
    # Sentences made up for the test, in Russian, Polish and Finnish, with years and final punctuation.
    docs = documents(spark, ["Это обычный текст, написанный в 2019 году.", "To jest zwykły tekst, napisany w 2019 roku dla próby.",
                             "Tämä on tavallinen teksti, joka kirjoitettiin vuonna 2019.", "2019 ... !"])
    assert keep_identified(docs, model, least).count() == 0
    lettered = known.where("text rlike '[a-zA-Z]'")
    assert keep_identified(lettered, model, least).count() >= 0.99 * lettered.count()


def test_without_labels_all_texts_with_letters_stay(spark):
    docs = documents(spark, ["some text", "Текст.", "12 !?", None]).selectExpr("*", "cast(null as string) lang")
    model = fit_languages(docs)
    kept = keep_identified(docs, model, fit_least_shares(docs, model))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1]


def test_more_than_64_languages(spark):
    # Languages made up for the test: each has words of its own.
    names = [a + b for a in "abcdefghijkl" for b in "mnopqrstuvwx"][:130]
    texts = [f"{name * 3} {name[::-1] * 4} {name}." for name in names for _ in range(12)]
    docs = documents(spark, texts, lang=[name for name in names for _ in range(12)])
    rows = identify(docs, fit_languages(docs)).collect()
    assert [r.doc_id for r in rows if r.lang_pred != names[r.doc_id // 12]] == []
