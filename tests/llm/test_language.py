"""Language identification: held-out accuracy and odd texts."""

from duowiki.llm import language, queries
from tests.llm.conftest import folder


def test_held_out_accuracy(spark):
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder('sf0.1')}/documents.parquet").select("doc_id", "lang").collect()}
    rows = [r for r in queries.document_languages(spark, folder("sf0.1")).collect() if r.held_out]
    assert len(rows) > 2000 and all(0 <= r.score <= 1 for r in rows)
    assert sum(langs[r.doc_id] == r.lang_pred for r in rows if r.lang_pred != "und") >= 0.97 * len(rows)


def test_odd_texts(spark, docs, empty):
    model = language.fit(docs)
    got = {r.doc_id: r.lang_pred for r in language.identify(docs, model).collect()}
    assert [got[i * 3] for i in (2, 3, 4, 5)] == ["und"] * 4 and got[0] == "en" == got[18]
    assert language.identify(empty, language.fit(empty)).collect() == []
    assert {r.lang_pred for r in language.identify(docs, language.fit(empty)).collect()} == {"und"}


def test_three_languages(spark):
    """Made-up corpora of three languages, two of them of one family."""
    texts = {"en": "the house and the water with them", "de": "das haus und das wasser mit ihnen", "xx": "zuqa kiqo wuxa qaqu"}
    rows = [(i, f"{t} {i}", lang) for i, (lang, t) in enumerate(list(texts.items()) * 30)]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert sorted(map(sorted, model.families)) == [["de", "en"], ["xx"]]
    assert all(model.predict(t)[0] == lang for lang, t in texts.items())
