"""All stages of the corpus pipeline in turn, on small invented documents."""

import os

import pytest

import corpus_pipeline


@pytest.fixture()
def documents(spark, scratch):
    def save(rows):
        schema = "doc_id long, text string, lang string, source string, n_chars long"
        path = os.path.join(scratch, str(len(rows)))
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/documents.parquet")
        return path

    return save


def test_an_empty_table_passes_all_stages(spark, documents):
    assert corpus_pipeline.run(spark, documents([])).collect() == []


def test_repeated_and_unknown_documents_go(spark, documents):
    en = "The {} walked along the river and looked at the old houses on the other side until it was dark. "
    de = "Der {} ging am Fluss entlang und sah die alten Häuser auf der anderen Seite an, bis es dunkel war. "
    names = [chr(97 + i % 26) * 3 + chr(97 + i // 26) * 2 for i in range(80)]
    rows = [(i, "\n".join(form.format(n) + n * k for k in (1, 2, 3)), lang, "made", 9) for i, n in enumerate(names) for form, lang in [(en, "en") if i % 2 else (de, "de")]]
    rows += [(1000 + i, text, lang, source, n) for i, text, lang, source, n in rows[:10]]
    rows += [(2000, None, "en", None, None), (2001, "", None, None, 0), (2002, "12 34", "en", "made", 5)]
    kept = {r.doc_id for r in corpus_pipeline.run(spark, documents(rows)).select("doc_id").distinct().collect()}
    assert kept and not kept & {*range(1000, 1010), 2000, 2001, 2002}
