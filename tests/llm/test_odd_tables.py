"""Every operator and the whole pipeline on empty tables, odd rows and tables with clashing column names.

All texts are made up for the tests.
"""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from setlist.llm import chat, decontamination, html_text, language, mixing, near_duplicates, quality, token_counts, vector_search

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
CLASHING = ["_text", "x", "node", "tokens", "position", "luck"]


def _store(spark, root, documents, labels, benchmark):
    documents.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")


def test_empty_tables_give_empty_results(spark, scratch):
    docs = spark.createDataFrame([], DOCUMENTS)
    labels, items = spark.createDataFrame([], "doc_id long, quality int"), spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    events = spark.createDataFrame([], "conv_id long, seq long, message long, kind string, role string, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    results = [
        near_duplicates.near_duplicate_groups(docs),
        html_text.extract_text(pages),
        chat.render_chats(chat.final_messages(events)),
        vector_search.top_inner_products(vectors, vectors),
        token_counts.count_tokens(docs, [b"a"]),
        quality.quality_scores(docs, labels),
        decontamination.benchmark_leaks(docs, items),
        language.predict_languages(docs, language.fit_language_model(docs)),
        mixing.mix_sources(docs),
    ]
    assert [r.count() for r in results] == [0] * len(results)
    _store(spark, scratch, docs, [], [])
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_pipeline_takes_odd_rows_and_clashing_names(spark, scratch):
    rng = random.Random(8)
    letters = {"aa": "abcdefgh", "bb": "qrstuvwx"}

    def prose(lang, n):
        return " ".join("".join(rng.choices(letters[lang], k=6)) for _ in range(n)) + "."

    good = [(i, prose(lang := ("aa", "bb")[i % 2], 40), lang, "web" if i % 3 else None, None) for i in range(120)]
    bad = [(i, "$$$ " * 30 + prose("aa", 3) + " 123 !!!" * 20, "aa", "web", 1) for i in range(200, 260)]
    item = "the quick miller of Dover sold 14 sacks of flour on the first market day after the long winter"
    odd = [
        (300, good[0][1], "aa", "web", 1),  # an exact copy
        (1, good[1][1], "bb", "web", 1),  # a repeated row
        (301, None, None, None, None),
        (302, "", "aa", "web", 0),
        (303, " \n\t", None, "web", 3),
        (304, "12 34 !", "aa", "web", 7),
        (305, f"{good[5][1]} {item}. {good[7][1]}", "aa", "web", 9),
        (306, prose("aa", 200_000), "aa", "long", None),
    ]
    docs = spark.createDataFrame(good + bad + odd, DOCUMENTS).select("*", *(F.lit(7).alias(c) for c in CLASHING))
    labels = [(i, int(i < 200), 0) for i, *_ in good + bad if i % 10] + [(None, 1, None), (5, None, None), (999, 0, 0)]
    _store(spark, scratch, docs, labels, [(1, item), (2, None), (None, "no id at all, and some more words")])
    columns, kept = docs.columns, docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch)
        assert kept.columns == columns, name
        kept.write.parquet(path := f"{scratch}/{name.replace(' ', '-')}")
        kept = spark.read.parquet(path)
    ids = sorted(r.doc_id for r in kept.select("doc_id").collect())
    assert ids == [*range(120), 306]
    mixed = corpus_pipeline.STAGES[-1][1](spark, kept, scratch)
    assert {r.doc_id for r in mixed.select("doc_id").collect()} == set(ids)
    assert mixed.where("tokens < 40 or position not between 0 and 1").count() == 0


def test_mix_keeps_texts_without_an_id_of_their_own(spark, scratch):
    rows = [(None, "no id here", "aa", "web", 1), (None, "nor here", "aa", None, 1), (4, "one text", "aa", "web", 1), (4, "another text", "aa", "web", 1), (5, "plain", "aa", "web", 1)]
    mixed = corpus_pipeline.mix(spark, spark.createDataFrame(rows, DOCUMENTS), scratch)
    assert dict(mixed.dtypes)["doc_id"] == "bigint"
    assert {(r.doc_id, r.text) for r in mixed.collect()} == {r[:2] for r in rows}
