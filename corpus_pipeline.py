"""Turn raw documents into a training mix, one stored stage at a time.

Each stage takes ``(spark, docs, root)``, works on every row that its
predecessor kept and returns the rows to go on with; ``run`` writes each
result as Parquet to the shared folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setlist.llm.decontamination import drop_leaks
from setlist.llm.language import drop_unknown_languages, fit_language_model
from setlist.llm.mixing import mix_sources
from setlist.llm.near_duplicates import drop_near_duplicates
from setlist.llm.quality import drop_bad_texts
from setlist.sources.files import new_run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts without a letter and those whose language is a guess."""
    return drop_unknown_languages(docs, fit_language_model(docs))


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts that the quality classifier calls bad."""
    return drop_bad_texts(docs, spark.read.parquet(f"{root}/labels.parquet"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return drop_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The texts in their mix: a row per reading of a document, to be sorted by ``position``.

    Rows are told apart by id and text, so texts without an id, or with one that another text has, stay.
    """
    texts = docs.drop("tokens", "pass", "position").withColumn("doc_id", F.struct("doc_id", F.xxhash64("text").alias("text")))
    order = mix_sources(texts).select("doc_id", "tokens", "pass", "position")
    return texts.dropDuplicates(["doc_id"]).join(order, "doc_id").withColumn("doc_id", F.col("doc_id.doc_id"))


STAGES = [
    ("known languages", keep_known_languages),
    ("good texts", keep_good_texts),
    ("one of each", keep_one_of_each),
    ("no benchmark leaks", keep_unleaked),
    ("source mix", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the mix."""
    folder, docs = new_run_dir(spark, "corpus"), spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(path := f"{folder}/stage-{number}")
        docs = spark.read.parquet(path)
    return docs
