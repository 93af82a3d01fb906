"""Preparing a corpus of documents for training, stage by stage.

Each stage takes ``(spark, docs, root)`` and returns the documents it keeps,
with the columns of ``documents``; the last one deals them out to shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linklag.llm.decontamination import find_leaks
from linklag.llm.kd_shards import shard_by_metadata
from linklag.llm.language_mixture import UNDETERMINED, LanguageModel, identify_languages
from linklag.llm.mixing import take_mix
from linklag.llm.ngram_join import join_near_duplicates
from linklag.llm.tables import corpus_table, stored

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a recognisable language; give those without a label the language found.

    If no document has a label to learn from, all with letters stay, without a language.
    """
    model = LanguageModel.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}")).select(*COLUMNS)
    found = identify_languages(docs, model, keep=COLUMNS)
    lang = F.coalesce("lang", "lang_pred").alias("lang")
    return found.where(F.col("lang_pred") != UNDETERMINED).select(*(lang if c == "lang" else c for c in COLUMNS))


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of every group of near-duplicates, the one with the smallest id.

    Of rows that repeat both id and text, one stays. Rows without an id all stay.
    """
    joined = stored(join_near_duplicates(docs, width=5, percent=80), "joined")
    # The documents that go are fewer than those that stay, and so cheaper to look up.
    copies = stored(joined.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct(), "copies")
    repeated = joined.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")
    repeated = stored(repeated, "repeated")
    kept = docs.join(copies, "doc_id", "left_anti").select(*COLUMNS)
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold benchmark items; a word or phrase as common as chance makes it is no proof."""
    leaks = find_leaks(docs, corpus_table(spark, root, "benchmark")).where("by_chance is null or by_chance < 1")
    leaks = stored(leaks.select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(*COLUMNS)


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take every document as often as the mix of sources asks for."""
    return take_mix(docs).select(*COLUMNS)


def sharded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Deal the documents out to 8 shards of nearly equal bytes."""
    return shard_by_metadata(docs, shards=8)


STAGES = [
    ("language ID", known_language),
    ("n-gram Jaccard join", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("mixing sources to target weights", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is stored before the next begins."""
    docs = corpus_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
