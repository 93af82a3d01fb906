"""The corpus operators bound to a folder of input tables.

Every job takes ``(spark, root)`` and reads whole tables from
``<root>/<name>.parquet``.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linklag.llm import chat
from linklag.llm.decontamination import find_leaks
from linklag.llm.kd_shards import shard_by_metadata
from linklag.llm.language_mixture import LanguageModel, identify_languages
from linklag.llm.main_text import extract_main_text
from linklag.llm.mixing import mix_sources
from linklag.llm.near_vectors import near_duplicate_vectors
from linklag.llm.ngram_join import join_near_duplicates
from linklag.llm.phrases import mine_phrases
from linklag.llm.quality import score_quality
from linklag.llm.tables import corpus_table
from linklag.llm.token_alignment import align_tokenizers
from linklag.llm.url_rules import judge_urls

# The crawl's rules for hosts and paths.
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(corpus_table(spark, root, "pages"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the crawl's rules allow each page's URL, and which rule decided."""
    pages = corpus_table(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of every conversation as read back from its formatted text.

    ``turns_sha256`` covers role, newline, text, newline of each turn;
    ``loss_chars`` and ``loss_sha256`` the text that training learns from.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["formatted"], batch["loss_spans"]):
                turns = chat.parse(text)
                learned = "".join(chat.unescape(text[s["start"] : s["end"]]) for s in spans)
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                sums = [hashlib.sha256(t.encode()).hexdigest() for t in (whole, learned)]
                rows.append((len(turns), sums[0], len(learned), sums[1], len(text)))
            names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pd.concat([batch[["conv_id"]], pd.DataFrame(rows, columns=names)], axis=1)

    return chat.format_conversations(conversations).mapInPandas(
        digest,
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint",
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of its words found in place."""
    return find_leaks(corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark"))


def vector_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.9."""
    return near_duplicate_vectors(corpus_table(spark, root, "embeddings"), threshold=0.9)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words taken from every document when sources are mixed in the weights 1, 2 and 3."""
    return mix_sources(corpus_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The main language of every document, by a model that never saw a third of them."""
    documents = corpus_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = LanguageModel.train(documents.where(~held_out))
    return identify_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 8 shards of nearly equal bytes, close in length, language and source."""
    shards = shard_by_metadata(corpus_table(spark, root, "documents"), shards=8)
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 90% of their distinct 3-word shingles."""
    return join_near_duplicates(corpus_table(spark, root, "documents"), width=3, percent=90)


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest collocations of every language, among phrases that occur 100 times."""
    return mine_phrases(corpus_table(spark, root, "documents"), longest=5, least=100, top=2000)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, by a model that never saw a quarter of the labels."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    scored = score_quality(corpus_table(spark, root, "documents"), corpus_table(spark, root, "labels"), held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def tokenizer_links(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary correspond in every document.

    ``tokenizers`` is the folder of the vocabulary files, by default that named by ``TOKENIZER_DIR``.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    documents = corpus_table(spark, root, "documents")
    return align_tokenizers(documents, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
