"""Jobs that apply the operators to the tables ``documents``, ``labels`` and ``pages`` of a folder.

Each is a function ``(spark, data_dir) -> DataFrame`` over whole tables. Vocabulary files are read from
the folder named by the environment variable ``TOKENIZER_DIR`` unless ``tokenizers`` names another.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import (exact, language, mixing, packing, paragraphs, phrases, search, simhash, token_files, tokens,
                         toxicity, urls)
from farebox.llm.toxicity import ToxicityModel
from farebox.session import new_run_dir

#: Weights of the sources in order of their names, over and over.
SOURCE_WEIGHTS = [5, 2, 1]
SEQUENCE_TOKENS = 2048
RANK_FILE = "byte_bpe_50k.tiktoken"
RULES = [urls.Rule("net", "/", "block"), urls.Rule("example.net", "/en/", "allow"),
         urls.Rule("example.com", "/de/", "block"), urls.Rule("org", "/fr/", "allow")]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def rank_file(tokenizers: str | None = None) -> Path:
    return Path(tokenizers or os.environ["TOKENIZER_DIR"]) / RANK_FILE


def in_fold(parts: int, fold: int) -> Column:
    """Whether a document belongs to the part of ``parts`` that is held out from training."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == fold


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies of each other, white space aside, and which of them stays."""
    return exact.group_copies(table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents nearly repeat each other, as groups named by their smallest id."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words and more that documents share, and which occurrences to remove."""
    return paragraphs.repeated_passages(table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a training mix takes each document so that sources reach their weights."""
    return mixing.mix_sources(table(spark, data_dir, "documents"), SOURCE_WEIGHTS)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where each document's tokens go in as few training sequences as possible."""
    return packing.pack_documents(table(spark, data_dir, "documents"), rank_file(tokenizers), SEQUENCE_TOKENS)


def token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Size of each document in tokens, for budgets and filters."""
    return tokens.count_tokens(table(spark, data_dir, "documents"), rank_file(tokenizers))


def token_archive(spark: SparkSession, data_dir: str, tokenizers: str | None = None,
                  folder: str | None = None) -> DataFrame:
    """Write the corpus as compressed token files, read them back and say where each document lies in them."""
    folder = folder or f"{new_run_dir(spark, 'token_archive')}/files"
    token_files.write_token_files(table(spark, data_dir, "documents"), rank_file(tokenizers), folder)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that come closest to each benchmark item, to see whether the corpus gives its answers away."""
    return search.search_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed phrases of each language, for vocabularies and to spot boilerplate."""
    return phrases.find_collocations(table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which crawled pages the block list, or what it teaches about their site, keeps out."""
    return urls.judge_urls(table(spark, data_dir, "pages"), RULES)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of them; ``held_out`` marks the rest."""
    docs = table(spark, data_dir, "documents")
    model = language.fit_language(docs.where(~in_fold(4, 2)))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", in_fold(4, 2).alias("held_out"), "lang_pred", "score")


def toxicity_model(spark: SparkSession, data_dir: str, docs: DataFrame) -> ToxicityModel:
    """A model learned from four fifths of the labelled documents."""
    return toxicity.fit_toxicity(docs, table(spark, data_dir, "labels").where(~in_fold(5, 0)))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic; ``held_out`` marks those never learned from."""
    docs = table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, data_dir, docs))
    return scored.select("doc_id", in_fold(5, 0).alias("held_out"), "score", "predicted")
