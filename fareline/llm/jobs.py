"""Corpus jobs over a folder of ``<table>.parquet`` tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.alignment import align_texts
from fareline.llm.decontamination import find_leaks
from fareline.llm.exact_search import top_matches
from fareline.llm.language_model import score_documents
from fareline.llm.packing import document_pieces, pack_sequences
from fareline.llm.quality import score_quality, train
from fareline.llm.repeats import remove_repeats
from fareline.llm.shingle_join import similar_documents
from fareline.llm.token_files import read_token_files, write_token_files
from fareline.llm.url_filter import Rule, fit_url_model, judge_urls, labelled_by_rules
from fareline.llm.vector_join import near_vectors
from fareline.warehouse import work_root

#: The longest prefix that fits an address decides.
URL_RULES = (
    Rule("com/", "allow"),
    Rule("example.com/en/", "block"),
    Rule("www.example.com/en/", "allow"),
    Rule("net/es/", "block"),
    Rule("net/fr/", "block"),
)


def byte_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles are at least 80 % alike."""
    return similar_documents(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, with the best similarity of a window."""
    return find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def token_file_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents to token files and reads back where each lies and its checksum."""
    path = f"{work_root(spark).rstrip('/')}/fareline-llm/token-files-{uuid.uuid4().hex[:12]}"
    write_token_files(_table(spark, tables_dir, "documents"), path, byte_tokenizer())
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def text_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What 100-byte strings that occur earlier in the corpus take from each document."""
    cut = remove_repeats(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document piece's place in training sequences of 1,024 tokens."""
    return pack_sequences(document_pieces(_table(spark, tables_dir, "documents"), byte_tokenizer()))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, from a network fitted on the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    net = train(docs, _table(spark, tables_dir, "labels"))
    return score_quality(docs.select("doc_id", "text"), net).select("doc_id", "held_out", "score", "predicted")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trigram language-model score of every document against all documents."""
    return score_documents(_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allows or blocks every page by ``URL_RULES``, and the rest by a model of the addresses they decide."""
    pages = _table(spark, tables_dir, "pages")
    return judge_urls(pages, URL_RULES, fit_url_model(labelled_by_rules(pages, URL_RULES)))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links between embeddings with a cosine of 0.95 or more."""
    return near_vectors(_table(spark, tables_dir, "embeddings"))


def aligned_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a sentencepiece model line up in every document."""
    piece_model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    aligned = align_texts(_table(spark, tables_dir, "documents"), byte_tokenizer(), piece_model)
    return aligned.withColumn("groups_sha256", F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")).drop("groups")


def best_vector_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five embeddings with the highest scores for every fiftieth one."""
    return top_matches(_table(spark, tables_dir, "embeddings"), "vec_id % 50 = 0")
