"""Each operator over a folder of tables: a function of (session, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributa.llm.exact_dedup import exact_duplicates
from tributa.llm.importance import resample
from tributa.llm.language_id import fold, identify_languages, learn_languages
from tributa.llm.language_model import count_tokens as count_words
from tributa.llm.language_model import learn_language, score_texts
from tributa.llm.mixing import mix_sources
from tributa.llm.near_dedup import near_duplicates
from tributa.llm.packing import pack
from tributa.llm.set_join import similar_groups
from tributa.llm.storage import written
from tributa.llm.token_counts import count_tokens
from tributa.llm.topk_search import nearest
from tributa.llm.toxicity import learn_toxicity, score_toxicity
from tributa.llm.url_filters import judge_urls


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stays for its text."""
    return exact_duplicates(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is taken into a mix of 150 % of all words, with weights 3, 1, 2 in turn."""
    mix = mix_sources(table(spark, folder, "documents"), weights=(3, 1, 2), share=1.5, most=2.0)
    return mix.select("doc_id", "source", "size", "source_size", "target", "copies", "taken")


URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the site rules on every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, folder, "pages"), rules)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best matches of every 50th vector among all others."""
    vectors = table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5, scale=256)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a quarter of the documents is held out from learning."""
    docs = table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    found = identify_languages(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document, and whether it is over 512."""
    counts = count_tokens(table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in sequences of 2048 tokens, each with a checksum of its ids."""
    pieces = pack(table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"), end_id=1, length=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document; a fifth of the documents is held out from learning."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = learn_toxicity(docs.where(~held_out), labels.where(~held_out))
    scores = score_toxicity(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of texts that share 85 % of their runs of three words."""
    return near_duplicates(table(spark, folder, "documents"), shingle=3, percent=85)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of texts that share 80 % of their runs of five words."""
    return similar_groups(table(spark, folder, "documents"), shingle=5, percent=80)


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of the documents that resembles the benchmark's texts, drawn by importance."""
    return resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"), percent=10, least=20)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document by a language model; a fifth of the documents is held out from learning."""
    docs = table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 5) == 1
    counts = written(count_words(docs.where(~held_out)), "counts")
    model = learn_language(docs.where(~held_out), counts)
    return score_texts(docs, model, counts).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
