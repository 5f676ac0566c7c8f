"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, and is written before the next one
reads it: toxic documents go, then copies, then near copies; the rest is mixed to the sources'
weights, and the mix is tokenized and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributa.llm.exact_dedup import without_duplicates
from tributa.llm.jobs import table, tokenizer_path
from tributa.llm.mixing import mixed_documents
from tributa.llm.near_dedup import without_near_duplicates
from tributa.llm.packing import pack
from tributa.llm.storage import written
from tributa.llm.toxicity import learn_toxicity, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier, trained on the folder's labels, doesn't take for toxic."""
    return without_toxic(docs, learn_toxicity(docs, table(spark, folder, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each text, blanks aside."""
    return without_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 % of its runs of five words."""
    return without_near_duplicates(docs, shingle=5, percent=80)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them: 150 % of all words, at most two copies of a document."""
    return mixed_documents(docs, weights=(3, 1, 2), share=1.5, most=2.0)


def pack_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of sequences of 2048 tokens, with their ids."""
    return pack(docs, tokenizer_path("word_bpe_49k.json"), end_id=1, length=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, over the folder's documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
