"""From raw documents to a tokenized training corpus, in five stages.

Each stage reads what the one before wrote, so a run that stops can be followed
up from its last whole stage. All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from crease.llm import byte_pairs, languages, mixing, near_duplicates, toxicity
from crease.session import new_work_dir


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are in none of the corpus's languages."""
    return languages.keep_identified(docs, languages.fit_languages(docs))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents predicted toxic, as learned from the table ``labels``."""
    return toxicity.keep_clean(docs, *toxicity.fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return near_duplicates.one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring domains, languages and sources to their target weights; small ones are used for several epochs."""
    mixed = mixing.mix(docs, mixing.document_tree(), mixing.document_weights(spark))
    return mixed.select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text they decode to."""
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return byte_pairs.token_digests(docs, ranks)


STAGES = [
    ("language", identify_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_dir(spark, f"corpus-{name}")
        done = stage(spark, docs, data_dir)
        done.write.option("compression", "zstd").parquet(path)
        docs = spark.read.schema(done.schema).parquet(path)
    return docs
