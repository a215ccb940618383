"""Corpus preprocessing pipeline: four cleaning stages followed by tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and
``benchmark`` tables. The cleaning stages filter rows and preserve all columns.
Every stage returns an empty result for empty input, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from cuadre.llm import bpe, decontamination, language, simhash, toxicity
from cuadre.llm.corpus import read_table, repartition_small_corpus
from cuadre.llm.queries import default_tokenizer
from cuadre.sources.staging import IterationStager


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on ``labels`` and drop toxic documents. Null and empty texts are kept."""
    model = toxicity.train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(repartition_small_corpus(docs), model)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that match no language in the ``lang`` column, such as null or numeric-only texts.

    If ``lang`` is entirely null, there are no training labels and all rows are kept.
    """
    return language.filter_by_language(
        repartition_small_corpus(docs), language.train_identifier(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the row with the lowest id in each near-duplicate cluster.

    Identical rows are reduced to one. Null and empty texts form a single cluster.
    """
    return simhash.drop_near_duplicates(
        repartition_small_corpus(docs), shingle_words=3, max_distance=2
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a benchmark item. Keeps null and empty texts; does not deduplicate."""
    return decontamination.drop_contaminated(
        repartition_small_corpus(docs), read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``(doc_id, token_ids, decoded, n_tokens)`` for each row. Null texts have no tokens."""
    tokens_df = bpe.round_trip(repartition_small_corpus(docs), default_tokenizer())
    return tokens_df.withColumn("n_tokens", size("token_ids").cast("bigint"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    stager = IterationStager()
    for _, transform in STAGES:
        docs = stager.stage(transform(spark, docs, sf_dir))
    return docs
