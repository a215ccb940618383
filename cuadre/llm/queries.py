"""Queries that run each operator on the full ``documents`` table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    format_string,
    lit,
    sha2,
    size,
    transform,
    when,
)

from cuadre.llm import (
    bpe,
    decontamination,
    language,
    language_model,
    quality,
    simhash,
    toxicity,
)
from cuadre.llm.alignment import align_corpus
from cuadre.llm.corpus import in_fold, read_table, repartition_small_corpus
from cuadre.llm.licences import scan_licences
from cuadre.llm.personal_data import DETECTORS
from cuadre.llm.sanitisation import TERM, sanitise
from cuadre.llm.token_pairs import TokenizerPair

TOKENIZER_FILE = "word_bpe_49k.json"
ALIGNED_TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def default_tokenizer() -> str:
    """Return the path of the word-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def token_digests(
    spark: SparkSession, data_dir: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count, and digests for comparing its tokens and decoded text."""
    tokens = bpe.round_trip(
        _read_documents(spark, data_dir), tokenizer_file or default_tokenizer()
    )
    serialised_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return tokens.select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(serialised_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained only on heuristic labels."""
    docs = _read_documents(spark, data_dir)
    return quality.score_quality(docs, quality.train_quality(docs))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the item and its position."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_leaks(_read_documents(spark, data_dir), benchmark)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents for evaluation."""
    held_out = in_fold(2, 4)
    identifier = language.train_identifier(
        read_table(spark, data_dir, "documents").filter(~held_out)
    )
    predictions = language.identify_languages(
        _read_documents(spark, data_dir), identifier
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability, holding out a seventh of them for evaluation."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(2, 7)
    model = language_model.train_language_model(docs.filter(~held_out))
    return language_model.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document."""
    return scan_licences(_read_documents(spark, data_dir))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id among its near duplicates."""
    groups = simhash.near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels for evaluation."""
    held_out = in_fold(0, 5)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = toxicity.train_toxicity(read_table(spark, data_dir, "documents"), labels)
    scores = toxicity.score_toxicity(_read_documents(spark, data_dir), model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def tokenizer_alignments(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, returning counts and a digest."""
    base_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizers = TokenizerPair.load(
        *[os.path.join(base_dir, f) for f in ALIGNED_TOKENIZER_FILES]
    )

    def hash_groups(groups: Column) -> Column:
        return when(groups == "", "").otherwise(sha2(groups, 256))

    aligned = align_corpus(
        _read_documents(spark, data_dir), tokenizers, keep_groups=hash_groups
    )
    return aligned.withColumnRenamed("groups", "groups_sha256")


def sanitised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with PII removed, and the detected spans as ``kind:start:end``.

    ``base_sha256`` is a digest of the regex-detected spans, excluding sensitive-term spans.
    """

    def serialise_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")

    return sanitise(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            count_spans(detector.kind).alias(f"n_{detector.kind}")
            for detector in DETECTORS
        ],
        sha2(
            serialise_spans(F.filter("spans", lambda s: s["kind"] != TERM)), 256
        ).alias("base_sha256"),
        serialise_spans(col("spans")).alias("spans"),
        "sanitised",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_corpus(read_table(spark, data_dir, "documents"))
