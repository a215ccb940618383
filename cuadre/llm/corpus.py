"""Schemas and helpers for the corpus tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from cuadre.sources.sizing import estimated_bytes

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Below this range, task overhead outweighs the extra parallelism; above it, Spark already splits
# the file.
_REPARTITION_SIZE_RANGE = range(1 << 20, 128 << 20)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def repartition_small_corpus(docs: DataFrame) -> DataFrame:
    """Repartition a small single-file corpus across all cores before expensive per-row work."""
    if estimated_bytes(docs) in _REPARTITION_SIZE_RANGE and len(docs.inputFiles()) == 1:
        return docs.repartition(docs.sparkSession.sparkContext.defaultParallelism)
    return docs


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for documents in ``fold``, assigned by hashing ``doc_id`` alone."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
