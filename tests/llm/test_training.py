from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from cuadre.llm import batches
from cuadre.llm.training import labelled_sample


def test_sample_is_bounded_deterministic_and_preserves_minority_class(spark):
    docs_df = spark.range(5000).select(
        col("id").alias("doc_id"), lit("0123456789").alias("text")
    )
    labels_df = docs_df.select("doc_id", (col("doc_id") < 20).alias("label"))
    row_limited_sample = labelled_sample(
        docs_df, labels_df, max_rows=100, max_bytes=10**6
    )
    assert Counter(row_limited_sample["label"].to_pylist()) == {True: 20, False: 80}
    assert (
        labelled_sample(docs_df.repartition(3), labels_df.repartition(5), 100, 10**6)
        == row_limited_sample
    )
    byte_limited_sample = labelled_sample(
        docs_df, labels_df, max_rows=100, max_bytes=600
    )
    assert Counter(byte_limited_sample["label"].to_pylist()) == {True: 20, False: 30}


@given(st.lists(st.integers(0, 30)), st.integers(1, 8), st.integers(0, 7))
def test_windows_cover_all_elements_without_crossing_segments(sizes, stride, overlap):
    sizes = np.array(sizes, int)
    windows = batches.Windows.over(
        batches.sizes_to_offsets(sizes), stride + overlap, stride
    )
    covered = {
        (segment_id, position)
        for segment_id, start, length in zip(*windows[:3])
        for position in range(start, start + length)
    }
    assert covered == set(zip(batches.segment_ids(sizes), range(sizes.sum())))


@given(st.lists(st.text(" \t\n\x0b\x1c\xa0aé", max_size=12)), st.integers(1, 20))
def test_slicing_and_tokenisation_preserve_all_words(texts, max_bytes):
    column, results = pa.array(texts, pa.string()), []
    for batch_slice in batches.slice_by_bytes(column, max_bytes):
        words = batches.Words.of(column[batch_slice])
        flat_words = [
            word.encode() for word in words.distinct.take(words.ids).to_pylist()
        ]
        results += [
            flat_words[start:end]
            for start, end in zip(words.offsets, words.offsets[1:])
        ]
    assert results == [text.encode().split() for text in texts]
