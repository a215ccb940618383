import pytest
from pyspark.sql.functions import col, when

import corpus_pipeline
from cuadre.llm.corpus import read_table
from cuadre.sources.staging import stage
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, collect_ids


def test_drops_toxic_duplicate_and_contaminated_documents_and_keeps_most_others(
    spark, sample_data
):
    retained_ids = set(
        collect_ids(corpus_pipeline.run(spark, sample_data).filter("n_tokens > 0"))
    )
    docs, labels, benchmark_items = (
        read_table(spark, sample_data, name).collect()
        for name in ("documents", "labels", "benchmark")
    )
    texts = [doc.text for doc in docs if doc.doc_id in retained_ids]
    assert len(set(texts)) == len(texts) > 0.7 * len(docs)
    assert not any(item.text in text for item in benchmark_items for text in texts)
    # Low-quality documents can still be labelled toxic after corruption removed every toxic word.
    assert not retained_ids & {
        row.doc_id for row in labels if row.toxic and row.quality
    }


@pytest.mark.parametrize(
    ("rows", "left"), [(EDGE_CASE_ROWS, [905, 906, 907, 908, 909, None]), ([], [])]
)
def test_all_stages_handle_edge_case_rows_and_empty_input(spark, data_root, rows, left):
    docs_df = make_corpus(spark, rows).withColumn(
        "lang", when(col("doc_id") > 905, "xx")
    )
    columns = docs_df.columns
    for _, transform in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = stage(transform(spark, docs_df, str(data_root / "sf0.001")))
    assert collect_ids(docs_df) == left
