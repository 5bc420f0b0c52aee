"""Tests for the curation query CLI."""

from tests.comparing import published, read_table_rows
from threshline.llm.__main__ import main


def test_publishes_query_result_as_parquet(spark, sample_dir, tmp_path):
    main(["page_texts", sample_dir, str(tmp_path)])
    texts_df = spark.read.parquet(*map(str, published(tmp_path)))
    assert texts_df.columns == ["page_id", "url", "text", "n_chars"]
    assert texts_df.count() == len(read_table_rows(sample_dir, "pages"))
