from tests.llm.corpus import read_sample_rows
from tripmart.llm.__main__ import main


def test_runs_query_by_name_and_writes_output(spark, small_source, tmp_path):
    main(["page_texts", small_source, "--output", str(tmp_path / "texts")])
    assert spark.read.parquet(str(tmp_path / "texts")).count() == len(
        read_sample_rows("pages")
    )
