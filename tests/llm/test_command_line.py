from caselake.llm.__main__ import main
from caselake.plans.tables import load


def test_fingerprints_job_writes_one_row_per_document(spark, small_tables, tmp_path):
    main(["fingerprints", "--data", small_tables, "--output", str(tmp_path / "out")])
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert output_df.columns == ["doc_id", "fingerprint", "fingerprint_class"]
    assert output_df.count() == load(spark, small_tables, "documents").count()
