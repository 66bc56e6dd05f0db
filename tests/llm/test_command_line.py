from reviewtally.llm.__main__ import main


def test_runs_job_by_name(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("reviewtally.llm.__main__.build_session", lambda master: spark)
    main(["fingerprint_documents", "--data", sample_dir, "--output", str(tmp_path)])
    output_df = spark.read.parquet(str(tmp_path / "fingerprint_documents"))
    assert (
        output_df.count()
        == spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    )
