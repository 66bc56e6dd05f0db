"""End-to-end pipeline tests on a small corpus. The documents and the toxic term are synthetic."""

import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reviewtally.llm import minhash, sentence_dedup, tokenization, toxicity
from reviewtally.llm.jobs import build_packing_manifest, table
from reviewtally.llm.texts import slices
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_corpus_df,
    replace_words,
    labels,
    generate_text,
)
from tests.support import to_multiset

PASSAGE = generate_text(900, 64)
ITEM = generate_text(901, 30)
CLEAN_DOCUMENTS = [(n, generate_text(n, 100)) for n in range(60)] + [
    (300, f"{generate_text(300, 100)} {PASSAGE}")
]
TOXIC_DOCUMENTS = [
    (n, replace_words(generate_text(n, 100), 10, 50, 90, word="gronkwaffle"))
    for n in range(100, 130)
]
DUPLICATE_DOCUMENTS = [
    (200, generate_text(0, 100)),
    (201, replace_words(generate_text(1, 100), 50)),
]
REPEATED_PASSAGE_DOCUMENTS = [(301, f"{generate_text(301, 96)} {PASSAGE}")]
CONTAMINATED_DOCUMENTS = [
    (400, f"{generate_text(400, 50)} {ITEM} {generate_text(401, 50)}")
]


@pytest.fixture
def data_dir_with(spark, tmp_path):
    def write_tables(documents) -> str:
        label_rows = [
            *((n, 0) for n, _ in CLEAN_DOCUMENTS[:50]),
            *((n, 1) for n, _ in TOXIC_DOCUMENTS[:25]),
        ]
        make_corpus_df(spark, documents).withColumn(
            "n_chars", F.length("text")
        ).write.parquet(f"{tmp_path}/documents.parquet")
        labels(spark, "toxic", label_rows).write.parquet(f"{tmp_path}/labels.parquet")
        make_corpus_df(spark, [(1, ITEM)], "item_id").write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write_tables


def test_applies_all_stages_and_preserves_clean_documents(spark, data_dir_with):
    packed_df = corpus_pipeline.run(
        spark,
        data_dir_with(
            CLEAN_DOCUMENTS
            + TOXIC_DOCUMENTS
            + DUPLICATE_DOCUMENTS
            + REPEATED_PASSAGE_DOCUMENTS
            + CONTAMINATED_DOCUMENTS
            + EDGE_CASE_DOCUMENTS
        ),
    )
    retained_edge_cases = {
        *EDGE_CASE_DOCUMENTS[:-1],
        (9_008, generate_text(9_005, 30_000)),
    } - {(None, generate_text(9_000, 40))}
    expected_df = build_packing_manifest(
        make_corpus_df(
            spark,
            [*CLEAN_DOCUMENTS, (301, generate_text(301, 96)), *retained_edge_cases],
        )
    )
    assert to_multiset(packed_df.drop("sequence_id", "offset")) == to_multiset(
        expected_df.drop("sequence_id", "offset")
    )


def test_published_sequences_contain_cleaned_documents(
    spark, data_dir_with, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda master: spark)
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-2:])
    output_dir = str(tmp_path / "published")
    args = [
        "--data",
        data_dir_with(CLEAN_DOCUMENTS + CONTAMINATED_DOCUMENTS),
        "--output",
        output_dir,
    ]
    corpus_pipeline.main(args)

    docs_df = table(spark, output_dir, "documents")
    assert to_multiset(docs_df.select("doc_id", "text")) == to_multiset(CLEAN_DOCUMENTS)
    token_bytes_by_sequence = dict(
        table(spark, output_dir, "sequences").select("sequence_id", "ids").collect()
    )
    segments = build_packing_manifest(docs_df).collect()
    assert sum(map(len, token_bytes_by_sequence.values())) == 4 * sum(
        segment.length for segment in segments
    )
    for segment in segments:
        assert (
            zlib.crc32(
                token_bytes_by_sequence[segment.sequence_id][4 * segment.offset :][
                    : 4 * segment.length
                ]
            )
            == segment.ids_crc32
        )
    with pytest.raises(FileExistsError):
        corpus_pipeline.main(args)


@pytest.mark.parametrize(
    ("stage", "reader"),
    [
        ("toxicity", toxicity),
        ("near_dedup", minhash),
        ("substring_dedup", sentence_dedup),
        ("packing", tokenization),
    ],
)
def test_large_partition_is_split_into_bounded_arrow_batches(
    spark, data_dir_with, monkeypatch, stage, reader
):
    def slice_with_size_check(batches, *args):
        for batch in batches:
            if batch.nbytes > 3 * 2**20:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield from slices([batch], *args)

    monkeypatch.setattr(reader, "slices", slice_with_size_check)
    data_dir = data_dir_with(
        [(n, generate_text(n, 5_000)) for n in range(1_000, 1_120)]
    )
    table(spark, data_dir, "documents").coalesce(1).write.parquet(
        f"{data_dir}/one_file.parquet"
    )
    docs_df = table(spark, data_dir, "one_file")
    batch_limit_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_limit = spark.conf.get(batch_limit_key)
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs_df, data_dir)
    assert {row.doc_id for row in result_df.collect()} == set(range(1_000, 1_120))
    assert spark.conf.get(batch_limit_key) == original_limit


def test_empty_input_returns_no_rows(spark, data_dir_with):
    assert corpus_pipeline.run(spark, data_dir_with([])).collect() == []
