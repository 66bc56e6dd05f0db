"""Convert a raw corpus into packed training sequences in five stages.

Each stage consumes the output of the previous one, and all but the last preserve the input columns. Null or empty
text passes every filter and is packed as a single EOS token. Duplicate rows are removed in the second stage.
Null ids sort last, long texts are never truncated, and empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reviewtally.folders import Steps, exists, written
from reviewtally.llm.decontamination import drop_contaminated_docs
from reviewtally.llm.jobs import (
    build_packing_manifest,
    table,
    train_toxicity_with_holdout,
    build_training_sequences,
)
from reviewtally.llm.near_dedup import without_near_duplicates
from reviewtally.llm.sentence_dedup import dedup_corpus_sentences
from reviewtally.llm.toxicity import drop_toxic_docs
from reviewtally.session import build_session, small_arrow_batches


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop every document it flags."""
    with small_arrow_batches(spark):
        return drop_toxic_docs(
            docs, train_toxicity_with_holdout(docs, table(spark, sf_dir, "labels"))
        )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    with small_arrow_batches(spark):
        return without_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate sentence spans, keeping the first occurrence, and drop documents this leaves empty."""
    with small_arrow_batches(spark):
        return dedup_corpus_sentences(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain text from a benchmark item."""
    return drop_contaminated_docs(docs, table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence."""
    with small_arrow_batches(spark):
        return build_packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    with Steps(spark) as steps:
        return written(
            STAGES[-1][1](spark, _clean_corpus(spark, sf_dir, steps), sf_dir)
        )


def publish(spark: SparkSession, sf_dir: str, folder: str) -> None:
    """Write the cleaned `documents` and packed training `sequences` tables to `folder`.

    Never overwrites: raises `FileExistsError` before any processing if either table already exists.
    """
    documents_path = f"{folder}/documents.parquet"
    sequences_path = f"{folder}/sequences.parquet"
    for path in (documents_path, sequences_path):
        if exists(spark, path):
            raise FileExistsError(path)
    with Steps(spark) as steps:
        _clean_corpus(spark, sf_dir, steps).write.parquet(documents_path)
    with small_arrow_batches(spark):
        build_training_sequences(spark.read.parquet(documents_path)).write.parquet(
            sequences_path
        )


def _clean_corpus(spark: SparkSession, sf_dir: str, steps: Steps) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = steps.replace(docs, stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds documents, labels and benchmark",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder in which to write documents and sequences",
    )
    args = parser.parse_args(argv)
    publish(build_session(args.master), args.data, args.output)


if __name__ == "__main__":
    main()
