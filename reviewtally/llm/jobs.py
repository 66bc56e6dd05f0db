"""Jobs that run the corpus operators with default settings on the tables in a data directory.

| Table       | Columns                                 |
| ----------- | --------------------------------------- |
| `documents` | `doc_id`, `text`, `lang`, `source`      |
| `labels`    | `doc_id`, `quality` and `toxic`, 1 or 0 |
| `benchmark` | `item_id`, `text`                       |
| `pages`     | `page_id`, `url`                        |
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtally.llm.corpus import in_fold
from reviewtally.llm.decontamination import detect_benchmark_overlap
from reviewtally.llm.fingerprints import fingerprint_texts
from reviewtally.llm.language_model import score_texts
from reviewtally.llm.near_dedup import find_near_duplicates
from reviewtally.llm.packing import pack_sequences, sequences
from reviewtally.llm.quality import score_quality
from reviewtally.llm.sentence_dedup import remove_repeated_sentences
from reviewtally.llm.suffix_dedup import remove_repeated_bytes
from reviewtally.llm.tokenization import tokenize_and_chunk
from reviewtally.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from reviewtally.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_holdout_doc() -> Column:
    """Flag the 25% of documents whose labels are held out from classifier training to measure accuracy."""
    return in_fold(F.col("doc_id"), 2, 4)


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each crawled URL based on the site rules or its similarity to URLs that match them."""
    return classify_urls(table(spark, data_dir, "pages"), URL_RULES)


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high-quality prose, and whether to keep it."""
    train_labels = table(spark, data_dir, "labels").filter(~_is_holdout_doc())
    scored = score_quality(table(spark, data_dir, "documents"), train_labels)
    return scored.withColumn("held_out", _is_holdout_doc())


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on six of seven folds of the corpus."""
    return score_texts(
        table(spark, data_dir, "documents"), held_out=in_fold(F.col("doc_id"), 2, 7)
    )


def dedup_sentence_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove sentence spans seen earlier in the corpus and report the bytes removed per document."""
    deduped = remove_repeated_sentences(table(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id", "text", "n_removed", F.size("spans").cast("long").alias("n_spans")
    )


def dedup_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return per-document removal stats and a checksum of the remaining text."""
    deduped = remove_repeated_bytes(table(spark, data_dir, "documents"))
    summary_columns = F.size("spans").cast("long").alias("n_spans"), F.sha2(
        "kept", 256
    ).alias("kept_sha256")
    return deduped.select("doc_id", "n_bytes", "n_removed", *summary_columns)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep."""
    return find_near_duplicates(table(spark, data_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the best match."""
    return detect_benchmark_overlap(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )


def train_toxicity_with_holdout(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    return train_toxicity(docs, labels.filter(~_is_holdout_doc()))


def classify_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, and whether to reject it."""
    docs = table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, train_toxicity_with_holdout(docs, table(spark, data_dir, "labels"))
    )
    return scored.select(
        "doc_id", _is_holdout_doc().alias("held_out"), "score", "predicted"
    )


def _tokenize_corpus(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_and_chunk(docs, tokenizer_path, SEQUENCE_LENGTH)


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence assignment of each document chunk, with a checksum in place of its token ids.

    The tokenizer is loaded from `tokenizer_dir`, falling back to the `TOKENIZER_DIR` environment variable.
    """
    return pack_sequences(
        _tokenize_corpus(docs, tokenizer_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids"),
        SEQUENCE_LENGTH,
    )


def build_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the sequences described by `build_packing_manifest`, each with its token `ids` and chunk `offsets`."""
    return sequences(
        pack_sequences(_tokenize_corpus(docs, tokenizer_dir), SEQUENCE_LENGTH)
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return a manifest that packs the corpus into as few training sequences as possible (best effort)."""
    return build_packing_manifest(table(spark, data_dir, "documents"), tokenizer_dir)


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document so that its passages can be matched regardless of position."""
    return fingerprint_texts(table(spark, data_dir, "documents"))
