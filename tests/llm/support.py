"""Small test corpora and plain Python reference implementations of the operators. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba de ki lo mu ré sa ti vo zü".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "doc variant row spans hash words score label kept pos node start length fingerprint verdict id".split()


def generate_text(seed: int, n_words: int, words_per_sentence: int = 8) -> str:
    """Generate random sentences that share no phrases with text from other seeds."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    ]
    sentences = (
        " ".join(words[i : i + words_per_sentence])
        for i in range(0, n_words, words_per_sentence)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def replace_words(text: str, *positions: int, word: str = "changed") -> str:
    return " ".join(
        word if i in positions else original
        for i, original in enumerate(text.split(" "))
    )


EDGE_CASE_DOCUMENTS: list[Document] = [
    (9_001, None),
    (9_002, ""),
    (9_003, " \t\r\n"),
    (9_004, "x"),
    (9_005, "ÉTÉ 联想 🔥\x00\u2028end\x0b\x0cÉTÉ"),
    (-5, generate_text(9_000, 40)),
    (None, generate_text(9_000, 40)),
    (None, generate_text(9_001, 40)),
    (None, None),
    *[(9_006, generate_text(9_002, 40))] * 2,
    (9_006, generate_text(9_003, 40)),
    (2**63 - 1, generate_text(9_004, 40)),
    (9_007, "y" * 5_000),
    (9_008, f"{generate_text(9_005, 30_000)} {generate_text(9_000, 40)}"),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(F.lit("spare").alias(name) for name in [*CONFLICTING_COLUMNS, "odd.name"]),
    )


def make_corpus_df(
    spark: SparkSession, documents: Iterable[Document], id_column: str = "doc_id"
) -> DataFrame:
    """Build a corpus DataFrame with up to three partitions and extra columns to test for name collisions."""
    schema = pa.schema({id_column: pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, document)) for document in documents], schema
    )
    return with_conflicting_columns(spark.createDataFrame(table).coalesce(3))


def labels(
    spark: SparkSession,
    label_column: str,
    pairs: Iterable[tuple[int | None, int | None]],
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), label_column: pa.int32()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, pair)) for pair in pairs], schema)
    )


def sort_distinct_documents(documents: Iterable[Document]) -> list[Document]:
    return sorted(
        set(documents), key=lambda document: (document[0] is None, document[0] or 0)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def get_shingles(words: list[str], width: int = 5) -> set[tuple[str, ...]]:
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_near_duplicate_representatives(
    documents: Iterable[Document],
) -> dict[Document, Document]:
    """Map each document to the first document in its near-duplicate cluster, using all-pairs Jaccard similarity."""
    sorted_docs = sort_distinct_documents(documents)
    shingle_sets, cluster_ids = [
        get_shingles(words_of(text)) for _, text in sorted_docs
    ], list(range(len(sorted_docs)))
    for a, b in combinations(range(len(sorted_docs)), 2):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        if (
            n_shared
            and 4 * n_shared
            >= 3 * (len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared)
            and cluster_ids[a] != cluster_ids[b]
        ):
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return {
        document: sorted_docs[cluster_id]
        for document, cluster_id in zip(sorted_docs, cluster_ids)
    }


def compute_roc_auc(scores: Iterable[float], y_true: Iterable[int]) -> float:
    scores = np.array(scores)
    y_true = np.array(y_true) == 1
    return float((np.sign(scores[y_true][:, None] - scores[~y_true]).mean() + 1) / 2)
