"""Toxicity classifier that feeds mean-pooled subword embeddings to a softmax layer (Joulin et al., 2017)."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtally.folders import Steps, written
from reviewtally.llm.arrays import lengths_to_offsets, range_sums
from reviewtally.llm.corpus import (
    DOC_KEY,
    get_consistent_labels,
    to_keyed_structs,
    doc_key_columns,
)
from reviewtally.llm.subwords import BUCKETS, Subwords
from reviewtally.llm.texts import slices
from reviewtally.operators.lookups import Lookup

# Smoothing term added to the word count when averaging, so that a single n-gram cannot flag a short text as toxic.
_PADDING_WORDS = 40
_LEARNING_RATE = 0.05
_PENALTY = 0.3


class ToxicityTrainingConfig(NamedTuple):
    """Model size and training hyperparameters.

    Training uses at most `max_labelled` labelled documents, sampled by a hash of their ids. The `subwords` n-grams
    most strongly associated with toxic texts get an embedding of size `dimensions`; all others map to the zero vector.
    """

    max_labelled: int = 16_000
    subwords: int = 2_048
    dimensions: int = 8
    epochs: int = 200


class ToxicityModel(NamedTuple):
    """Model weights: one row of `embeddings` per entry in `buckets`, and a softmax layer over non-toxic and toxic."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic. Nulls are treated as empty, and long texts are not truncated."""
        # Averaging and the output layer are both linear, so each embedding can be projected to a weight up front.
        buckets = self.buckets
        weights = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        intercept = self.bias[1] - self.bias[0]

        @F.arrow_udf("double")
        def toxicity(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            # Few buckets have a weight, so a lookup table of indices is much smaller than a dense table of weights.
            bucket_to_idx = np.zeros(BUCKETS, np.min_scalar_type(len(buckets)))
            weight_table = np.append(0.0, weights)
            bucket_to_idx[buckets] = np.arange(1, len(weight_table))
            for column in columns:
                bags = (
                    Subwords.of(batch["text"])
                    for batch in slices([pa.record_batch({"text": column})])
                )
                remapped = (
                    bag._replace(buckets=bucket_to_idx[bag.buckets]) for bag in bags
                )
                log_odds = [
                    bag.totals(weight_table) / (bag.n_words + _PADDING_WORDS)
                    + intercept
                    for bag in remapped
                ]
                yield pa.array((1 + np.tanh(np.concatenate(log_odds) / 2)) / 2)

        return toxicity(_to_valid_utf8(text))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    training: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train a classifier on the texts in `docs` using `labels`, a table of `doc_id` and `toxic` (1 or 0).

    Null or conflicting labels are ignored, and duplicate ids are deduplicated to the lexicographically greatest text.
    If there are no toxic examples, the model classifies nothing as toxic.
    """
    with Steps(docs.sparkSession) as steps:
        matched_labels = get_consistent_labels(labels, "toxic").join(
            docs.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id")).limit(
            training.max_labelled
        )
        texts = docs.select("doc_id", _to_valid_utf8(docs["text"]).alias("text")).join(
            F.broadcast(sampled_labels), "doc_id"
        )
        sample = steps.save(
            texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
        )
        buckets, feature_scores = _select_toxic_subwords(sample, training.subwords)
        bags = _build_subword_bags(sample, buckets).toArrow().sort_by("doc_id")
    return ToxicityModel(buckets, *_fit(bags, feature_scores, training))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Return each row's `doc_id`, toxicity `score`, and `predicted` (1 if the score is at least `threshold`, else 0).

    Null and empty texts score the same as a text with none of the model's subwords. Duplicate rows get the same score,
    null ids are passed through, other columns are ignored, and empty input produces empty output.
    """
    scored = docs.select("doc_id", model.score(docs["text"]).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic_docs(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Drop the rows that `score_toxicity` flags, preserving all columns. Texts are scored once, eagerly."""
    toxic = Lookup(
        docs.filter(model.score(docs["text"]) >= threshold).select(
            doc_key_columns(docs)
        ),
        DOC_KEY,
        written,
    )
    toxic_keys = F.broadcast(toxic.rows) if toxic.is_small else toxic.rows
    return to_keyed_structs(docs).join(toxic_keys, DOC_KEY, "left_anti").select("row.*")


def _to_valid_utf8(text: Column) -> Column:
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def _select_toxic_subwords(
    sample: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets most confidently overrepresented in toxic texts, in ascending order, and their scores."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(2 * BUCKETS, np.int32)
        for batch in slices(batches, 2**18):
            text_idx, bucket_ids, _ = Subwords.of(batch["text"]).bags()
            np.add.at(
                doc_freqs,
                batch["label"].to_numpy()[text_idx] * BUCKETS + bucket_ids,
                np.int32(1),
            )
        non_toxic, toxic = doc_freqs.reshape(2, BUCKETS)
        seen = np.flatnonzero(non_toxic | toxic)
        yield pa.record_batch(
            {"bucket": seen, "harmless": non_toxic[seen], "toxic": toxic[seen]}
        )

    n_toxic, n_texts = sample.agg(F.count_if(F.col("label") == 1), F.count("*")).first()
    toxic = F.sum("toxic") + 0.5
    non_toxic = F.sum("harmless") + 0.5
    # Lower confidence bound: the log ratio of the two rates, minus the uncertainty of the toxic rate.
    feature_score = F.log(
        toxic / non_toxic * (n_texts - n_toxic + 1) / (n_toxic + 1)
    ) - 3 / F.sqrt(toxic)
    counts = sample.mapInArrow(
        count_doc_frequencies, "bucket long, harmless int, toxic int"
    )
    scored = (
        counts.groupBy("bucket")
        .agg(feature_score.alias("clarity"))
        .filter("clarity > 0")
    )
    top_features = (
        scored.orderBy(F.desc("clarity"), "bucket")
        .limit(limit if n_toxic else 0)
        .toArrow()
        .sort_by("bucket")
    )
    return top_features["bucket"].to_numpy(), top_features["clarity"].to_numpy()


def _build_subword_bags(sample: DataFrame, buckets: np.ndarray) -> DataFrame:
    """Featurize each text as `subwords` (indices into `buckets`) and `shares` (their weights in the text's average)."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_mask = np.zeros(BUCKETS, bool)
        bucket_mask[buckets] = True
        for batch in slices(batches):
            subwords = Subwords.of(batch["text"])
            text_idx, bucket_ids, counts = subwords.only(bucket_mask).bags()
            offsets = np.searchsorted(text_idx, np.arange(len(batch) + 1))
            indices, weights = np.searchsorted(buckets, bucket_ids), counts / (
                subwords.n_words[text_idx] + _PADDING_WORDS
            )
            arrays = (
                pa.ListArray.from_arrays(offsets, values)
                for values in (indices.astype(np.int32), weights)
            )
            yield pa.record_batch(
                [batch["doc_id"], batch["label"], *arrays],
                ["doc_id", "label", "subwords", "shares"],
            )

    df = sample.withColumn("doc_id", F.col("doc_id").cast("long"))
    return df.mapInArrow(
        featurize, "doc_id long, label int, subwords array<int>, shares array<double>"
    )


def _fit(
    bags: pa.Table, feature_scores: np.ndarray, training: ToxicityTrainingConfig
) -> list[np.ndarray]:
    """Jointly train the embeddings, output layer and bias with full-batch Adam on the cross-entropy loss.

    Each embedding is scaled by a factor that grows with its n-gram's feature score. Weight decay therefore suppresses
    the many n-grams that correlate with toxicity by chance, which matters most when there are few labels.
    """
    subwords, weights = (bags[name].combine_chunks() for name in ("subwords", "shares"))
    lengths = subwords.value_lengths().to_numpy()
    offsets, subwords, scales = (
        lengths_to_offsets(lengths),
        subwords.flatten().to_numpy().astype(np.intp),
        4 * feature_scores**2,
    )
    weights = weights.flatten().to_numpy() * scales[subwords]
    # Append a few empty non-toxic examples to keep the bias finite and low even when there are no labels.
    targets = np.eye(2)[np.append(bags["label"].to_numpy(), [0] * 4)]
    offsets = np.append(offsets, [offsets[-1]] * 4)

    rng = np.random.default_rng(0)
    embeddings = rng.normal(0, 0.01, (len(feature_scores), training.dimensions))
    output = rng.normal(0, 0.3, (training.dimensions, 2))
    bias = np.zeros(2)
    moments = [
        (np.zeros_like(param), np.zeros_like(param))
        for param in (embeddings, output, bias)
    ]
    for epoch in range(1, training.epochs + 1):
        logits = np.column_stack(
            [
                range_sums(weights * coefs[subwords], offsets)
                for coefs in (embeddings @ output).T
            ]
        )
        logits += bias
        errors = np.exp(logits - np.logaddexp(logits[:, :1], logits[:, 1:])) - targets
        coef_grads = [
            np.bincount(
                subwords,
                weights * np.repeat(error, np.diff(offsets)),
                len(feature_scores),
            )
            for error in errors.T
        ]
        coef_grads = np.column_stack(coef_grads)
        grads = (
            coef_grads @ output.T + _PENALTY * embeddings,
            embeddings.T @ coef_grads + _PENALTY * output,
            errors.sum(axis=0),
        )
        lr = _LEARNING_RATE * (1 - (epoch - 1) / training.epochs)
        for param, grad, (exp_avg, exp_avg_sq) in zip(
            (embeddings, output, bias), grads, moments
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            param -= (
                lr
                * exp_avg
                / (1 - 0.9**epoch)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**epoch)) + 1e-8)
            )
    return [embeddings * scales[:, None], output, bias]
