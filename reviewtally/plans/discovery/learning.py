"""A brand classifier trained on manually labelled titles, which also recognizes series names and misspellings.

Each word in a title votes for the brands it co-occurred with in training. A vote is the cube of the word's
smoothed precision for the brand, so one discriminative word outweighs many generic ones. The model is a
table of votes: training is an aggregation, prediction is a join, and the vocabulary size is unbounded.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewtally.folders import checkpointed, new_work_dir
from reviewtally.functions.text import normalize_title, extract_terms
from reviewtally.operators.history import filter_titled_reviews
from reviewtally.operators.lookups import Lookup
from reviewtally.operators.ranking import count_by, leader
from reviewtally.sinks.tables import save
from reviewtally.sources.tables import stored_reviews, title_labels

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

# Appended to every title. Its small vote assigns the most frequent brand when all words are out of vocabulary.
_BIAS_TOKEN = ""
_BIAS_WEIGHT = 1e-3
# Scale votes to integers so that totals do not depend on summation order.
_VOTE_SCALE = 1e12


def _explode_title_words() -> Column:
    return F.explode(
        F.array_append(
            extract_terms(normalize_title(F.col("reference_name"))), _BIAS_TOKEN
        )
    ).alias("word")


def get_majority_labels(labels: DataFrame) -> DataFrame:
    """Return the most frequent `checked_brand` per title. Titles whose length is a multiple of 5 form the test set."""
    label_counts = count_by(labels.dropna(), "reference_name", "checked_brand")
    majority_labels = label_counts.groupBy("reference_name").agg(
        leader("checked_brand").alias("checked_brand")
    )
    return majority_labels.withColumn(
        "data_split", F.when(F.length("reference_name") % 5 == 0, TEST).otherwise(TRAIN)
    )


def train(examples: DataFrame) -> DataFrame:
    """Train the `(word, brand, vote)` model on distinct titles labelled with `checked_brand`."""
    word_counts = count_by(
        examples.select(_explode_title_words(), F.col("checked_brand").alias("brand")),
        "word",
        "brand",
    )
    precision = F.col("n") / (F.sum("n").over(Window.partitionBy("word")) + 1)
    weight = F.when(F.col("word") == _BIAS_TOKEN, _BIAS_WEIGHT).otherwise(1.0)
    return word_counts.select(
        "word",
        "brand",
        F.ceil(F.pow(precision, 3) * weight * _VOTE_SCALE).alias("vote"),
    )


def predict(titles: DataFrame, model: DataFrame) -> DataFrame:
    """Return the `predicted_brand` for distinct titles, or no rows if the model is empty."""
    votes = Lookup(model, ["word"]).join_to(
        titles.select("reference_name", _explode_title_words())
    )
    totals = votes.groupBy("reference_name", "brand").agg(F.sum("vote").alias("votes"))
    return totals.groupBy("reference_name").agg(
        leader("brand", count="votes").alias("predicted_brand")
    )


def learn_brands(labels: DataFrame, reviews: DataFrame, output_dir: str) -> DataFrame:
    """Train on the training split, then save the `model` and its `predictions` for all titles in both inputs."""
    labelled = checkpointed(get_majority_labels(labels))
    model = save(
        train(labelled.filter(F.col("data_split") == TRAIN)), output_dir, "model"
    )
    titles = filter_titled_reviews(
        labels.select("reference_name").union(reviews.select("reference_name"))
    ).distinct()
    predictions = titles.join(predict(titles, model), "reference_name", "left").join(
        labelled, "reference_name", "left"
    )
    split = F.coalesce("data_split", F.lit(UNLABELLED)).alias("data_split")
    return save(
        predictions.select("reference_name", split, "checked_brand", "predicted_brand"),
        output_dir,
        "predictions",
    )


def held_out_accuracy(predictions: DataFrame) -> float | None:
    """Return the accuracy on the test set, or None if the test set is empty."""
    is_correct = F.col("predicted_brand").eqNullSafe(F.col("checked_brand")).cast("int")
    return (
        predictions.filter(F.col("data_split") == TEST)
        .agg(F.avg(is_correct))
        .first()[0]
    )


def learn_brand_from_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a brand for every title, including those that match no alias, and print the test accuracy."""
    work_dir = new_work_dir(spark, "brand_model")
    predictions = learn_brands(
        title_labels(spark, data_dir), stored_reviews(spark, data_dir), work_dir
    )
    print(f"accuracy on test titles: {held_out_accuracy(predictions)}")
    return predictions
