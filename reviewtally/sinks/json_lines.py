"""Export stored reviews as JSON Lines."""

from pyspark.sql import DataFrame

from reviewtally.functions.exports import review_as_json


def export_reviews(reviews: DataFrame, output_dir: str, keep_nulls: bool = True) -> str:
    """Write each review as one UTF-8 line of extended JSON, overwriting any previous export.

    Returns the subdirectory of `output_dir` that contains the exported files.
    """
    path = f"{output_dir}/lines"
    reviews.select(review_as_json(keep_nulls)).write.mode("overwrite").text(path)
    return path
