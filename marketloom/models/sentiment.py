"""Language-agnostic sentiment classification of review text."""

from datetime import date

from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import DataFrame

from marketloom.functions.orders import LOW_SCORE_CONDITION, VALID_SCORE_CONDITION
from marketloom.models.classifier import fit_and_score
from marketloom.sources.scratch import materialize

# Matches a sequence of letters and digits, or a single symbol such as an emoji.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+|\p{So}"
# Feature hashing fixes the number of model weights regardless of vocabulary size.
NUM_HASH_FEATURES = 2**18


def review_sentiment(reviews: DataFrame, cutoff: date) -> DataFrame:
    """Predict the probability of a score of 1 or 2 for each review with a message created on or after ``cutoff``.

    The model is trained on earlier reviews, using only binary bag-of-words features of the full message.
    """
    messages = materialize(
        reviews.filter(VALID_SCORE_CONDITION)
        .selectExpr(
            "review_id",
            "review_comment_message AS message",
            f"{LOW_SCORE_CONDITION} AS is_negative",
            f"CAST(review_creation_date AS date) < DATE '{cutoff}' AS is_example",
        )
        .dropna(),
        "messages",
    )
    tokens = RegexTokenizer(
        inputCol="message", outputCol="words", pattern=WORD_PATTERN, gaps=False
    ).transform(messages)
    features = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    ).transform(tokens)
    scored = fit_and_score(
        features.filter("is_example"),
        features.filter("NOT is_example"),
        "is_negative",
        "negative_probability",
        scale=False,
    )
    return scored.select("review_id", "is_negative", "negative_probability")
