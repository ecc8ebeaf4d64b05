"""Train a category classifier on stored product labels, to repair rejected rows and detect miscategorized products."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_position,
    col,
    get,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from tallyhouse.contracts.feeds import CATEGORIES
from tallyhouse.functions.cells import is_present

# Number of hashed features. Keeps the model size fixed regardless of vocabulary size.
FEATURES = 1 << 16
FALLBACK_CATEGORY = "OTHER"


def predict_categories(products: DataFrame, incoming: DataFrame) -> DataFrame:
    """Predict a ``suggested_category`` and its ``confidence`` for each incoming row that has a product label.

    Uses naive Bayes on the label's words. Digits act as delimiters, so ``88mm`` is tokenized as ``mm``.
    """
    is_valid_category = col("category").isin(*CATEGORIES)
    train_df = products.filter(is_valid_category)
    classes = sorted(
        category for (category,) in train_df.select("category").distinct().collect()
    )
    scoring_df = incoming.filter(is_present(col("label")))

    suggestion = lit(FALLBACK_CATEGORY)
    confidence = lit(1 / len(CATEGORIES))
    if classes:
        examples = train_df.withColumn(
            "target", array_position(lit(classes), col("category")) - 1
        )
        model = NaiveBayes(labelCol="target", smoothing=0.1).fit(
            _with_features(examples)
        )
        scoring_df = model.transform(_with_features(scoring_df))
        suggestion = get(lit(classes), col("prediction").cast("int"))
        confidence = array_max(vector_to_array(col("probability")))
    return scoring_df.select(
        "row_id",
        when(is_valid_category, col("category")).alias("given_category"),
        suggestion.alias("suggested_category"),
        confidence.alias("confidence"),
    )


def _with_features(df: DataFrame) -> DataFrame:
    words = array_distinct(regexp_extract_all(lower("label"), lit(r"[\p{L}\p{M}]+"), 0))
    return HashingTF(
        inputCol="words", outputCol="features", numFeatures=FEATURES
    ).transform(df.withColumn("words", words))
