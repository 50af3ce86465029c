"""Text classifiers over CI logs and error messages, trained and applied with Spark ML.

Both models hash word tokens of the whole text (no prefix, no cap on length)
into a fixed-width sparse vector, weight them by inverse document frequency
and fit a multinomial naive Bayes model.  Every step is a distributed pass
over the training rows (tokenising and hashing are per-row expressions,
document frequencies and class statistics are tree-aggregated), so the cost
grows linearly with the data and nothing is collected beyond the model
itself, whose size is fixed by ``num_features`` and the number of classes.

Rows are split into training and held-out rows by the id column: ids with
``id mod holdout_mod == 0`` are held out and only ever predicted, never fitted.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 1 << 18


def _fit_and_label(
    rows: DataFrame,
    id_col: str,
    text: Column,
    label_col: str,
    out_col: str,
    holdout_mod: int = 5,
    num_features: int = NUM_FEATURES,
) -> DataFrame:
    data = rows.select(F.col(id_col), F.coalesce(text, F.lit("")).alias("_text"), F.col(label_col).alias("_label"))
    held_out = F.pmod(F.col(id_col), F.lit(holdout_mod)) == 0
    train = data.filter(~held_out)
    test = data.filter(held_out).drop("_label")

    indexer = StringIndexer(inputCol="_label", outputCol="_label_idx", handleInvalid="error")
    stages = [
        indexer,
        RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern="[^\\p{L}\\p{N}_]+", toLowercase=True),
        HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=num_features),
        IDF(inputCol="_tf", outputCol="_features", minDocFreq=2),
        NaiveBayes(featuresCol="_features", labelCol="_label_idx", predictionCol="_pred", modelType="multinomial"),
    ]
    model = Pipeline(stages=stages).fit(train)
    labels = model.stages[0].labelsArray[0]
    # The label indexer is only needed for training; held-out rows carry no label.
    predicted = test
    for stage in model.stages[1:]:
        predicted = stage.transform(predicted)
    to_label = IndexToString(inputCol="_pred", outputCol=out_col, labels=list(labels))
    return to_label.transform(predicted).select(F.col(id_col).cast("long"), F.col(out_col))


def log_category_classifier(chunks: DataFrame, holdout_mod: int = 5) -> DataFrame:
    """Predict the labelled cause of held-out log excerpts from text, keyword tag and language.

    Usable rows have a category and a non-empty excerpt.  Output: chunk_id,
    predicted_category (always a category seen in training).
    """
    usable = chunks.filter(
        F.col("category").isNotNull() & F.col("error_chunk").isNotNull() & (F.col("error_chunk") != "")
    )
    text = F.concat_ws(
        " ",
        F.col("error_chunk"),
        F.coalesce(F.col("keywords"), F.lit("")),
        F.concat(F.lit("lang_"), F.coalesce(F.lower(F.trim(F.col("language"))), F.lit("none"))),
    )
    return _fit_and_label(usable, "chunk_id", text, "category", "predicted_category", holdout_mod)


def failure_type_from_message(distinct_failures: DataFrame, catalog: DataFrame, holdout_mod: int = 5) -> DataFrame:
    """Predict the catalogued failure type of held-out failures from the error message alone.

    Input is one row per failure (first delivered copy).  Only rows whose
    type exactly matches a catalog key are used.  Output: failure_id,
    predicted_type (always a catalog type seen in training).
    """
    known = distinct_failures.filter(F.col("error_message").isNotNull()).join(
        catalog.select("failure_type"), "failure_type", "left_semi"
    )
    return _fit_and_label(known, "failure_id", F.col("error_message"), "failure_type", "predicted_type", holdout_mod)
