"""Train, save and apply logistic regression risk models on named feature columns."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log2, signum

from tallyhouse import storage
from tallyhouse.functions.totals import total
from tallyhouse.scratch import materialize

# Feature hashing keeps the model size independent of the data and handles null and unseen values.
_NUM_HASHED_FEATURES = 4096


def train_risk_model(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    model_path: str,
    prior_strength: float = 2.0,
) -> None:
    """Fit a classifier for the boolean label and save it to ``model_path``, replacing any previous model.

    String and boolean features are categorical; numeric ones are continuous. Identical examples are aggregated
    into weighted rows, so low-cardinality features keep the optimiser's input small regardless of data volume.
    Regularisation acts as a fixed prior. Unless both classes are present, only the base rate is saved.
    """
    model_path = storage.qualify_location(train_df.sparkSession, model_path)
    weighted_df = materialize(
        train_df.groupBy(*features, col(label).cast("int").alias("label")).count(),
        "examples",
    )
    num_examples, num_positives = weighted_df.agg(
        total("count"), total("count", where=col("label") == 1)
    ).first()
    base_rate = num_positives / num_examples if num_examples else 0.5
    model_subdir = (
        f"logistic-{uuid.uuid4().hex}" if 0 < num_positives < num_examples else None
    )
    if model_subdir:
        estimator = LogisticRegression(
            weightCol="count",
            regParam=prior_strength / num_examples,
            standardization=False,
            maxIter=25,
            tol=1e-4,
        )
        estimator.fit(_hash_features(weighted_df, features)).save(
            storage.join(model_path, model_subdir)
        )
    with storage.write_atomically(storage.join(model_path, "model.json")) as file:
        file.write(
            json.dumps(
                {"traits": list(features), "share": base_rate, "fitted": model_subdir}
            ).encode()
        )


def score_risk(df: DataFrame, model_path: str, output_col: str) -> DataFrame:
    """Add the saved model's predicted probability as ``output_col``. ``df`` must contain its feature columns."""
    model_path = storage.qualify_location(df.sparkSession, model_path)
    metadata = json.loads(storage.read_bytes(storage.join(model_path, "model.json")))
    if not metadata["fitted"]:
        return df.withColumn(output_col, lit(metadata["share"]))
    model = LogisticRegressionModel.load(storage.join(model_path, metadata["fitted"]))
    scored_df = model.transform(_hash_features(df, metadata["traits"]))
    return scored_df.select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )


def signed_log2(column: str) -> Column:
    """Return ``sign(x) * log2(|x| + 1)``, which maps 0 to 0 and compresses large magnitudes."""
    value = col(column).cast("double")
    return signum(value) * log2(F.abs(value) + 1)


def _hash_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES, inputCols=list(features), outputCol="features"
    ).transform(df)
