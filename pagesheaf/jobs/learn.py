"""Text classifier training, holdout evaluation and batch prediction."""

import json
import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, substring

from pagesheaf.files import SharedPath
from pagesheaf.functions.text import content_length
from pagesheaf.operators.text_classifier import HashingFeatures, TextClassifier
from pagesheaf.scratch import checkpoint, new_scratch_path

log = logging.getLogger(__name__)

HELD_OUT_PREFIXES = ("0", "1", "2")
EVALUATION_FILE = "evaluation.json"


def train_and_predict(
    df: DataFrame,
    label_col: str,
    features: HashingFeatures,
    model_dir: str | None = None,
    min_test_length: int = 0,
) -> DataFrame:
    """Train a classifier to predict ``label_col`` from ``content`` and apply it to all rows.

    The holdout set is 3/16 of the rows, selected by ``hash`` so duplicates never leak across the split. The
    model is saved to the new folder ``model_dir`` and reloaded for prediction. Its accuracy on labeled
    holdout rows of at least ``min_test_length`` characters is logged and saved alongside it.

    Returns ``df`` with ``held_out``, ``content_length`` and ``predicted`` columns.
    """
    spark = df.sparkSession
    model_dir = model_dir or new_scratch_path(spark, "classifier")
    derived_columns = {
        "held_out": substring("hash", 1, 1).isin(*HELD_OUT_PREFIXES),
        "content_length": content_length(col("content")),
    }
    examples = checkpoint(features.add_to(df.withColumns(derived_columns)))

    TextClassifier.train(examples.filter(~col("held_out")), label_col, features).save(
        spark, model_dir
    )
    predictions = checkpoint(TextClassifier.load(spark, model_dir).predict(examples))

    test_set = predictions.dropna(subset=label_col).filter(
        col("held_out") & (col("content_length") >= min_test_length)
    )
    is_correct = col("predicted").eqNullSafe(col(label_col)).cast("int")
    metrics = (
        test_set.agg(count("*").alias("n_test"), avg(is_correct).alias("accuracy"))
        .first()
        .asDict()
    )
    (SharedPath(spark, model_dir) / EVALUATION_FILE).publish_text(json.dumps(metrics))
    log.info("Model for %s saved to %s: %s", label_col, model_dir, metrics)
    return predictions
