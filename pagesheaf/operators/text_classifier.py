"""A naive Bayes text classifier over hashed features, for any number of labels.

Training is a single aggregation, and the model size per label is fixed regardless of the training set size.
The complement variant (Rennie et al., 2003) is used because it stays accurate on imbalanced classes.
With few labels, the model is a Spark ML model held in memory by every task. With more, it is stored as two tables.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    arrays_zip,
    coalesce,
    col,
    desc,
    expr,
    inline_outer,
    lit,
    log,
    monotonically_increasing_id,
    regexp_extract_all,
    struct,
    unwrap_udt,
    when,
)

from pagesheaf.files import SharedPath
from pagesheaf.functions.expressions import nested_literal
from pagesheaf.operators.skew import join_small_lookup, salted_join
from pagesheaf.scratch import checkpoint

MAX_LABELS_IN_MEMORY = 64


@dataclass(frozen=True)
class HashingFeatures:
    """Feature hashing for normalised content: each match of ``pattern`` is hashed into one of ``size`` buckets."""

    pattern: str
    size: int
    count_once: bool

    def add_to(self, df: DataFrame, content_col: str = "content") -> DataFrame:
        """Replace ``content_col`` with a ``features`` vector column, treating null as empty text."""
        tokens = regexp_extract_all(
            coalesce(content_col, lit("")), lit(self.pattern), 0
        )
        hashing_tf = HashingTF(
            inputCol=content_col,
            outputCol="features",
            numFeatures=self.size,
            binary=self.count_once,
        )
        return hashing_tf.transform(df.withColumn(content_col, tokens)).drop(
            content_col
        )


# Chunks of up to three letters distinguish languages, including those written without spaces.
LETTER_GROUPS = HashingFeatures(r"\p{L}{1,3}", 2**15, count_once=False)
# Word presence is a better topic signal than term frequency.
WORDS = HashingFeatures("[^ .,!?]+", 2**17, count_once=True)

# Most hash buckets are empty. Add-one smoothing would give them most of a small class's probability mass.
_SMOOTHING = 0.05


@dataclass(frozen=True)
class _TableModel:
    """A table-backed model. A label scores ``base`` per token, plus a ``gain`` per token seen with it in training."""

    bases: DataFrame
    gains: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame, label_col: str, n_features: int) -> _TableModel:
        grouped = examples.select(col(label_col).alias("label"), _entries()).groupBy(
            "label", "feature"
        )
        counts = checkpoint(grouped.agg(F.sum("n").alias("n")))
        smoothed_total = (
            counts.agg(F.sum("n")).first()[0] or 0
        ) + _SMOOTHING * n_features
        bases = counts.groupBy("label").agg(
            log(smoothed_total - coalesce(F.sum("n"), lit(0))).alias("base")
        )
        totals = counts.groupBy("feature").agg((F.sum("n") + _SMOOTHING).alias("total"))
        gain = log(col("total") / (col("total") - col("n"))).alias("gain")
        gains = join_small_lookup(
            join_small_lookup(counts, totals, "feature", "label"),
            bases,
            "label",
            "feature",
        )
        return cls(bases, gains.select("feature", "label", "base", gain))

    def predict(self, df: DataFrame) -> DataFrame:
        df = checkpoint(df.withColumn("_row", monotonically_increasing_id()))
        n_tokens = aggregate(
            unwrap_udt("features")["values"], lit(0.0), lambda total, n: total + n
        )
        entries = df.select("_row", n_tokens.alias("n_tokens"), _entries())
        grouped = salted_join(entries, self.gains, "feature", "_row").groupBy(
            "_row", "label"
        )
        scores = grouped.agg(
            (F.max(expr("n_tokens * base")) + F.sum(expr("n * gain"))).alias("score")
        )
        # Among labels that share no token with a text, only the one with the highest base can score best.
        fallback_label, base = self.bases.orderBy(desc("base"), "label").first()
        scores = scores.union(df.select("_row", lit(fallback_label), n_tokens * base))
        best = scores.groupBy("_row").agg(
            F.min(struct(-col("score"), "label"))["label"].alias("predicted")
        )
        return df.drop("features").join(best, "_row").drop("_row")


def _entries() -> Column:
    """Explode the sparse ``features`` vector into ``(feature, n)`` rows, or one row of nulls if it is empty."""
    vector = unwrap_udt("features")
    return inline_outer(arrays_zip(vector["indices"], vector["values"])).alias(
        "feature", "n"
    )


@dataclass(frozen=True)
class TextClassifier:
    """A trained model, with its labels if it is held in memory. Predicts null if there was no training data."""

    features: HashingFeatures
    labels: list[str] | None
    model: NaiveBayesModel | _TableModel | None

    @classmethod
    def train(
        cls, examples: DataFrame, label_col: str, features: HashingFeatures
    ) -> TextClassifier:
        """Train on rows vectorised by ``features.add_to``, ignoring those where ``label_col`` is null."""
        examples = examples.dropna(subset=label_col)
        labels = sorted(
            name
            for (name,) in examples.select(label_col)
            .distinct()
            .limit(MAX_LABELS_IN_MEMORY + 1)
            .collect()
        )
        if not labels:
            return cls(features, [], None)
        if len(labels) > MAX_LABELS_IN_MEMORY:
            return cls(
                features, None, _TableModel.fit(examples, label_col, features.size)
            )
        label_index = (
            array_position(nested_literal(labels, "array<string>"), col(label_col)) - 1
        )
        train_df = examples.select(
            label_index.cast("double").alias("label"), "features"
        )
        return cls(
            features,
            labels,
            NaiveBayes(modelType="complement", smoothing=_SMOOTHING).fit(train_df),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TextClassifier:
        """Load a classifier written by :meth:`save`."""
        metadata = json.loads((SharedPath(spark, path) / "classifier.json").read_text())
        if metadata["labels"] is None:
            model = _TableModel(
                spark.read.parquet(f"{path}/bases"), spark.read.parquet(f"{path}/gains")
            )
        else:
            model = (
                NaiveBayesModel.load(f"{path}/model") if metadata["labels"] else None
            )
        return cls(HashingFeatures(**metadata["features"]), metadata["labels"], model)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the classifier to a new directory."""
        if isinstance(self.model, _TableModel):
            self.model.bases.write.parquet(f"{path}/bases")
            self.model.gains.write.parquet(f"{path}/gains")
        elif self.model is not None:
            self.model.save(f"{path}/model")
        metadata_json = json.dumps(
            {"features": asdict(self.features), "labels": self.labels}
        )
        (SharedPath(spark, path) / "classifier.json").publish_text(metadata_json)

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace the ``features`` column, or ``content`` if there is none, with the ``predicted`` label."""
        if "features" not in df.columns:
            df = self.features.add_to(df)
        if self.model is None:
            return df.drop("features").withColumn("predicted", lit(None).cast("string"))
        if isinstance(self.model, _TableModel):
            return self.model.predict(df)
        scored = self.model.transform(
            df, {self.model.probabilityCol: "", self.model.rawPredictionCol: ""}
        )
        predicted = nested_literal(self.labels, "array<string>")[
            col("prediction").cast("int")
        ]
        return scored.withColumn("predicted", predicted).drop("features", "prediction")

    def identify(self, df: DataFrame, content: Column) -> DataFrame:
        """Detect ``lang`` for the quality gate, or null for empty content. Requires a model trained on languages."""
        predictions = self.predict(
            self.features.add_to(df.withColumn("_content", content), "_content")
        )
        return predictions.withColumn(
            "lang", when(content != "", col("predicted"))
        ).drop("predicted")
