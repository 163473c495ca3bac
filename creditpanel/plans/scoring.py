"""Default probabilities of unlabelled customers, by a model that is stored for later scoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditpanel.operators import selection
from creditpanel.operators.labels import clean_labels
from creditpanel.plans.training import scoring_feature_table
from creditpanel.schema import DEFAULT_SEED, KEY, TARGET
from creditpanel.session import output_root, stored
from creditpanel.sources import csv
from creditpanel.sources.publish import latest_version, publish
from creditpanel.sources.tables import feature_set, read_statements, read_table

_SHARE = "_share_of_defaults"


def observed_features(table: DataFrame, names: Sequence[str]) -> list[str]:
    """Those of ``names`` that some row has a value for."""
    counts = table.agg(*[F.count(F.col(n)).alias(n) for n in names]).first()
    return [n for n in names if counts[n]]


def fit_default_model(train: DataFrame, names: Sequence[str], target: str = TARGET, trees: int = selection.TREES,
                      seed: int = DEFAULT_SEED) -> PipelineModel:
    """A random forest on the named features of labelled customers.

    If all of them share one target, or there are no features, there is nothing to learn
    but the share of defaults, and the model gives that to everyone.
    """
    share, least, most = train.agg(F.avg(target), F.min(target), F.max(target)).first()
    if share is None:
        raise ValueError("there are no labelled customers to learn from")
    if least == most or not names:
        return PipelineModel([SQLTransformer(statement=f"SELECT *, CAST({share!r} AS DOUBLE) AS {_SHARE} FROM __THIS__")])
    assembler = VectorAssembler(inputCols=list(names), outputCol="_features", handleInvalid="keep")
    return PipelineModel([assembler, selection.fit_forest(train, names, target, trees=trees, seed=seed)])


def default_probabilities(model: PipelineModel, features: DataFrame, key: str = KEY) -> DataFrame:
    """``(key, prediction)``: the probability that the target is 1.  The model finds its features by name."""
    scored = model.transform(features)
    chance = F.col(_SHARE) if _SHARE in scored.columns else vector_to_array("probability")[1]
    return scored.select(key, chance.alias("prediction"))


def train_default_model(spark: SparkSession, tables: str, scoring: DataFrame) -> str:
    """Fit on the labelled customers, publish the model, and return its folder.

    Features that no customer of the training data or of ``scoring`` has are left out.
    """
    names = feature_set(spark, tables, "train_final")
    features = scoring_feature_table(read_statements(spark, tables), names)
    train = stored(features.join(clean_labels(read_table(spark, tables, "default_labels")), KEY), "labelled-features")
    used = observed_features(scoring, observed_features(train, names))
    model = fit_default_model(train, used)
    root = f"{output_root(spark, tables)}/default_scoring/model"
    return publish(spark, root, lambda folder: model.save(f"{folder}/pipeline"))


def default_scoring(spark: SparkSession, tables: str) -> DataFrame:
    """The default probability of every unlabelled customer, published as headed CSV.

    The model is loaded from where it was published, as a later scoring job would do it.
    """
    names = feature_set(spark, tables, "score_final")
    scoring = stored(scoring_feature_table(read_statements(spark, tables, "scoring_statements"), names), "scoring-features")
    train_default_model(spark, tables, scoring)
    root = f"{output_root(spark, tables)}/default_scoring"
    model = PipelineModel.load(f"{latest_version(spark, root + '/model')}/pipeline")
    predictions = default_probabilities(model, scoring)
    folder = publish(spark, f"{root}/predictions", lambda to: csv.write_csv(predictions, f"{to}/predictions_csv"))
    layout = T.StructType([T.StructField(KEY, T.StringType()), T.StructField("prediction", T.DoubleType())])
    return csv.read_csv_typed(spark, f"{folder}/predictions_csv", layout)
