"""Models learned from the history with Spark MLlib: cuisine from ingredients, health score from
nutrients, and diet clusters of users.

Fitting is distributed (MLlib aggregates sufficient statistics per partition). Each model is
checked against the trivial baseline on a validation slice of the training rows, and the
baseline is used when the model does not beat it, so a model never does worse than guessing.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.keys import lowered_trimmed
from platewise.functions.numbers import score_value



def _held_out():
    """Every tenth reply (response_id % 10 = 0) is held out for evaluation."""
    return F.col("response_id") % 10 == 0


def _validation():
    """A tenth of the training rows, used to choose between the model and the baseline."""
    return F.col("response_id") % 10 == 1

FEATURES = ("calories", "protein", "carbs", "fat")
# A model replaces its baseline only when it is better on the validation rows by at least this
# much (absolute accuracy, relative error) and by two standard errors of that estimate, so
# noise in a small validation slice never selects it.
MIN_GAIN = 0.01


def cuisine_examples(accepted: DataFrame) -> DataFrame:
    """Accepted analyses with a cuisine and ingredients, ingredients normalised."""
    items = F.filter(F.transform(F.col("ingredients"), lowered_trimmed), lambda t: t != "")
    return accepted.filter(
        F.col("cuisine").isNotNull() & (F.col("cuisine") != "") & (F.size("ingredients") >= 1)
    ).select("response_id", F.col("cuisine").alias("actual"), items.alias("items"))


def _cuisine_model(train: DataFrame):
    return Pipeline(
        stages=[
            StringIndexer(inputCol="actual", outputCol="label", handleInvalid="keep"),
            CountVectorizer(inputCol="items", outputCol="features", minDF=2.0),
            NaiveBayes(smoothing=1.0, modelType="multinomial"),
        ]
    ).fit(train)


def _most_frequent(df: DataFrame, col: str) -> str:
    return df.groupBy(col).count().orderBy(F.desc("count"), F.asc(col)).first()[col]


def _accuracy(df: DataFrame, predicted) -> float:
    return df.select(F.avg(F.when(F.col("actual") == predicted, 1.0).otherwise(0.0))).first()[0] or 0.0


def cuisine_from_ingredients(accepted: DataFrame) -> DataFrame:
    """Multinomial naive Bayes over ingredient counts, trained on all but every tenth reply,
    with the most frequent cuisine as the fallback model."""
    ex = cuisine_examples(accepted)
    train, held = ex.filter(~_held_out()), ex.filter(_held_out())
    fit_part, check_part = train.filter(~_validation()), train.filter(_validation())
    majority = _most_frequent(train, "actual")
    use_model = False
    if check_part.limit(1).count() and fit_part.limit(1).count():
        trial = _cuisine_model(fit_part)
        labels = trial.stages[0].labels
        scored = IndexToString(inputCol="prediction", outputCol="guess", labels=labels).transform(
            trial.transform(check_part)
        )
        baseline = _accuracy(check_part, F.lit(_most_frequent(fit_part, "actual")))
        n = check_part.count()
        margin = max(MIN_GAIN, 2 * math.sqrt(max(baseline * (1 - baseline), 0.01) / n))
        use_model = _accuracy(scored, F.col("guess")) >= baseline + margin
    if use_model:
        model = _cuisine_model(train)
        labels = model.stages[0].labels
        out = IndexToString(inputCol="prediction", outputCol="predicted_cuisine", labels=labels).transform(
            model.transform(held)
        )
        return out.select("response_id", "actual", "predicted_cuisine")
    return held.select("response_id", "actual", F.lit(majority).alias("predicted_cuisine"))


def score_examples(history: DataFrame, flat: DataFrame) -> DataFrame:
    """Flat nutrient amounts with the stored score as label, where it reads as a number in
    [0, 10]."""
    score = score_value(F.col("health_score"))
    labelled = history.filter(F.col("health_score").isNotNull() & score.isNotNull()).select(
        "user_id", "seq", "response_id", score.alias("actual")
    ).filter((F.col("actual") >= 0) & (F.col("actual") <= 10))
    return labelled.join(flat.select("user_id", "seq", *FEATURES), ["user_id", "seq"])


def _regression(train: DataFrame):
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="actual", regParam=0.1, elasticNetParam=0.0),
        ]
    ).fit(train)


def _rmse(df: DataFrame, predicted) -> float:
    return df.select(F.sqrt(F.avg((F.col("actual") - predicted) ** 2))).first()[0] or 0.0


def health_score_model(history: DataFrame, flat: DataFrame) -> DataFrame:
    """Ridge regression of the health score on the four amounts, trained on all but every tenth
    reply, with the training mean as the fallback model."""
    ex = score_examples(history, flat)
    train, held = ex.filter(~_held_out()), ex.filter(_held_out())
    fit_part, check_part = train.filter(~_validation()), train.filter(_validation())
    mean = train.select(F.avg("actual")).first()[0]
    use_model = False
    if check_part.limit(1).count() and fit_part.limit(2).count() > 1:
        trial = _regression(fit_part)
        fit_mean = fit_part.select(F.avg("actual")).first()[0]
        baseline = _rmse(check_part, F.lit(fit_mean))
        margin = max(MIN_GAIN, math.sqrt(2 / check_part.count()))
        use_model = _rmse(trial.transform(check_part), F.col("prediction")) <= baseline * (1 - margin)
    if use_model:
        out = _regression(train).transform(held)
        return out.select("response_id", "actual", F.col("prediction").alias("predicted"))
    return held.select("response_id", "actual", F.lit(mean).cast("double").alias("predicted"))


def user_diet_clusters(flat: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """Cluster users by the energy shares of protein, carbs and fat in their average meal
    (4, 4 and 9 kcal per gram) with k-means, and name each cluster by the macro its centre
    holds most above the overall mean."""
    per_user = flat.groupBy("user_id").agg(
        F.count("*").alias("analyses"), *[F.avg(c).alias(c) for c in ("protein", "carbs", "fat")]
    )
    energy = F.col("protein") * 4 + F.col("carbs") * 4 + F.col("fat") * 9
    shares = per_user.filter(energy > 0).select(
        "user_id",
        "analyses",
        (F.col("protein") * 4 / energy).alias("protein_share"),
        (F.col("carbs") * 4 / energy).alias("carbs_share"),
        (F.col("fat") * 9 / energy).alias("fat_share"),
    )
    cols = ["protein_share", "carbs_share", "fat_share"]
    vec = VectorAssembler(inputCols=cols, outputCol="features").transform(shares)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vec)
    clustered = model.transform(vec)
    centres = clustered.groupBy("cluster").agg(*[F.avg(c).alias(f"c_{c}") for c in cols])
    lift = [F.col(f"c_{c}") - shares.select(F.avg(c)).scalar() for c in cols]
    best = F.greatest(*lift)
    label = (
        F.when(lift[0] == best, F.lit("high_protein"))
        .when(lift[1] == best, F.lit("high_carb"))
        .otherwise(F.lit("high_fat"))
    )
    named = centres.select("cluster", label.alias("diet_type"))
    return clustered.join(named, "cluster").select(
        "user_id", F.col("cluster").cast("bigint").alias("cluster"), "diet_type", "analyses", *cols
    )
