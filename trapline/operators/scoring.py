"""Win-probability scoring behind one interface, and stand-in models.

The betting system scores every runner with a base classifier and a second
"calibrated" classifier over the same features; its trained models are not
available, so scoring is pluggable.  A model is anything with
``score(frame, output) -> frame``:

* ``LinearLogit``: fixed weights as one Spark expression (JVM-side, inside
  whole-stage code generation) -- the default base and calibrated models;
* ``MLlibScorer``: a fitted MLlib ``PipelineModel``/``Model``;
* ``PandasScorer``: a user's numpy/pandas function, fed in Arrow batches
  through ``predict_batch_udf``.

A model that names a feature the frame lacks raises, rather than silently
scoring nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trapline.operators.features import NUMERIC_FEATURES


def _require(frame: DataFrame, names) -> None:
    missing = [n for n in names if n not in frame.columns]
    if missing:
        raise ValueError(f"feature frame lacks model inputs: {missing}")


@dataclass(frozen=True)
class LinearLogit:
    """p = sigmoid(intercept + sum(w * x)), a missing input counting as ``fill``."""
    weights: dict
    intercept: float = 0.0
    fill: float = 0.0

    def score(self, frame: DataFrame, output: str) -> DataFrame:
        _require(frame, self.weights)
        z = F.lit(self.intercept)
        for name, w in self.weights.items():
            z = z + F.lit(w) * F.coalesce(F.col(name).cast("double"), F.lit(self.fill))
        return frame.withColumn(output, F.lit(1.0) / (F.lit(1.0) + F.exp(-z)))


# Stand-in base model: the market's implied probability drives it, with a
# small box and field-shape adjustment.  Not the betting system's model.
BASE_MODEL = LinearLogit(
    weights={"runner_implied_prob": 6.0, "box_position_score": 0.8,
             "favorite_dominance": -0.5, "num_competitive": -0.05, "longshot": -0.3},
    intercept=-3.2)

# Stand-in calibrated model: a second classifier on the same features (it does
# not read the base probability), flatter in the implied probability.
CALIBRATED_MODEL = LinearLogit(
    weights={"runner_implied_prob": 5.0, "runner_log_odds": -0.2, "box_position_score": 0.5,
             "odds_cv": -0.3, "weak_favorite": 0.1},
    intercept=-2.6)


@dataclass(frozen=True)
class MLlibScorer:
    """A fitted MLlib model whose ``probability`` vector's second entry is the
    win probability; ``prepare`` turns the feature frame into its input."""
    model: object
    prepare: object = None

    def score(self, frame: DataFrame, output: str) -> DataFrame:
        from pyspark.ml.functions import vector_to_array
        f = self.prepare(frame) if self.prepare is not None else frame
        out = self.model.transform(f)
        return out.withColumn(output, vector_to_array("probability")[1]).drop(
            "features", "rawPrediction", "probability", "prediction")


@dataclass(frozen=True)
class PandasScorer:
    """A user function ``predict(ndarray[n, k]) -> ndarray[n]`` applied to
    Arrow batches of the named features (NULL inputs become ``fill``)."""
    make_predict: object
    features: tuple
    batch_size: int = 4096
    fill: float = 0.0
    extras: dict = field(default_factory=dict)

    def score(self, frame: DataFrame, output: str) -> DataFrame:
        from pyspark.ml.functions import predict_batch_udf
        _require(frame, self.features)
        udf = predict_batch_udf(self.make_predict, return_type=T.DoubleType(),
                                batch_size=self.batch_size,
                                input_tensor_shapes=[[len(self.features)]])
        cols = [F.coalesce(F.col(c).cast("double"), F.lit(self.fill)) for c in self.features]
        return frame.withColumn(output, udf(F.array(*cols)))


def logistic_predict_fn(weights: tuple, intercept: float):
    """``make_predict`` for ``PandasScorer``: a logistic model in numpy.  The
    closure is shipped to executors and built once per Python worker."""
    def make():
        import numpy as np
        w = np.asarray(weights, dtype="float64")

        def predict(x):
            z = intercept + x @ w
            return 1.0 / (1.0 + np.exp(-z))
        return predict
    return make


# ---- stand-in model training ---------------------------------------------------
MODEL_INPUTS = NUMERIC_FEATURES + ["market_share", "log_market_share", "unpriced", "withdrawn"]


def model_frame(features: DataFrame, prices: DataFrame) -> DataFrame:
    """Model inputs: numeric features, the race-normalised implied probability
    (the market's own view), and unpriced / withdrawn indicators."""
    w = Window.partitionBy("market_id")
    st = prices.select("market_id", "selection_id", "runner_status")
    f = features.join(st, ["market_id", "selection_id"], "left")
    share = F.col("runner_implied_prob") / F.sum("runner_implied_prob").over(w)
    f = f.withColumn("market_share", share)
    return f.select(
        "*",
        F.log(F.coalesce(F.col("market_share"), F.lit(0.005))).alias("log_market_share"),
        F.when(F.col("odds").isNull(), 1.0).otherwise(0.0).alias("unpriced"),
        F.when(F.col("runner_status") == "REMOVED", 1.0).otherwise(0.0).alias("withdrawn"),
    )


def _assembled(frame: DataFrame) -> DataFrame:
    from pyspark.ml.feature import VectorAssembler
    filled = frame.fillna(0.0, subset=MODEL_INPUTS)
    return VectorAssembler(inputCols=MODEL_INPUTS, outputCol="features",
                           handleInvalid="keep").transform(filled)


def labelled(frame: DataFrame, winners: DataFrame, facts: DataFrame) -> DataFrame:
    """Runners of races with a result, labelled 1.0 for the winner."""
    w = winners.select("market_id", "winner_selection_id")
    t = facts.select("market_id", "race_time")
    return frame.join(w, "market_id").join(t, "market_id", "left").withColumn(
        "label", (F.col("selection_id") == F.col("winner_selection_id")).cast("double"))


def train_win_model(rows: DataFrame, split_time: dt.datetime, reg: float = 0.001) -> DataFrame:
    """Fit a logistic regression on races before ``split_time`` and score the
    later ones, normalising probabilities within each race.

    The training set is checkpointed to the shared checkpoint folder and kept
    in memory for the iterative fit: iterations read it rather than
    recomputing the pipeline, and a lost executor recomputes from the
    checkpoint.
    """
    from pyspark.ml.classification import LogisticRegression
    split = F.lit(split_time).cast("timestamp")
    train = _assembled(rows.filter(F.col("race_time") < split)).select(
        "features", "label").checkpoint().persist(StorageLevel.MEMORY_AND_DISK)
    model = LogisticRegression(regParam=reg, elasticNetParam=0.0, maxIter=100,
                               standardization=True).fit(train)
    train.unpersist()
    test = _assembled(rows.filter(F.col("race_time") >= split))
    scored = MLlibScorer(model).score(test, "raw_prob")
    total = F.sum("raw_prob").over(Window.partitionBy("market_id"))
    return scored.select("market_id", "selection_id",
                         F.when(total > 0, F.col("raw_prob") / total)
                         .otherwise(F.col("raw_prob")).alias("win_prob"))


# ---- the pair of non-linear models --------------------------------------------
CATEGORIES = ["venue_abbr", "race_category"]
PAIR = {"base_prob": "base", "calibrated_prob": "calibrator"}


def later_races_start(races: DataFrame, share: float = 0.8) -> dt.datetime | None:
    """The start of the first race after the earliest ``share`` of ``races``.

    Races are counted by day first, so only the races of one day are put in
    order.  Without races there is no such time."""
    timed = races.select("race_time").where("race_time is not null").withColumn("day", F.to_date("race_time"))
    days = timed.groupBy("day").count().orderBy("day").collect()  # one row per racing day
    skip = int(share * sum(d["count"] for d in days) + 1e-9)
    for d in days:
        if skip < d["count"]:
            return timed.where(F.col("day") == d["day"]).orderBy("race_time").offset(skip).first()["race_time"]
        skip -= d["count"]
    return None


def train_model_pair(rows: DataFrame, split_time: dt.datetime, path: str, seed: int = 1) -> None:
    """Fit the base model (a random forest) and the calibrator (boosted trees) on
    the same races, those before ``split_time``, and save both under ``path``.

    Venue and grade are categories.  One that training has not seen counts as
    a category of its own.  Trees see summaries of the rows, never all of them
    in one place."""
    from pyspark.ml import Pipeline, PipelineModel
    from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
    from pyspark.ml.feature import StringIndexer, VectorAssembler
    indexed = [f"{c}_index" for c in CATEGORIES]
    prepare = Pipeline(stages=[
        StringIndexer(inputCols=CATEGORIES, outputCols=indexed, handleInvalid="keep"),
        VectorAssembler(inputCols=[*MODEL_INPUTS, *indexed], outputCol="features")])
    train = _without_nulls(rows).where(F.col("race_time") < F.lit(split_time)).select("label", *CATEGORIES, *MODEL_INPUTS) \
        .checkpoint()
    ready = prepare.fit(train)
    prepared = ready.transform(train).select("features", "label").persist(StorageLevel.MEMORY_AND_DISK)
    bins = max(64, *(len(labels) + 1 for labels in ready.stages[0].labelsArray))
    models = {
        "base": RandomForestClassifier(numTrees=60, maxDepth=6, minInstancesPerNode=20, maxBins=bins, seed=seed),
        "calibrator": GBTClassifier(maxIter=30, maxDepth=3, stepSize=0.1, minInstancesPerNode=20, maxBins=bins, seed=seed)}
    for name, model in models.items():
        PipelineModel([*ready.stages, model.fit(prepared)]).write().overwrite().save(f"{path}/{name}")
    prepared.unpersist()


def _without_nulls(rows: DataFrame) -> DataFrame:
    return rows.fillna(0.0, subset=MODEL_INPUTS).fillna("", subset=CATEGORIES)


def score_model_pair(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` with the probabilities of both saved models."""
    from pyspark.ml import PipelineModel
    scored = _without_nulls(rows)
    for output, name in PAIR.items():
        scored = MLlibScorer(PipelineModel.load(f"{path}/{name}")).score(scored, output) \
            .drop(*[f"{c}_index" for c in CATEGORIES])
    return scored


def fit_calibrator(rows: DataFrame, split_time: dt.datetime) -> DataFrame:
    """Isotonic (monotone non-decreasing) map from base probability to the
    observed win rate, fitted on races before ``split_time`` and applied to
    later runners.  MLlib pools adjacent violators per partition before a
    final merge, so the fit is distributed."""
    from pyspark.ml.regression import IsotonicRegression
    split = F.lit(split_time).cast("timestamp")
    r = rows.select("market_id", "selection_id", "race_time",
                    F.col("base").alias("x"), F.col("won").cast("double").alias("label"))
    train = r.filter(F.col("race_time") < split).select("x", "label").checkpoint().persist(
        StorageLevel.MEMORY_AND_DISK)
    model = IsotonicRegression(featuresCol="x", labelCol="label", isotonic=True).fit(train)
    train.unpersist()
    later = r.filter(F.col("race_time") >= split)
    return model.transform(later).select(
        "market_id", "selection_id",
        F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(1.0)).alias("calibrated"))


def approx_odds_quantiles(prices: DataFrame, grades: DataFrame, accuracy: int = 10000
                          ) -> DataFrame:
    """Quartiles of decision-time odds per grade from a mergeable quantile
    summary (relative rank error 1/accuracy)."""
    p = prices.filter(F.col("odds").isNotNull()).join(grades, "market_id")
    q = F.percentile_approx("odds", [0.25, 0.5, 0.75], accuracy)
    return p.groupBy("race_grade").agg(q.alias("q")).select(
        "race_grade", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
        F.col("q")[2].alias("q75"))


def approx_distinct_runners(runners: DataFrame, calendar: DataFrame, lg_k: int = 12
                            ) -> DataFrame:
    """Distinct dogs per venue and day from HLL sketches (about 1.6% standard
    error at lg_k 12; exact for small groups, where the sketch still lists
    every hashed value).  Sketches merge, so partial aggregation ships one
    sketch per group per task."""
    r = runners.join(calendar.select("market_id", "race_date"), "market_id", "left")
    return r.groupBy("venue", "race_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("selection_id", lg_k)).alias("distinct_runners"))
