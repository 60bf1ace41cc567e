"""Training data and models for wafer-level predictions.

Everything runs on Spark: extracts are filters over the wafer table, splits use
:mod:`probelake.functions.sampling`, the forests and the linear model are MLlib
estimators, and metrics are computed from confusion counts in one aggregate.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probelake.functions.sampling import kth_smallest, quotas_floor_or_ceil, uniform_key
from probelake.functions.timeparts import shift_days, utc_timestamp
from probelake.sources.schemas import WAFER_KEY

# Model inputs, in the order the scoring requests carry them.
FEATURES = (
    "wafer_yield",
    "edge_die_yield",
    "center_die_yield",
    "parametric_mean_IDDQ",
    "parametric_std_IDDQ",
    "parametric_mean_VTH",
    "parametric_std_VTH",
    "quadrant_q1_yield",
    "quadrant_q2_yield",
    "quadrant_q3_yield",
    "quadrant_q4_yield",
)
PASS_THRESHOLD = 0.85
# Forest settings: 100 trees of depth 10, seed 42. Every feature is a split
# candidate at every node, so trees differ by their bootstrap samples only; with
# a few dozen wafers a decisive feature is then found by every tree.
FOREST = {"numTrees": 100, "maxDepth": 10, "seed": 42, "featureSubsetStrategy": "all"}


def training_extract(
    wafers: DataFrame, device: str | None = "DX7100", as_of: str = "2026-06-02", days: int = 90
) -> DataFrame:
    """Wafers of ``device`` (None: of all) whose UTC test date is at most ``days`` before ``as_of`` (later dates kept).

    The day difference is applied as a timestamp lower bound (UTC midnight of
    ``as_of - days``), which a stored table can use for pruning.
    """
    start = shift_days(utc_timestamp(as_of), -days)
    return wafers.where(_of_device(device) & (F.col("last_test_timestamp") >= start))


def _of_device(device: str | None) -> Column:
    return F.lit(True) if device is None else F.col("device") == device


def extract_from_die(die: DataFrame, device: str | None = "DX7100", as_of: str = "2026-06-02", days: int = 90) -> DataFrame:
    """:func:`training_extract` computed from die rows, touching only the wafers it can keep.

    A wafer row of ``device`` is kept when its latest test is recent enough, so
    it has at least one die row of that device in the window. Those wafers are
    found with a filter the scan can push down, and only their rows (all
    devices, all times, so extents stay exact) go through the feature aggregate.
    """
    from probelake.operators.features import wafer_features

    start = shift_days(utc_timestamp(as_of), -days)
    recent = die.where(_of_device(device) & (F.col("test_timestamp") >= start)).select(
        "lot_id", "wafer_id"
    ).distinct()
    rows = die.join(recent, ["lot_id", "wafer_id"], "left_semi")
    return training_extract(wafer_features(rows), device, as_of, days)


def feature_array(cols=FEATURES) -> F.Column:
    return F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols])


def training_matrix(extract: DataFrame, cols=FEATURES, threshold: float = PASS_THRESHOLD) -> DataFrame:
    """Ordered feature array (NULL as 0) and the pass label ``wafer_yield > threshold``.

    The label derives from the first feature; that is the established labelling
    and is kept as is.
    """
    return extract.select(
        *WAFER_KEY,
        feature_array(cols).alias("features"),
        (F.col("wafer_yield") > threshold).cast("int").alias("label"),
    )


def stratified_split(matrix: DataFrame, test_share: float = 0.2, seed: int = 42, label: str = "label") -> DataFrame:
    """Train/test assignment keeping label shares; ``ceil(test_share * n)`` rows go to test."""
    keyed = matrix.withColumn("_u", uniform_key(seed, *WAFER_KEY))
    counts = keyed.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    quotas = quotas_floor_or_ceil(counts, [label], test_share).withColumn("cut", F.lit("test"))
    cuts = kth_smallest(keyed, [label], "_u", quotas)
    return keyed.join(cuts, label, "left").select(
        *WAFER_KEY,
        label,
        F.when(F.col("cut_value").isNotNull() & (F.col("_u") <= F.col("cut_value")), F.lit("test"))
        .otherwise(F.lit("train"))
        .alias("split"),
    )


def three_way_split(
    wafers: DataFrame, strata=("device", "majority_bin"), share: float = 0.15, seed: int = 42
) -> DataFrame:
    """Train/validation/test per stratum: validation and test each ``round(share * n)``, train the rest."""
    from fractions import Fraction

    strata = list(strata)
    fr = Fraction(str(share))
    keyed = wafers.withColumn("_u", uniform_key(seed, *WAFER_KEY))
    counts = keyed.groupBy(*strata).agg(F.count(F.lit(1)).alias("n"))
    each = F.expr(f"(n * {fr.numerator} * 2 + {fr.denominator}) div ({fr.denominator} * 2)")
    cuts = counts.select(*strata, "n", each.alias("_each")).select(
        *strata,
        "n",
        F.explode(
            F.array(
                F.struct(F.lit("validation").alias("cut"), F.col("_each").alias("k")),
                F.struct(F.lit("test").alias("cut"), (2 * F.col("_each")).alias("k")),
            )
        ).alias("c"),
    ).select(*strata, "n", "c.cut", "c.k")
    found = kth_smallest(keyed, strata, "_u", cuts)
    pivot = found.groupBy(*strata).agg(
        F.max(F.when(F.col("cut") == "validation", F.col("cut_value"))).alias("_v"),
        F.max(F.when(F.col("cut") == "test", F.col("cut_value"))).alias("_t"),
    )
    joined = keyed.join(pivot, strata, "left")
    split = (
        F.when(F.col("_v").isNotNull() & (F.col("_u") <= F.col("_v")), F.lit("validation"))
        .when(F.col("_t").isNotNull() & (F.col("_u") <= F.col("_t")), F.lit("test"))
        .otherwise(F.lit("train"))
    )
    return joined.select(*[c for c in wafers.columns], split.alias("split"))


def time_split(wafers: DataFrame, train_months=range(1, 10), validation_months=(10, 11)) -> DataFrame:
    """Train/validation/test by the UTC month of each wafer's last test (months 1-9, 10-11, 12 by default)."""
    from probelake.functions.timeparts import utc_date

    month = F.month(utc_date("last_test_timestamp"))
    split = (
        F.when(month.isin(list(train_months)), F.lit("train"))
        .when(month.isin(list(validation_months)), F.lit("validation"))
        .otherwise(F.lit("test"))
    )
    return wafers.withColumn("split", split)


def split_by_period(wafers: DataFrame, year_start: str, month_days: int) -> DataFrame:
    """Train/validation/test by the test time of each wafer, in a year of twelve months of ``month_days`` days.

    Months 1 to 9 train, 10 and 11 validate, 12 tests. Times outside the year
    count as its first or last month.
    """
    start = F.unix_micros(utc_timestamp(year_start))
    month = F.floor((F.unix_micros("last_test_timestamp") - start) / (month_days * 86_400_000_000)) + 1
    period = F.least(F.greatest(month, F.lit(1)), F.lit(12)).cast("int")
    split = F.when(period <= 9, F.lit("train")).when(period <= 11, F.lit("validation")).otherwise(F.lit("test"))
    return wafers.select(*WAFER_KEY, "last_test_timestamp", period.alias("period_month"), split.alias("split"))


SPLIT_BY_PERIOD_SQL = """
WITH w AS (
  SELECT lot_id, wafer_id, device, max(test_timestamp) AS last_test_timestamp FROM die_results GROUP BY ALL
), m AS (
  SELECT *, CAST(least(12, greatest(1, 1 + floor(
    (epoch_us(last_test_timestamp) - epoch_us(TIMESTAMP '2026-02-02')) / 864000000000.0))) AS INTEGER) AS period_month
  FROM w
)
SELECT *, CASE WHEN period_month <= 9 THEN 'train' WHEN period_month <= 11 THEN 'validation' ELSE 'test' END AS split
FROM m
"""


def fit_forest(train: DataFrame, num_classes: int = 2, **params) -> PipelineModel:
    """A random forest classifier on ``features`` (array) and ``label``, wrapped in a pipeline."""
    settings = dict(FOREST)
    settings.update(params)
    forest = RandomForestClassifier(featuresCol="fv", labelCol="label", **settings)
    data = train.withColumn("fv", array_to_vector("features")).withColumn(
        "label",
        F.col("label").cast("double").alias(
            "label", metadata={"ml_attr": {"type": "nominal", "num_vals": num_classes, "name": "label"}}
        ),
    )
    return Pipeline(stages=[forest]).fit(data)


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``prediction`` (double) and ``probability`` of class 1 to rows with a ``features`` array."""
    scored = model.transform(df.withColumn("fv", array_to_vector("features")))
    probs = vector_to_array("probability")
    return scored.withColumn("probability", F.when(F.size(probs) > 1, probs[1]).otherwise(F.lit(0.0))).drop(
        "fv", "rawPrediction"
    )


def binary_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows, accuracy and positive-class F1 from confusion counts; F1 NULL with no positives at all."""
    y = F.col(label).cast("double") == 1.0
    p = F.col(prediction).cast("double") == 1.0
    c = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(y == p).alias("correct"),
        F.count_if(y & p).alias("tp"),
        F.count_if(~y & p).alias("fp"),
        F.count_if(y & ~p).alias("fn"),
    )
    f1 = F.try_divide((2 * F.col("tp")).cast("double"), (2 * F.col("tp") + F.col("fp") + F.col("fn")).cast("double"))
    return c.select(
        F.col("rows").cast("long"),
        F.try_divide(F.col("correct").cast("double"), F.col("rows").cast("double")).alias("accuracy"),
        f1.alias("f1"),
    )


def feature_importance(model: PipelineModel, spark, names=FEATURES) -> DataFrame:
    """The forest's normalised impurity importances, ranked (ties by name)."""
    from pyspark.sql import Window

    forest = model.stages[-1]
    values = forest.featureImportances.toArray().tolist()
    total = sum(values) or 1.0
    rows = [(n, float(v / total)) for n, v in zip(names, values)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature"))
    return df.withColumn("rank", F.row_number().over(w))


REGRESSORS = FEATURES[1:]


def yield_regression(wafers: DataFrame):
    """Ordinary least squares of ``wafer_yield`` on the other ten features (NULL as 0), with intercept.

    Returns the fitted model and a DataFrame of ``(term, coefficient)`` plus the
    training R squared as term ``r2``.
    """
    data = wafers.select(
        array_to_vector(feature_array(REGRESSORS)).alias("fv"), F.col("wafer_yield").cast("double").alias("y")
    )
    model = LinearRegression(
        featuresCol="fv", labelCol="y", regParam=0.0, elasticNetParam=0.0, fitIntercept=True,
        standardization=False, solver="normal",
    ).fit(data)
    terms = [("intercept", float(model.intercept))]
    terms += [(n, float(c)) for n, c in zip(REGRESSORS, model.coefficients.toArray().tolist())]
    terms.append(("r2", float(model.summary.r2)))
    spark = wafers.sparkSession
    return model, spark.createDataFrame(terms, "term string, coefficient double")
