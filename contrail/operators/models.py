"""Models of lateness from schedule features, trained on earlier months and tested on a later one.

Features known before departure: airline, origin, destination and weekday
(one-hot encoded), scheduled departure and arrival hours and distance.
Training and scoring are Spark ML pipelines, so they run distributed on the
same partitions as the data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.clock import clock_hours, clock_minutes, wrap_signed_minutes
from contrail.operators.features import late_flag

CATEGORICAL = ["AIRLINE_ID", "ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID", "DAY_OF_WEEK"]
NUMERIC = ["dep_hours", "arr_hours", "distance", "distance_missing"]
#: Training reads its rows many times; a task reads about this many at once, however large the files are.
TASK_ROWS = 250_000


def schedule_features(flights: DataFrame) -> DataFrame:
    """Numeric schedule columns: hours of the scheduled times, distance (0 and a flag when missing)."""
    return flights.withColumns(
        {
            "dep_hours": F.coalesce(clock_hours("CRS_DEP_TIME").cast("double"), F.lit(0.0)),
            "arr_hours": F.coalesce(clock_hours("CRS_ARR_TIME").cast("double"), F.lit(0.0)),
            "distance": F.coalesce(F.col("DISTANCE"), F.lit(0.0)),
            "distance_missing": F.col("DISTANCE").isNull().cast("double"),
        }
    )


def _encoder_stages(categorical: list[str] = CATEGORICAL):
    """Index and one-hot encode the categorical columns, then assemble them with the numeric ones."""
    return [
        StringIndexer(
            inputCols=categorical,
            outputCols=[f"{c}_idx" for c in categorical],
            handleInvalid="keep",
            stringOrderType="alphabetAsc",
        ),
        OneHotEncoder(
            inputCols=[f"{c}_idx" for c in categorical],
            outputCols=[f"{c}_vec" for c in categorical],
            handleInvalid="keep",
        ),
        VectorAssembler(
            inputCols=[f"{c}_vec" for c in categorical] + NUMERIC, outputCol="features", handleInvalid="keep"
        ),
    ]


def _split(df: DataFrame, train_months, test_months) -> tuple[DataFrame, DataFrame]:
    train = df.where(F.col("MONTH").isin(*train_months))
    test = df.where(F.col("MONTH").isin(*test_months))
    return train, test


def _training_rows(rows: DataFrame) -> tuple[DataFrame, int]:
    """The rows, cached in partitions of about ``TASK_ROWS``, and their number."""
    n = rows.count()
    parts = max(rows.sparkSession.sparkContext.defaultParallelism, -(-n // TASK_ROWS))
    return rows.repartition(parts).cache(), n


def late_classifier(flights: DataFrame, train_months=(4, 5), test_months=(6,)) -> DataFrame:
    """Logistic regression of the late flag; one row of train/test sizes, test AUC and base rate."""
    spark = flights.sparkSession
    data = schedule_features(late_flag(flights)).where(F.col("late").isNotNull())
    data = data.select("MONTH", *CATEGORICAL, *NUMERIC, F.col("late").cast("double").alias("label"))
    train, test = _split(data, train_months, test_months)
    train, n_train = _training_rows(train)
    pipeline = Pipeline(stages=_encoder_stages() + [LogisticRegression(maxIter=50, regParam=0.001)])
    model = pipeline.fit(train)
    scored = model.transform(test).select("label", "rawPrediction").cache()
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC", rawPredictionCol="rawPrediction").evaluate(scored)
    sizes = scored.agg(F.count(F.lit(1)).alias("n_test"), F.avg("label").alias("base_rate")).first()
    train.unpersist()
    scored.unpersist()
    return spark.createDataFrame(
        [(n_train, sizes["n_test"], float(auc), sizes["base_rate"])],
        "n_train bigint, n_test bigint, auc double, base_rate double",
    )


def arrival_delay_regression(
    flights: DataFrame,
    train_months=(4, 5),
    test_months=(6,),
    reg_params=(1.0, 10.0, 30.0, 100.0),
) -> DataFrame:
    """Ridge regression of arrival delay minutes; test RMSE next to that of the training mean.

    Delays are noisy and heavy-tailed, and most of what schedules explain is
    additive (airline, airports, hour of day), so a regularised linear model
    on one-hot features generalises to a new month better than deep trees.
    The regularisation strength is chosen on time order within the training
    months (fit on the earlier ones, score on the last), then the model is
    refit on all training months.
    """
    spark = flights.sparkSession
    d = wrap_signed_minutes(clock_minutes("ARR_TIME") - clock_minutes("CRS_ARR_TIME"))
    data = schedule_features(flights.withColumn("label", d.cast("double"))).where(
        F.col("label").isNotNull() & F.col("MONTH").isNotNull()
    )
    hour = lambda name, t: F.floor(F.col(t) / 100).cast("int").alias(name)
    data = data.select("MONTH", *CATEGORICAL, *NUMERIC, hour("dep_hour", "CRS_DEP_TIME"), hour("arr_hour", "CRS_ARR_TIME"), "label")
    train, test = _split(data, train_months, test_months)
    train, n_train = _training_rows(train)
    mean = train.agg(F.avg("label")).first()[0]

    def ridge(reg: float) -> Pipeline:
        return Pipeline(
            stages=_encoder_stages(CATEGORICAL + ["dep_hour", "arr_hour"])
            + [LinearRegression(maxIter=100, regParam=reg, elasticNetParam=0.0)]
        )

    reg = reg_params[0]
    if len(train_months) > 1 and len(reg_params) > 1:
        fit_part, check_part = _split(train, train_months[:-1], train_months[-1:])
        scorer = RegressionEvaluator(metricName="rmse")
        scores = {r: scorer.evaluate(ridge(r).fit(fit_part).transform(check_part)) for r in reg_params}
        reg = min(scores, key=scores.get)
    model = ridge(reg).fit(train)
    scored = model.transform(test).select("label", "prediction").cache()
    rmse = RegressionEvaluator(metricName="rmse").evaluate(scored)
    baseline = scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(F.pow(F.col("label") - F.lit(mean if mean is not None else 0.0), 2))).alias("rmse_mean"),
    ).first()
    train.unpersist()
    scored.unpersist()
    return spark.createDataFrame(
        [(n_train, baseline["n_test"], float(rmse), baseline["rmse_mean"])],
        "n_train bigint, n_test bigint, rmse double, rmse_mean double",
    )
