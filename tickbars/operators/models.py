"""Forecasting and clustering on bar features with Spark ML.

Features come from bars (one row per symbol and window), built with window
functions over a symbol's bars; a symbol has at most one bar per window, so
those groups are bounded by the time span, not the tick count. Training and
scoring run as distributed Spark ML jobs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.operators.analytics import minute_bars
from tickbars.operators.bars import window_bars
from tickbars.operators.ranking import ensure_checkpoint_dir


def _stored(features: DataFrame) -> DataFrame:
    """Features are a row per bar; keep them, so that each pass of training does not decode the ticks again."""
    ensure_checkpoint_dir(features.sparkSession)
    return features.checkpoint()


def _time_split(data: DataFrame, train_share: float) -> tuple[DataFrame, DataFrame]:
    """Train on the earliest bars with a known outcome; score later ones, and all whose outcome is still open."""
    known = data.where(F.col("label").isNotNull())
    cut = known.agg(F.percentile_approx(F.unix_micros("window_start"), train_share, 10_000)).first()[0]
    late = F.unix_micros("window_start") > F.lit(cut)
    return known.where(~late), data.where(F.coalesce(late, F.lit(True)) | F.col("label").isNull())


def _at(column: Column, steps: int, seconds: int) -> Column:
    """A column's value in the symbol's bar ``steps`` bars later (earlier if negative); null if there is none."""
    number = F.floor(F.unix_seconds("window_start") / seconds)
    return F.max(column).over(Window.partitionBy("symbol").orderBy(number).rangeBetween(steps, steps))


def _relative_deviation() -> Column:
    """A bar's price deviation as a share of its mean price; null where that mean is zero."""
    return F.try_divide(F.col("price_stddev"), F.col("mean_price"))


def spike_features(ticks: DataFrame, threshold: float = 2.0, lags: int = 3) -> DataFrame:
    """Per symbol and minute: recent bar features, and whether the next minute's bar spikes (null if unknown)."""
    bars = minute_bars(ticks, watermark=None)
    change = F.abs("change_pct")
    return bars.select(
        "symbol", "window_start",
        *[F.coalesce(_at(change, -i, 60), F.lit(0.0)).alias(f"abs_change_{i}") for i in range(lags)],
        F.coalesce(_relative_deviation(), F.lit(0.0)).alias("rel_spread"),
        F.log1p("tick_count").alias("log_ticks"),
        (_at(change, 1, 60) > threshold).cast("double").alias("label"),
    )


def spike_forecast(ticks: DataFrame, threshold: float = 2.0, train_share: float = 0.7) -> DataFrame:
    """Logistic model of "the next one-minute bar is a spike", scored on later minutes and each newest bar.

    Spikes are rare, so both classes weigh the same in training. While the
    history holds only one of them, the forecast is the smoothed share of spikes.
    Output: symbol, window_start (the bar the prediction is made at), label
    (null while unknown), probability of a spike, and the predicted class.
    """
    data = _stored(spike_features(ticks, threshold))
    inputs = [c for c in data.columns if c not in ("symbol", "window_start", "label")]
    train, score = _time_split(data, train_share)
    n, spikes = train.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    label = F.col("label").cast("int").alias("label")
    if spikes in (0, n):
        share = (spikes + 1) / (n + 2)
        return score.select("symbol", "window_start", label, F.lit(share).alias("spike_probability"),
                            F.lit(int(share > 0.5)).alias("predicted_spike"))
    weight = F.when(F.col("label") == 1, n / (2 * spikes)).otherwise(n / (2 * (n - spikes)))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=50, regParam=0.01),
    ])
    from pyspark.ml.functions import vector_to_array

    return pipe.fit(train.withColumn("weight", weight)).transform(score).select(
        "symbol", "window_start", label,
        vector_to_array("probability")[1].alias("spike_probability"),
        F.col("prediction").cast("int").alias("predicted_spike"),
    )


def volatility_features(ticks: DataFrame, minutes: int = 5, lags: int = 3) -> DataFrame:
    """Per symbol and five-minute bar: recent volatility, return and activity; next volatility (null if unknown)."""
    bars = window_bars(ticks, f"{minutes} minutes").withColumn("rel_vol", _relative_deviation())
    volatility = F.col("rel_vol")
    return bars.select(
        "symbol", "window_start",
        *[F.coalesce(_at(volatility, -i, 60 * minutes), F.lit(0.0)).alias(f"rel_vol_{i}") for i in range(lags)],
        F.coalesce(F.abs("change_pct"), F.lit(0.0)).alias("abs_change"),
        F.log1p("tick_count").alias("log_ticks"),
        _at(volatility, 1, 60 * minutes).alias("label"),
    )


def volatility_forecast(ticks: DataFrame, train_share: float = 0.7) -> DataFrame:
    """Linear forecast of next five-minute relative volatility (stddev / mean), for later and newest bars.

    Without any bar to learn from, the forecast is the current volatility.
    Output: symbol, window_start, actual next volatility (null while unknown) and the forecast.
    """
    data = _stored(volatility_features(ticks))
    inputs = [c for c in data.columns if c not in ("symbol", "window_start", "label")]
    train, score = _time_split(data, train_share)
    actual = F.col("label").alias("next_volatility")
    if train.isEmpty():
        return score.select("symbol", "window_start", actual, F.col("rel_vol_0").alias("forecast_volatility"))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.001),
    ])
    return pipe.fit(train).transform(score).select(
        "symbol", "window_start", actual, F.col("prediction").alias("forecast_volatility"))


def symbol_profiles(ticks: DataFrame) -> DataFrame:
    """Per symbol: intraday return and volatility profile from its minute bars."""
    bars = minute_bars(ticks, watermark=None)
    return bars.groupBy("symbol").agg(
        F.avg(F.abs("change_pct")).alias("mean_abs_change"),
        F.coalesce(F.stddev_samp("change_pct"), F.lit(0.0)).alias("change_dispersion"),
        F.coalesce(F.avg(_relative_deviation()), F.lit(0.0)).alias("mean_rel_spread"),
        F.avg(F.log1p("tick_count")).alias("mean_log_ticks"),
        F.count(F.lit(1)).alias("minutes"),
    ).where(F.col("mean_abs_change").isNotNull())


def symbol_clusters(ticks: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """At most ``k`` k-means clusters of symbols by their return and volatility profile."""
    prof = _stored(symbol_profiles(ticks))
    inputs = ["mean_abs_change", "change_dispersion", "mean_rel_spread", "mean_log_ticks"]
    if prof.limit(k + 1).count() <= k:  # the best k clusters of at most k symbols are single symbols
        own = F.row_number().over(Window.orderBy("symbol")) - 1
        return prof.select("symbol", own.alias("cluster"), *inputs, "minutes")
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        KMeans(featuresCol="features", k=k, seed=seed, maxIter=30),
    ])
    out = pipe.fit(prof).transform(prof)
    return out.select("symbol", F.col("prediction").alias("cluster"), *inputs, "minutes")
