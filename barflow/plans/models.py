"""Predictive models over bars, trained and scored with Spark ML (distributed fitting,
no data gathered on the driver).

* ``next_bar_direction``: a logistic regression of whether a symbol's next 5-minute close
  rises, from RSI, the latest change and the five changes before it.  Per symbol, the
  last 20% of eligible bars by time are held out and scored.
* ``price_forecast``: a linear regression of the next day's return from the last five
  daily returns and the daily RSI, over daily bars built from intraday bars and the
  provider's daily files; held-out days are scored and each symbol's next day is
  forecast.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.operators import indicators as I
from barflow.operators.sequence import number_rows
from barflow.session import materialize

CHANGE_LAGS = 5
HOLDOUT = 0.2


def _holdout_flag(rows: DataFrame, order: str, chunk) -> DataFrame:
    """Mark, per symbol, the last ``HOLDOUT`` share of rows by ``order`` as test rows."""
    numbered = number_rows(rows, ["symbol"], [F.col(order)], chunk)
    # From the numbers, whose input is stored; ``rows`` would be computed again.
    counts = numbered.groupBy("symbol").agg(F.max("_rn").alias("_count"))
    return (numbered.join(counts, "symbol", "left")
            .withColumn("is_test", F.col("_rn") > F.floor(F.col("_count") * (1 - HOLDOUT)))
            .drop("_rn", "_count"))


def direction_features(latest: DataFrame) -> DataFrame:
    """Eligible bars (defined RSI and a following bar) with features and label."""
    m = I.with_momentum(latest, I.RSI_PERIOD, extra_lags=CHANGE_LAGS, lead=True)
    lags = [f"change_lag{k}" for k in range(1, CHANGE_LAGS + 1)]
    eligible = m.filter(F.col("rsi").isNotNull() & F.col("next_ts").isNotNull())
    return eligible.select(
        "symbol", "ts", "rsi",
        F.coalesce(F.col("change").cast("double"), F.lit(0.0)).alias("change"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in lags],
        F.coalesce(F.col("next_close") > F.col("close"), F.lit(False)).alias("up"))


def next_bar_direction(latest: DataFrame) -> DataFrame:
    # Stored once: the iterative fit and the scoring read the features many times.
    feats = materialize(_holdout_flag(direction_features(latest), "ts", F.to_date("ts")), "direction_features")
    cols = ["rsi", "change"] + [f"change_lag{k}" for k in range(1, CHANGE_LAGS + 1)]
    assembled = VectorAssembler(inputCols=cols, outputCol="features").transform(feats)
    assembled = assembled.withColumn("label", F.col("up").cast("double"))
    model = LogisticRegression(maxIter=50, regParam=0.01).fit(assembled.filter(~F.col("is_test")))
    scored = model.transform(assembled.filter(F.col("is_test")))
    prob = vector_to_array("probability")[1]
    return scored.select("symbol", "ts", prob.alias("prob_up"), (prob >= 0.5).alias("pred"), "up")


def daily_series(intraday_daily: DataFrame, provider_daily: DataFrame) -> DataFrame:
    """One close per symbol and day: the provider's daily close where a file has it,
    else the close built from intraday bars."""
    p = provider_daily.select("symbol", "day", F.col("close").alias("p_close"))
    i = intraday_daily.select("symbol", "day", F.col("close").alias("i_close"))
    return (p.join(i, ["symbol", "day"], "full")
            .select("symbol", "day", F.coalesce("p_close", "i_close").alias("close"))
            .filter(F.col("close").isNotNull() & (F.col("close") > 0)))


def forecast_features(daily: DataFrame) -> DataFrame:
    """Daily returns, their five lags, a 14-day RSI of closes and the next day's return.
    A symbol's daily series is bounded by the calendar, so it is one window group."""
    w = Window.partitionBy("symbol").orderBy("day")
    ret = F.col("close").cast("double") / F.lag("close", 1).over(w).cast("double") - 1.0
    out = daily.withColumn("ret", ret)
    for k in range(1, CHANGE_LAGS + 1):
        out = out.withColumn(f"ret_lag{k}", F.lag("ret", k).over(w))
    up = F.greatest(F.col("ret"), F.lit(0.0))
    down = F.greatest(-F.col("ret"), F.lit(0.0))
    frame = w.rowsBetween(-(I.RSI_PERIOD - 1), 0)
    g, loss = F.sum(up).over(frame), F.sum(down).over(frame)
    out = out.withColumn("rsi", F.when(g + loss > 0, 100.0 * g / (g + loss)))
    out = out.withColumn("next_ret", F.lead("ret", 1).over(w)).withColumn("next_close", F.lead("close", 1).over(w))
    return out


def price_forecast(intraday_daily: DataFrame, provider_daily: DataFrame) -> DataFrame:
    """Held-out next-day forecasts and each symbol's forecast for the day after its last.

    Columns: symbol, day, close, next_close (NULL for the forecast row), forecast_close,
    kind ('holdout' or 'forecast')."""
    feats = forecast_features(daily_series(intraday_daily, provider_daily))
    cols = ["ret"] + [f"ret_lag{k}" for k in range(1, CHANGE_LAGS + 1)] + ["rsi"]
    ready = feats.filter(F.col("ret").isNotNull()).fillna(50.0, subset=["rsi"]).fillna(0.0, subset=cols[1:])
    ready = materialize(_holdout_flag(ready, "day", F.trunc("day", "month")), "forecast_features")
    assembled = VectorAssembler(inputCols=cols, outputCol="features").transform(ready)
    train = assembled.filter(~F.col("is_test") & F.col("next_ret").isNotNull())
    model = LinearRegression(labelCol="next_ret", regParam=0.1, elasticNetParam=0.0).fit(train)
    scored = model.transform(assembled.filter(F.col("is_test")))
    forecast_close = (F.col("close").cast("double") * (1.0 + F.col("prediction")))
    return scored.select(
        "symbol", "day", "close", "next_close", forecast_close.alias("forecast_close"),
        F.when(F.col("next_close").isNull(), "forecast").otherwise("holdout").alias("kind"))
