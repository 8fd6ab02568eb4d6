"""How volatile each ticker will be next, learned from how past volatility went on.

The volatility of the last few closes is a noisy figure: it strays further from
a ticker's usual level than the next one will. A linear model weighs it against
two steadier figures, over a longer stretch and over the whole series so far.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions import mathx
from bourse.operators.features import clear_negative_zero
from bourse.session import stored

#: What a forecast rests on; all known on its own date.
FEATURES = ["recent", "longer", "usual"]

#: The model learns from closes before this day and forecasts from it on.
FORECAST_START = "2019-01-01"


def volatility_history(closes: DataFrame, steps: int = 20) -> DataFrame:
    """Per close with ``steps`` closes before it: its features, ``actual``, and the date ``actual`` is known.

    ``closes`` hold one positive close per ticker and date, so a series is at
    most one row a day and fits one task. ``recent`` and ``actual`` are the
    screen's volatility of the ``steps`` steps before and after a close;
    ``actual`` is null if fewer follow. ``longer`` covers up to three times as
    many steps, ``usual`` all steps so far.
    """
    series = Window.partitionBy("ticker").orderBy("date")
    step = mathx.signed_log(mathx.simple_return(F.col("close"), F.lag("close").over(series)))
    frame = closes.select("ticker", "date", "close").withColumns({
        "step": step, "known": F.lead("date", steps).over(series), "before": F.row_number().over(series) - 1})

    def spread(first: int, last: int) -> Column:
        return clear_negative_zero(F.stddev_pop("step").over(series.rowsBetween(first, last)))

    return frame.select(
        "ticker", "date", "known", "before", spread(1 - steps, 0).alias("recent"), spread(1 - 3 * steps, 0).alias("longer"),
        spread(Window.unboundedPreceding, 0).alias("usual"), F.when(F.col("known").isNotNull(), spread(1, steps)).alias("actual"),
    ).where(F.col("before") >= steps).drop("before")


def fit_forecast(examples: DataFrame) -> Column:
    """The forecast as an expression over ``FEATURES``, fitted to ``actual`` by least squares.

    Without examples it is the ticker's usual volatility.
    """
    if examples.isEmpty():
        return F.col("usual")
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(examples)
    # A trace of regularisation keeps features that agree in every example from cancelling out.
    model = LinearRegression(labelCol="actual", regParam=1e-6, solver="normal").fit(rows)
    forecast = F.lit(float(model.intercept))
    for name, weight in zip(FEATURES, model.coefficients):
        forecast += F.lit(float(weight)) * F.col(name)
    return F.greatest(forecast, F.lit(0.0))


def forecast_volatility(closes: DataFrame, start: str = FORECAST_START, steps: int = 20) -> DataFrame:
    """``ticker, date, recent, forecast, actual`` for each ticker's last close of every month from ``start`` on.

    The model learns only from closes before ``start``, and a forecast uses no
    close after its own date. Closes with fewer than ``steps`` before them get none.
    """
    first = F.lit(start).cast("date")
    history = stored(volatility_history(closes, steps), "volatility_history")
    forecast = fit_forecast(history.where(F.col("known") < first))
    # The month's last close is chosen among all closes; one without enough history has no later one with less.
    latest = history.where(F.col("date") >= first).groupBy("ticker", F.trunc("date", "month").alias("month")).agg(
        F.max_by(F.struct("date", *FEATURES, "actual"), "date").alias("row"))
    return latest.select("ticker", "row.*").select("ticker", "date", "recent", forecast.alias("forecast"), "actual")
