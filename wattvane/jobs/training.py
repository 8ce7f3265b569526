"""Train and save the models, then evaluate the saved models on held-out days."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattvane.models import load_shapes, week_ahead
from wattvane.models.high_demand import HighDemandModel, brier_score
from wattvane.models.next_day import NextDayModel, forecast_errors
from wattvane.operators.daily import demand_days, usable_days, with_degree_days
from wattvane.operators.hourly import hourly_loads
from wattvane.sources.tables import write_table, write_tables
from wattvane.workspace import pin, releasing_pins


@releasing_pins()
def train_next_day_forecast(
    weather: DataFrame, energy: DataFrame, out_dir: str, train_until: date
) -> DataFrame:
    """Train and save ``model``, then write ``forecasts`` and ``errors`` for the days after ``train_until``."""
    daily = pin(with_degree_days(demand_days(weather, energy)))
    NextDayModel.train(daily, train_until).save(f"{out_dir}/model")
    predictions = NextDayModel.load(daily.sparkSession, f"{out_dir}/model").predict(
        daily
    )
    held_out = predictions.filter(
        (F.col("obs_date") > train_until) & F.col("demand").isNotNull()
    )
    forecasts = write_table(held_out, f"{out_dir}/forecasts")
    write_table(forecast_errors(forecasts), f"{out_dir}/errors")
    return forecasts


@releasing_pins()
def train_high_demand_classifier(
    weather: DataFrame, energy: DataFrame, out_dir: str, train_until: date
) -> DataFrame:
    """Train and save ``model``, then write ``probabilities`` and a Brier ``score`` for days after ``train_until``."""
    daily = pin(usable_days(weather, energy))
    HighDemandModel.train(daily, train_until).save(f"{out_dir}/model")
    model = HighDemandModel.load(daily.sparkSession, f"{out_dir}/model")
    probabilities = write_table(
        model.predict(daily.filter(F.col("obs_date") > train_until)),
        f"{out_dir}/probabilities",
    )
    write_table(brier_score(probabilities), f"{out_dir}/score")
    return probabilities


@releasing_pins()
def find_load_shapes(
    hourly_points: DataFrame, out_dir: str, clusters: int = 4
) -> DataFrame:
    """Write load shape centroids and sizes to ``clusters``; write and return the cluster assignments in ``days``."""
    clustered = load_shapes.cluster_shapes(
        load_shapes.daily_shapes(hourly_loads(hourly_points)), clusters
    )
    centroids = write_table(
        load_shapes.cluster_centres(clustered), f"{out_dir}/clusters"
    )
    return write_table(
        load_shapes.with_distance(clustered, centroids), f"{out_dir}/days"
    )


@releasing_pins()
def publish_week_ahead(
    loads: DataFrame,
    temperatures: DataFrame,
    out_dir: str,
    origin: date,
    outlook: week_ahead.OutlookProvider | None = None,
) -> DataFrame:
    """Write and return the hourly ``forecast`` for the seven days after ``origin``. Also writes its ``backtest``."""
    result = week_ahead.forecast_week(loads, temperatures, origin, outlook)
    return write_tables(
        {"forecast": result.forecast, "backtest": result.backtest}, out_dir
    )["forecast"]
