"""Forecast daily order volume per region from calendar features."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.plans.quality import REGIONS


def forecast_orders(
    orders: DataFrame, calendar: DataFrame, year: int, regions: Sequence[str] = REGIONS
) -> DataFrame:
    """Return actual and predicted daily orders per region for `year`, trained on prior years.

    The model is a least-squares regression on trend, holiday flag, month and weekday. Spark first
    aggregates orders to daily counts, so a region's fit never holds more rows than the calendar.
    """

    def fit_and_score(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date_id")
        trend = np.arange(len(pdf)) / 365
        months = np.eye(12)[pdf["mth"] - 1]
        weekdays = np.eye(7)[pdf["day_of_wk"], 1:]
        features = np.column_stack([trend, pdf["holiday_flag"], months, weekdays])
        train_mask = (pdf["yr"] < year).to_numpy()
        weights = np.linalg.lstsq(
            features[train_mask], pdf["actual_orders"][train_mask], rcond=None
        )[0]
        scored = pdf.loc[~train_mask, ["date_day", "region", "actual_orders"]]
        return scored.assign(
            predicted_orders=np.maximum(features[~train_mask] @ weights, 0.0)
        )

    daily_counts = (
        orders.where(F.col("region").isin(*regions))
        .groupBy(F.col("order_date").alias("date_day"), "region")
        .agg(F.count("*").alias("actual_orders"))
    )
    return (
        calendar.where(F.col("yr") <= year)
        .withColumn("region", F.explode(F.lit(list(regions))))
        .join(daily_counts, ["date_day", "region"], "left")
        .fillna(0, "actual_orders")
        .groupBy("region")
        .applyInPandas(
            fit_and_score,
            "date_day date, region string, actual_orders bigint, predicted_orders double",
        )
    )
