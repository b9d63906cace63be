"""Scoring windows with the forecaster inside Spark tasks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcast.model import lstm

MODEL_SCHEMA = "name string, shape array<int>, values array<double>"


def load_params(model: DataFrame) -> lstm.Params:
    """The forecaster's tensors from its ``(name, shape, values)`` table.

    The table is bounded by the model size (six tensors), so it is collected.
    """
    return lstm.Params.from_rows([r.asDict() for r in model.select("name", "shape", "values").collect()])


def params_frame(spark, params: lstm.Params) -> DataFrame:
    return spark.createDataFrame(params.to_rows(), MODEL_SCHEMA)


def score_column(params: lstm.Params, x_col: str = "x"):
    """A vectorised Pandas UDF column scoring each array of ``x_col`` from a zero state."""
    flat, hidden = params.flat(), params.hidden

    @F.pandas_udf("double")
    def score(x: pd.Series) -> pd.Series:
        p = lstm.Params.from_flat(flat, hidden)
        out = np.full(len(x), np.nan)
        valid = x.notna().to_numpy()
        if valid.any():
            lengths = x[valid].map(len).to_numpy()
            positions = np.flatnonzero(valid)
            for length in np.unique(lengths):
                idx = positions[lengths == length]
                if length == 0:
                    continue
                batch = np.stack(x.iloc[idx].to_numpy()).astype(np.float64)
                out[idx] = lstm.predict(p, batch)
        return pd.Series(out)

    return score(F.col(x_col))


def predict(windows: DataFrame, params: lstm.Params, x_col: str = "x", out: str = "y_hat") -> DataFrame:
    """Each window with the forecast ``out`` added (scaled units)."""
    return windows.withColumn(out, score_column(params, x_col))


def dataset_loss(scored: DataFrame, by: str = "split") -> DataFrame:
    """Per split: sample count and mean squared error, every sample weighted equally."""
    err = F.col("y_hat") - F.col("y")
    return scored.groupBy(by).agg(F.count("*").alias("samples"), F.avg(err * err).alias("mse"))


def mean_squared_errors(windows: DataFrame, models: list[lstm.Params]) -> list[float]:
    """The mean squared error of each of ``models`` over all ``windows``, read once; NaN without windows."""
    scored = windows.select("y", *(score_column(p).alias(f"y_hat_{k}") for k, p in enumerate(models)))
    errors = [F.col(f"y_hat_{k}") - F.col("y") for k in range(len(models))]
    return [float("nan") if mse is None else mse for mse in scored.agg(*(F.avg(e * e) for e in errors)).first()]
