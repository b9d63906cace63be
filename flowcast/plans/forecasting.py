"""Forecasting jobs: stored datasets, training, scoring, backtests and metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.model import lstm, scoring, training
from flowcast.operators import cleaning, live, metrics, packets, series
from flowcast.operators.joins import stored_side
from flowcast.plans.series import BIN_SIZE, STREAM_BINS_SQL, TRAIN_FRACTION, WINDOW_SIZE
from flowcast.schemas import PACKETS
from flowcast.session import checkpoint_root, work_dir
from flowcast.sources import dataset_store as store
from flowcast.sources.captures import parse_captures, read_captures
from flowcast.sources.tables import read_table, table_path


#: History lengths, in bins, that the forecaster is tried with.
WINDOW_CHOICES = (20, 30)


def _store_folder(spark: SparkSession) -> str:
    return f"{checkpoint_root(spark)}/flowcast/datasets"


def fingerprint(table: DataFrame) -> str:
    """Changes when any file of ``table`` is added, removed or replaced; no column is read for it."""
    meta = [F.col(f"_metadata.{c}").alias(c) for c in ("file_path", "file_size", "file_modification_time")]
    files = table.select(*meta).distinct()
    row = files.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64(*files.columns)).alias("x")).first()
    return f"{row.n}-{row.x}"


def dataset_params(source: str, bin_size: float, window_size: int, train_fraction: float) -> dict:
    return {
        "source": source,
        "bin_size": float(bin_size),
        "window_size": int(window_size),
        "train_fraction": float(train_fraction),
    }


def build_dataset(
    spark: SparkSession,
    root: str,
    bin_size: float = BIN_SIZE,
    window_size: int = WINDOW_SIZE,
    train_fraction: float = TRAIN_FRACTION,
    force_rebuild: bool = False,
    store_folder: str | None = None,
) -> str:
    """Captures to a stored dataset (windows by split, scaler, parameters); reused when parameters and files match."""
    packet_log = read_table(spark, root, "packet_log")
    params = dataset_params(table_path(root, "packet_log"), bin_size, window_size, train_fraction)
    params["files"] = fingerprint(packet_log)

    def build():
        cleaned = cleaning.clean_timestamps(packet_log)
        return series.prepare_dataset(cleaned, bin_size, window_size, train_fraction)

    return store.dataset_store(spark, store_folder or _store_folder(spark), build, params, force_rebuild)


def training_dataset_build(spark: SparkSession, root: str) -> DataFrame:
    """Whole job from captures to stored windows and scaler; returns every stored window."""
    return store.load_windows(spark, build_dataset(spark, root))


def _model(spark: SparkSession, root: str):
    return scoring.load_params(read_table(spark, root, "forecaster_weights"))


def _windows(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    cleaned = cleaning.clean_timestamps(read_table(spark, root, "packet_log"))
    return series.prepare_dataset(cleaned, BIN_SIZE, WINDOW_SIZE, TRAIN_FRACTION)


def forecast_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Every train and test window scored with the given forecaster (scaled units)."""
    windows, _ = _windows(spark, root)
    return scoring.predict(windows, _model(spark, root)).select("run_id", "split", "bin_index", "y", "y_hat")


def dataset_split_loss(spark: SparkSession, root: str) -> DataFrame:
    """Mean squared error of the given forecaster per split."""
    windows, _ = _windows(spark, root)
    return scoring.dataset_loss(scoring.predict(windows, _model(spark, root)))


def _backtest(spark: SparkSession, root: str, ordered: bool = True) -> DataFrame:
    windows, scaler = _windows(spark, root)
    test = windows.filter(F.col("split") == series.TEST)
    return metrics.backtest(scoring.predict(test, _model(spark, root)), scaler, ordered=ordered)


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Actual and predicted bytes for every test sample, in run and bin order."""
    return _backtest(spark, root)


def forecast_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Test-set error in scaled units and in bytes, one row."""
    return metrics.forecast_metrics(_backtest(spark, root, ordered=False))


def forecast_metrics_per_run(spark: SparkSession, root: str) -> DataFrame:
    """Test-set error measures per run."""
    return metrics.forecast_metrics(_backtest(spark, root, ordered=False), by=["run_id"], scaled=False)


def residual_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean, spread and range of residuals, actuals and predictions on the test set."""
    return metrics.residual_summary(_backtest(spark, root, ordered=False))


def train_forecaster(
    spark: SparkSession, folder: str, config: training.TrainConfig | None = None, out: str | None = None
) -> tuple[str, DataFrame]:
    """Train on a stored dataset, the test split steering the rate; saves model and history under ``out``."""
    cfg = config or training.TrainConfig()
    train = store.load_windows(spark, folder, series.TRAIN)
    test = store.load_windows(spark, folder, series.TEST)
    params, history = training.fit_forecaster(spark, train, test, cfg)
    out = out or work_dir(spark, "model")
    training.save_model(spark, params, out, cfg)
    history.coalesce(1).write.parquet(f"{out}/history")
    return out, spark.read.schema(training.HISTORY_SCHEMA).parquet(f"{out}/history").orderBy("epoch")


def forecaster_training(spark: SparkSession, root: str) -> DataFrame:
    """Train the forecaster for 60 epochs on the stored windows; returns the per-epoch history."""
    _, history = train_forecaster(spark, build_dataset(spark, root))
    return history


def train_and_evaluate(spark: SparkSession, root: str) -> DataFrame:
    """Captures to dataset, training, then the test metrics in bytes."""
    folder = build_dataset(spark, root)
    model_dir, _ = train_forecaster(spark, folder)
    params = training.load_model(spark, model_dir)
    test = store.load_windows(spark, folder, series.TEST)
    bt = metrics.backtest(scoring.predict(test, params), store.load_scaler(spark, folder), ordered=False)
    return metrics.forecast_metrics(bt, scaled=False).select("n", "mse", "rmse", "mae", "r2", "mape")


def trained_forecaster(
    spark: SparkSession, root: str, out: str, window_size: int = WINDOW_SIZE, config: training.TrainConfig | None = None
) -> tuple[lstm.Params, DataFrame]:
    """The model stored under ``out`` with its scaler; trained on the captures first if there is none yet."""
    if not training.has_model(spark, out):
        folder = build_dataset(spark, root, window_size=window_size)
        store.load_scaler(spark, folder).coalesce(1).write.mode("overwrite").parquet(f"{out}/scaler")
        train, test = (store.load_windows(spark, folder, split) for split in (series.TRAIN, series.TEST))
        params, _ = training.fit_forecaster(spark, train, test, config)
        training.save_model(spark, params, out, config, window_size=window_size)
    return training.load_model(spark, out), store.load_scaler(spark, out)


def forecaster_window_choice(spark: SparkSession, root: str, out: str | None = None, config: training.TrainConfig | None = None) -> DataFrame:
    """The forecaster trained with histories of 20 and of 30 bins, and which one forecasts the same test bins better.

    The chosen model is stored under ``<out>/chosen`` with its window length and scaler.
    """
    out = out or work_dir(spark, "window-choice")
    judged = store.load_windows(spark, build_dataset(spark, root, window_size=max(WINDOW_CHOICES)), series.TEST).select("run_id", "bin_index")
    errors, models = [], {}
    for window in WINDOW_CHOICES:
        models[window] = params, scaler = trained_forecaster(spark, root, f"{out}/window-{window}", window, config)
        test = store.load_windows(spark, build_dataset(spark, root, window_size=window), series.TEST)
        scored = scoring.predict(test.join(judged, ["run_id", "bin_index"], "left_semi"), params)
        found = metrics.forecast_metrics(metrics.backtest(scored, scaler, ordered=False), scaled=False).first()
        if found is None or not found["n"]:
            raise ValueError(f"no test bin has {max(WINDOW_CHOICES)} earlier bins in its segment")
        errors.append((window, int(found["n"]), float(found["rmse"]), float(found["mae"])))
    best = min(errors, key=lambda row: (row[2], row[0]))[0]
    params, scaler = models[best]
    scaler.coalesce(1).write.parquet(f"{out}/chosen/scaler")
    training.save_model(spark, params, f"{out}/chosen", config, window_size=best)
    return spark.createDataFrame([(*row, row[0] == best) for row in errors], "window int, n long, rmse double, mae double, chosen boolean")


def capture_to_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Frames to the packet table (written per run), then to stored windows and scaler."""
    table = work_dir(spark, "packets")
    frames = read_table(spark, root, "frames")
    runs = read_table(spark, root, "runs")
    packets.per_run_layout(packets.capture_packets(frames, runs)).write.partitionBy("run_id").parquet(table)
    written = spark.read.schema(PACKETS).parquet(table)
    params = dataset_params(table, BIN_SIZE, WINDOW_SIZE, TRAIN_FRACTION)

    def build():
        cleaned = cleaning.clean_timestamps(written)
        return series.prepare_dataset(cleaned, BIN_SIZE, WINDOW_SIZE, TRAIN_FRACTION)

    folder = store.dataset_store(spark, _store_folder(spark), build, params)
    return store.load_windows(spark, folder)


def live_forecast_replay(spark: SparkSession, root: str) -> DataFrame:
    """The live forecaster replayed over archived captures in time order."""
    folder = build_dataset(spark, root)
    closed = live.replay_bins(read_table(spark, root, "packet_log"))
    return live.forecast_closed_bins(closed, _model(spark, root), store.load_scaler(spark, folder))


def live_forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Errors of the live forecaster per run, next to those of repeating the last closed bin."""
    return metrics.live_accuracy(live_forecast_replay(spark, root))


def forecast_next_minute(spark: SparkSession, root: str) -> DataFrame:
    """The twelve 5-second bins after each run, every forecast being fed back into the history."""
    cleaned = cleaning.clean_timestamps(read_table(spark, root, "packet_log"))
    bins = stored_side(series.dense_bins(cleaned, BIN_SIZE, trim_last=True, with_count=True))
    segments = series.drop_short_segments(series.split_chronological(bins, TRAIN_FRACTION), WINDOW_SIZE)
    return live.forecast_ahead(bins, _model(spark, root), series.fit_scaler(segments), 12, BIN_SIZE, WINDOW_SIZE)


def dataset_from_captures(
    spark: SparkSession,
    folder: str,
    bin_size: float = BIN_SIZE,
    window_size: int = WINDOW_SIZE,
    train_fraction: float = TRAIN_FRACTION,
    multi_line: bool = True,
) -> DataFrame:
    """A folder of capture CSV files to a new stored dataset; returns its windows.

    Files lie in the folder or one level below. Each call builds anew, so that new files count.
    """
    text = read_captures(spark, folder, multi_line)
    params = dataset_params(folder, bin_size, window_size, train_fraction)

    def build():
        # Binning reads the rows twice, but parsing the files takes longest, so it happens once.
        cleaned, table = cleaning.clean_timestamps(parse_captures(text)), work_dir(spark, "cleaned-captures")
        cleaned.write.parquet(table)
        return series.prepare_dataset(spark.read.schema(cleaned.schema).parquet(table), bin_size, window_size, train_fraction)

    stored = store.dataset_store(spark, _store_folder(spark), build, params, force_rebuild=True)
    return store.load_windows(spark, stored)


# Reference SQL (DuckDB, over the input tables as views). The forecaster runs as a
# recursive query over the 30 window steps: z = W_ih x + b_ih + W_hh h + b_hh in gate
# blocks i, f, g, o of 50 rows; c = sig(f) c + sig(i) tanh(g); h = sig(o) tanh(c).
def _lstm_scores_sql(
    windows_sql: str, steps: int = WINDOW_SIZE, hidden: int = 50, carry: tuple[str, ...] = ("run_id", "split", "bin_index", "y")
) -> str:
    four = 4 * hidden
    cols = ", ".join(carry)
    sig = "(1.0 / (1.0 + exp(-({})))) "
    return f"""
WITH RECURSIVE
wts AS (
  SELECT
    (SELECT "values" FROM forecaster_weights WHERE name = 'lstm.weight_ih_l0') AS wih,
    (SELECT list_transform(range({four}), lambda r: "values"[r * {hidden} + 1 : (r + 1) * {hidden}])
       FROM forecaster_weights WHERE name = 'lstm.weight_hh_l0') AS whh,
    (SELECT list_transform(range({four}), lambda r: a."values"[r + 1] + b."values"[r + 1])
       FROM forecaster_weights a, forecaster_weights b
       WHERE a.name = 'lstm.bias_ih_l0' AND b.name = 'lstm.bias_hh_l0') AS bias,
    (SELECT "values" FROM forecaster_weights WHERE name = 'fc.weight') AS wout,
    (SELECT "values"[1] FROM forecaster_weights WHERE name = 'fc.bias') AS bout
),
win AS ({windows_sql}),
run({cols}, x, k, h, c) AS (
  SELECT {cols}, x, 0,
         list_transform(range({hidden}), lambda j: 0.0::DOUBLE), list_transform(range({hidden}), lambda j: 0.0::DOUBLE)
  FROM win
  UNION ALL
  SELECT {cols}, x, k + 1,
         list_transform(range({hidden}), lambda j: {sig.format('z[3 * ' + str(hidden) + ' + j + 1]')} * tanh(nc[j + 1])),
         nc
  FROM (
    SELECT *, list_transform(range({hidden}), lambda j:
                {sig.format('z[' + str(hidden) + ' + j + 1]')} * c[j + 1]
                + {sig.format('z[j + 1]')} * tanh(z[2 * {hidden} + j + 1])) AS nc
    FROM (
      SELECT s.*, list_transform(range({four}), lambda r:
                    wts.wih[r + 1] * s.x[s.k + 1] + wts.bias[r + 1] + list_dot_product(wts.whh[r + 1], s.h)) AS z
      FROM run s, wts WHERE s.k < {steps}
    )
  )
)
SELECT {cols}, list_dot_product(h, wts.wout) + wts.bout AS y_hat
FROM run, wts WHERE k = {steps}
"""


def _scaler_sql() -> str:
    from flowcast.plans.series import SCALER_FIT_SQL

    return SCALER_FIT_SQL


def _forecast_sqls():
    from flowcast.plans.series import SLIDING_WINDOWS_SQL

    scoring_sql = _lstm_scores_sql(SLIDING_WINDOWS_SQL)
    backtest_sql = f"""
WITH s AS ({scoring_sql}), sc AS ({_scaler_sql()}),
r AS (SELECT CASE WHEN data_max = data_min THEN 1.0 ELSE data_max - data_min END AS rng, data_min FROM sc)
SELECT run_id, bin_index, y, y_hat, y * rng + data_min AS actual, y_hat * rng + data_min AS predicted
FROM s, r WHERE split = 'test'
"""
    return scoring_sql, backtest_sql


def _measures_sql(a: str, p: str, suffix: str = "") -> str:
    return f"""
avg(({a} - {p}) * ({a} - {p})) AS mse{suffix},
sqrt(avg(({a} - {p}) * ({a} - {p}))) AS rmse{suffix},
avg(abs({a} - {p})) AS mae{suffix},
CASE WHEN count(*) < 2 THEN NULL
     WHEN var_pop({a}) = 0 THEN CASE WHEN avg(({a} - {p}) * ({a} - {p})) = 0 THEN 1.0 ELSE 0.0 END
     ELSE 1 - avg(({a} - {p}) * ({a} - {p})) / var_pop({a}) END AS r2{suffix}"""


FORECAST_SCORING_SQL, FORECAST_BACKTEST_SQL = _forecast_sqls()

DATASET_SPLIT_LOSS_SQL = f"""
SELECT split, count(*) AS samples, avg((y_hat - y) * (y_hat - y)) AS mse
FROM ({FORECAST_SCORING_SQL}) GROUP BY split
"""

FORECAST_EVALUATION_SQL = f"""
SELECT count(*) AS n, {_measures_sql('y', 'y_hat', '_scaled')}, {_measures_sql('actual', 'predicted')},
       100 * avg(abs(actual - predicted) / (abs(actual) + 1e-8)) AS mape,
       count(*) FILTER (WHERE actual = 0) AS zero_actuals
FROM ({FORECAST_BACKTEST_SQL})
"""

FORECAST_METRICS_PER_RUN_SQL = f"""
SELECT run_id, count(*) AS n, {_measures_sql('actual', 'predicted')},
       100 * avg(abs(actual - predicted) / (abs(actual) + 1e-8)) AS mape,
       count(*) FILTER (WHERE actual = 0) AS zero_actuals
FROM ({FORECAST_BACKTEST_SQL}) GROUP BY run_id
"""

RESIDUAL_SUMMARY_SQL = f"""
WITH b AS ({FORECAST_BACKTEST_SQL}),
l AS (
  SELECT 'residual' AS series, actual - predicted AS v FROM b
  UNION ALL SELECT 'actual', actual FROM b
  UNION ALL SELECT 'predicted', predicted FROM b
)
SELECT series, avg(v) AS mean, stddev_pop(v) AS std, min(v) AS min, max(v) AS max FROM l GROUP BY series
"""


def _live_replay_sql() -> str:

    histories = f"""
WITH b AS ({STREAM_BINS_SQL}), sc AS ({_scaler_sql()}),
r AS (SELECT CASE WHEN data_max = data_min THEN 1.0 ELSE data_max - data_min END AS rng, data_min FROM sc),
s AS (SELECT b.*, (bytes - data_min) / rng AS scaled FROM b, r),
l AS (
  SELECT *, list(scaled) OVER (PARTITION BY run_id ORDER BY bin_start ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS recent
  FROM s
)
SELECT run_id, bin_start, bytes, target_bin,
       list_concat(list_transform(range(30 - len(recent)), lambda j: 0.0::DOUBLE), recent) AS x
FROM l
"""
    scored = _lstm_scores_sql(histories, carry=("run_id", "bin_start", "bytes", "target_bin"))
    return f"""
WITH f AS ({scored}), sc AS ({_scaler_sql()}),
r AS (SELECT CASE WHEN data_max = data_min THEN 1.0 ELSE data_max - data_min END AS rng, data_min FROM sc)
SELECT run_id, bin_start, bytes, target_bin, y_hat * rng + data_min AS predicted FROM f, r
"""


LIVE_FORECAST_REPLAY_SQL = _live_replay_sql()

LIVE_FORECAST_ACCURACY_SQL = f"""
WITH f AS (
  SELECT *, lead(bytes) OVER (PARTITION BY run_id ORDER BY bin_start) AS actual FROM ({LIVE_FORECAST_REPLAY_SQL})
)
SELECT run_id, count(*) AS n, avg(abs(actual - predicted)) AS mae, sqrt(avg((actual - predicted) ** 2)) AS rmse,
       100 * avg(abs(actual - predicted) / (abs(actual) + 1e-8)) AS mape,
       avg(abs(actual - bytes)) AS repeat_mae, sqrt(avg(CAST(actual - bytes AS DOUBLE) ** 2)) AS repeat_rmse
FROM f WHERE actual IS NOT NULL GROUP BY run_id
"""
