"""NumPy version of the one-factor model in ``anomalies``, for machine-months that fit in a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

MIN_SHARED_BUCKETS = 20
PASSES, PASSES_WITHOUT_OFFENDERS = 6, 2
INITIAL_NOISE = 0.5
# Floor on the noise variance: a sensor that tracked the factor perfectly would get unbounded scores.
MIN_NOISE = 0.01

PREDICTION_SCHEMA = (
    "centre double, scale double, n_peers long, expected double, variance double"
)


def rebatch_by_machine_month(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches so that no machine-month spans two batches."""
    pending = []
    for batch in filter(len, batches):
        last_start = np.flatnonzero(_is_machine_month_start(batch))[-1]
        if last_start or (
            pending
            and _is_machine_month_start(_concat_batches(pending[-1][-1:], batch[:1]))[1]
        ):
            yield _concat_batches(*pending, batch[:last_start])
            pending = []
        pending.append(batch[last_start:])
    if pending:
        yield _concat_batches(*pending)


def predict_readings(
    readings: pa.RecordBatch, width: int, threshold: float
) -> list[pa.Array]:
    """Return the ``PREDICTION_SCHEMA`` columns for complete machine-months, each sorted by time."""
    values = readings["value"].to_numpy()
    is_month_start = _is_machine_month_start(readings)
    bucket_ids = _assign_time_buckets(
        readings["micros"].to_numpy(), is_month_start, width
    )
    tag_codes = readings["tag_id"].dictionary_encode().indices.to_numpy()
    sensor_rows, sensor_ids = _factorize_pairs(np.cumsum(is_month_start), tag_codes)
    obs_rows, obs_ids = _factorize_pairs(bucket_ids, sensor_ids)
    with np.errstate(all="ignore"):
        # Shift by each sensor's first value so that a constant sensor has a scale of exactly zero.
        centre = values[sensor_rows] + _group_means(
            sensor_ids, values - values[sensor_rows][sensor_ids]
        )
        scale = np.sqrt(_group_means(sensor_ids, (values - centre[sensor_ids]) ** 2))
        obs_buckets = bucket_ids[obs_rows]
        obs_sensors = sensor_ids[obs_rows]
        standardized = (_group_means(obs_ids, values) - centre[obs_sensors]) / scale[
            obs_sensors
        ]
        eligible = (np.isfinite(scale) & (scale > 0))[obs_sensors]
        eligible &= np.bincount(obs_buckets, eligible)[obs_buckets] > 1
        eligible &= (
            np.bincount(obs_sensors, eligible)[obs_sensors] >= MIN_SHARED_BUCKETS
        )
        loading = readings["loading"].to_numpy()[sensor_rows]
        predictions = np.zeros((3, len(eligible)))
        predictions[:, eligible] = _fit_and_predict(
            obs_buckets[eligible],
            obs_sensors[eligible],
            standardized[eligible],
            loading,
            threshold,
        )
    (n_peers, expected, variance), excluded = (
        predictions[:, obs_ids],
        ~eligible[obs_ids],
    )
    return [
        pa.array(centre[sensor_ids], mask=excluded),
        pa.array(scale[sensor_ids], mask=excluded),
        pa.array(n_peers.astype(np.int64), mask=excluded),
        pa.array(expected, mask=(n_peers == 0) | np.isnan(expected)),
        pa.array(variance, mask=excluded | np.isnan(variance)),
    ]


def _fit_and_predict(
    bucket_ids: np.ndarray,
    sensor_ids: np.ndarray,
    standardized: np.ndarray,
    loading: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, ...]:
    """Fit, exclude each time bucket's largest outlier, refit and predict every observation."""

    def fit(
        loading: np.ndarray, noise: np.ndarray, is_inlier: np.ndarray, n_iterations: int
    ) -> tuple:
        buckets = bucket_ids[is_inlier]
        sensors = sensor_ids[is_inlier]
        observed = standardized[is_inlier]
        n_sensors = len(loading)
        for _ in range(n_iterations):
            posterior_var = 1 / (
                1 + np.bincount(buckets, (loading**2 / noise)[sensors])[buckets]
            )
            posterior_mean = (
                posterior_var
                * np.bincount(buckets, (loading / noise)[sensors] * observed)[buckets]
            )
            loading = _group_means(
                sensors, observed * posterior_mean, n_sensors
            ) / np.sqrt(
                _group_means(sensors, posterior_mean**2 + posterior_var, n_sensors)
            )
            noise = np.maximum(
                _group_means(sensors, observed**2, n_sensors) - loading**2, MIN_NOISE
            )
        return loading, noise

    def predict(loading: np.ndarray, noise: np.ndarray, is_inlier: np.ndarray) -> tuple:
        def sum_over_peers(term: np.ndarray | int) -> np.ndarray:
            contribution = np.where(is_inlier, term, 0)
            return np.bincount(bucket_ids, contribution)[bucket_ids] - contribution

        loading = loading[sensor_ids]
        noise = noise[sensor_ids]
        n_peers = sum_over_peers(1)
        posterior_precision = 1 + sum_over_peers(loading**2 / noise)
        expected = (
            loading
            * sum_over_peers(loading / noise * standardized)
            / posterior_precision
        )
        return n_peers, expected, noise + loading**2 / posterior_precision

    is_inlier = np.ones(len(bucket_ids), bool)
    model = fit(loading, np.full(len(loading), INITIAL_NOISE), is_inlier, PASSES)
    n_peers, expected, variance = predict(*model, is_inlier)
    residual = np.where(
        n_peers > 0, np.abs(standardized - expected) / np.sqrt(variance), -np.inf
    )
    max_residual = np.full(bucket_ids.max(initial=0) + 1, -np.inf)
    np.maximum.at(max_residual, bucket_ids, residual)
    is_inlier = ~((residual == max_residual[bucket_ids]) & (residual > threshold))
    # Observations without peers cannot be scored, so exclude them from the refit.
    is_inlier &= n_peers > 0
    return predict(*fit(*model, is_inlier, PASSES_WITHOUT_OFFENDERS), is_inlier)


def _concat_batches(*batches: pa.RecordBatch) -> pa.RecordBatch:
    (combined,) = pa.Table.from_batches(batches).combine_chunks().to_batches()
    return combined


def _is_machine_month_start(readings: pa.RecordBatch) -> np.ndarray:
    machine, month = (
        readings[n].to_numpy(zero_copy_only=False) for n in ("equipment_id", "month")
    )
    return np.append(True, (machine[1:] != machine[:-1]) | (month[1:] != month[:-1]))


def _assign_time_buckets(
    micros: np.ndarray, is_month_start: np.ndarray, width: int
) -> np.ndarray:
    """Return each row's time bucket id, aligning buckets to the first reading after the last gap."""
    is_session_start = is_month_start | (np.diff(micros, prepend=micros[0]) >= width)
    bucket_in_session = (
        micros - micros[is_session_start][np.cumsum(is_session_start) - 1]
    ) // width
    return (
        np.cumsum(is_session_start | (np.diff(bucket_in_session, prepend=0) != 0)) - 1
    )


def _factorize_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first row index of each distinct integer pair, and each row's pair id."""
    return np.unique(left * len(right) + right, return_index=True, return_inverse=True)[
        1:
    ]


def _group_means(
    group_ids: np.ndarray, values: np.ndarray, min_groups: int = 0
) -> np.ndarray:
    return np.bincount(group_ids, values, min_groups) / np.bincount(
        group_ids, minlength=min_groups
    )
