"""Simplify each follower curve to its turning points using the Douglas-Peucker algorithm."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followtrail.session import pickle_by_value
from followtrail.trends.readings import daily_closes, count_difference

# A turning point must deviate from its segment by more than one follower and by more than the
# segment's larger endpoint count divided by this value.
_TOLERANCE_DIVISOR = 100


def _turning_point_mask(
    days: np.ndarray, counts: np.ndarray, is_endpoint: np.ndarray
) -> np.ndarray:
    """Return a mask of points to keep in concatenated curves, splitting all segments in batches."""
    keep_mask = is_endpoint.copy()
    candidates = np.flatnonzero(~keep_mask)
    while candidates.size:
        anchors = np.flatnonzero(keep_mask)
        segment_ids = np.searchsorted(anchors, candidates)
        left = anchors[segment_ids - 1]
        right = anchors[segment_ids]
        # Scale distances by the segment length to stay in integer arithmetic.
        length = days[right] - days[left]
        gain = counts[right] - counts[left]
        interpolated = counts[left] * length + gain * (days[candidates] - days[left])
        distance = np.abs(counts[candidates] * length - interpolated)
        endpoint_max = np.maximum(counts[left], counts[right])
        exceeds_tolerance = (distance > length) & (
            distance * _TOLERANCE_DIVISOR > endpoint_max * length
        )
        max_distance = np.zeros(anchors.size, dtype=np.int64)
        np.maximum.at(max_distance, segment_ids, distance)
        is_farthest = exceeds_tolerance & (distance == max_distance[segment_ids])
        split_segments, first_indices = np.unique(
            segment_ids[is_farthest], return_index=True
        )
        keep_mask[candidates[is_farthest][first_indices]] = True
        candidates = candidates[
            np.isin(segment_ids, split_segments) & ~keep_mask[candidates]
        ]
    return keep_mask


def _simplify_curves(curves: pa.Array) -> pa.Array:
    points = curves.flatten()
    offsets = curves.offsets.to_numpy() - curves.offsets[0].as_py()
    is_endpoint = np.zeros(len(points), dtype=bool)
    is_endpoint[offsets[:-1]] = is_endpoint[offsets[1:] - 1] = True
    days, counts = (field.to_numpy().astype(np.int64) for field in points.flatten())
    keep_mask = _turning_point_mask(days, counts, is_endpoint)
    prefix_counts = np.concatenate([[0], np.cumsum(keep_mask)]).astype(np.int32)
    return pa.ListArray.from_arrays(prefix_counts[offsets], points.filter(keep_mask))


def turning_points(profiles: DataFrame) -> DataFrame:
    """Return each account's turning points, each with the slope to the next point."""
    curve_type = "array<struct<day: int, followers: int>>"
    simplify_udf = F.arrow_udf(pickle_by_value(_simplify_curves), curve_type)
    curve = F.sort_array(
        F.collect_list(F.struct(F.unix_date("day").alias("day"), "followers"))
    )
    next_point = F.get("turns", F.col("index") + 1)
    gain = count_difference(next_point["followers"], "turn.followers")
    return (
        daily_closes(profiles)
        .groupBy("account_id")
        .agg(curve.alias("curve"))
        .select("account_id", simplify_udf("curve").alias("turns"))
        .select("*", F.posexplode("turns").alias("index", "turn"))
        .select(
            "account_id",
            F.date_from_unix_date("turn.day").alias("day"),
            "turn.followers",
            (gain / (next_point["day"] - F.col("turn.day"))).alias("gain_per_day"),
        )
    )
