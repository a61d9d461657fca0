"""Finding earlier open reports of the same problem within a given distance.

Space is cut into cubes much wider than the distance. Each request goes to its own cube, and each report to every cube
that it can reach, so a cube is judged by itself. There, one look per request and near place tells the first report still
open at that time. Neither near places nor pairs of requests are ever written out, however close to each other places lie.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

EARTH_RADIUS = 6_371_000.0
# A cube's width, in distances at which reports count as near.
_WIDTH = 20
# Pairs of a request and a place that are measured at once.
_AT_ONCE = 1_000_000


def _position(latitude: Column, longitude: Column) -> list[Column]:
    """A place as a point in space, on a sphere of radius 1."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]


def _points(table: pa.Table) -> np.ndarray:
    """The same as :func:`_position`, for rows of a table."""
    lat, lon = (np.radians(table[c].to_numpy()) for c in ("latitude", "longitude"))
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)


def near_points(points: np.ndarray, others: np.ndarray, reach: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of ``points`` and of those ``others`` that lie at most ``reach`` away, in parts of bounded size."""
    lowest = np.minimum(points.min(axis=0), others.min(axis=0))
    own, cells = (((p - lowest) / (reach * 1.001)).astype(np.int64) + 1 for p in (points, others))
    size = max(own.max(), cells.max()) + 2
    code = lambda cell: (cell[:, 0] * size + cell[:, 1]) * size + cell[:, 2]
    order = np.argsort(code(cells))
    known, wanted = code(cells)[order], code(own)
    for step in (x * size * size + y * size for x in (-1, 0, 1) for y in (-1, 0, 1)):
        start = np.searchsorted(known, wanted + step - 1)
        n = np.searchsorted(known, wanted + step + 1, "right") - start
        asked = np.flatnonzero(n)
        for part in np.split(asked, np.flatnonzero(np.diff(n[asked].cumsum() // _AT_ONCE)) + 1):
            many = n[part]
            a = np.repeat(part, many)
            b = order[np.arange(len(a)) + np.repeat(start[part] - many.cumsum() + many, many)]
            near = ((points[a] - others[b]) ** 2).sum(axis=1) <= reach**2
            yield a[near], b[near]


def _first_open(asks: pa.Table, reports: pa.Table, reach: float) -> np.ndarray:
    """For each row of ``asks`` the number of the first near report open at that time, or of none: ``len(reports)``.

    ``reports`` are sorted, the first one first. A report created later than the request may be named if there is no other.
    """
    micros = lambda column: column.cast(pa.int64()).to_numpy()
    points = pd.DataFrame(_points(reports))
    place = points.groupby([0, 1, 2], sort=False).ngroup().to_numpy()
    ends, end = np.unique(micros(reports["until"]), return_inverse=True)
    # Whatever a place's reports of the same or a later end are, the first of them is known at each end.
    by_end = np.lexsort((end, place))
    first = pd.Series(by_end[::-1]).groupby(place[by_end][::-1]).cummin().to_numpy()[::-1]
    key = (place * (len(ends) + 1) + end)[by_end]
    at = np.searchsorted(ends, micros(asks["created"]), "right")
    found = np.full(len(asks), len(reports))
    for ask, there in near_points(_points(asks), points.drop_duplicates().to_numpy(), reach):
        look = np.searchsorted(key, there * (len(ends) + 1) + at[ask]).clip(max=len(key) - 1)
        # Past a place's last end, the search arrives at the next place or stays at the end of all.
        is_open = (place[by_end][look] == there) & (end[by_end][look] >= at[ask])
        np.minimum.at(found, ask[is_open], first[look[is_open]])
    return found


def first_open_reports(requests: DataFrame, metres: float = 100.0) -> DataFrame:
    """Requests whose problem was already reported nearby and still open, with the first such report.

    ``requests`` has source, request_number, measure, status, created, closed, latitude and longitude. An earlier report
    has the same measure, was created before, was not closed by then, and lies within ``metres``. Without a closing
    time it counts as open if its status begins with ``Open``. Rows without a measure, time or place take no part.
    Of reports created at the same time, the one with the smallest source and number is named.
    """
    used = requests.filter("measure is not null and created is not null and abs(latitude) <= 90 and abs(longitude) <= 360")
    reach = 2 * math.sin(min(metres / EARTH_RADIUS, math.pi) / 2)  # straight through the earth
    cube = ["measure", "x", "y", "z"]
    columns = ["source", "request_number", "created", "latitude", "longitude"]
    number = lambda at: F.floor(at / (_WIDTH * reach)).cast("int")
    position = dict(zip("xyz", _position(F.col("latitude"), F.col("longitude"))))
    asking = used.select("measure", *columns, *[number(at).alias(axis) for axis, at in position.items()])
    until = F.coalesce("closed", F.to_timestamp_ntz(F.lit("9999-12-31 23:59:59")))
    reports = used.filter("closed > created or (closed is null and status like 'Open%')").select("measure", *columns, until.alias("until"))
    for axis, at in position.items():
        reports = reports.withColumn(axis, F.explode(F.sequence(number(at - 1.001 * reach), number(at + 1.001 * reach))))

    def judge(asks: pa.Table, reports: pa.Table) -> pa.Table:
        if len(asks) and len(reports):
            by_key = [(c, "ascending") for c in ("created", "source", "request_number")]
            reports = reports.take(pc.sort_indices(reports, sort_keys=by_key, null_placement="at_start"))
            first = _first_open(asks, reports, reach)
            asks, reports = asks.filter(pa.array(first < len(reports))), reports.take(pa.array(first[first < len(reports)]))
        else:
            asks, reports = asks.slice(0, 0), reports.slice(0, 0)
        named = {f"first_{c}": reports[c] for c in ("source", "request_number", "created")}
        return pa.table({c: asks[c] for c in ("source", "request_number", "measure", "created")} | named)

    kept = requests.select("source", "request_number", "measure", "created", *[F.col(c).alias(f"first_{c}") for c in ("source", "request_number", "created")])
    found = asking.groupBy(*cube).cogroup(reports.groupBy(*cube)).applyInArrow(judge, StructType(kept.schema.fields))
    return found.filter("first_created < created")
