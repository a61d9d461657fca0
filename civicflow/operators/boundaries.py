"""Finding the area that a coordinate lies in, from the boundaries of the area dimension."""

from __future__ import annotations

import json
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUMBER = r"([-+]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][-+]?\d+)?)"
_POINT = re.compile(rf"{_NUMBER}\s+{_NUMBER}")
# Areas are an administrative list. More codes than a tinyint holds cannot occur, repeated rows aside.
MAX_AREAS = 10_000

Polygon = list[np.ndarray]


def read_polygons(geom: str | None) -> list[Polygon]:
    """The polygons of ``MULTIPOLYGON (((x y, ...), ...), ...)`` text, each a list of rings; none if unreadable."""
    kind, _, body = (geom or "").strip().partition("(")
    if kind.strip().upper() != "MULTIPOLYGON":
        return []
    pairs = _POINT.sub(lambda m: f"[{float(m[1])},{float(m[2])}]", "(" + body)
    try:
        polygons = [[np.array(ring, float) for ring in rings] for rings in json.loads(pairs.replace("(", "[").replace(")", "]"))]
    except (ValueError, TypeError):
        return []
    rings = [ring for polygon in polygons for ring in polygon]
    return polygons if all(ring.ndim == 2 and ring.shape[1] == 2 for ring in rings) else []


def inside(polygon: Polygon, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Which points a polygon holds: those from which a ray to the right crosses its rings an odd number of times."""
    odd = np.zeros(len(x), bool)
    for ring in polygon:
        for (x1, y1), (x2, y2) in zip(ring, np.roll(ring, -1, axis=0)):
            if y1 != y2:
                odd ^= ((y1 > y) != (y2 > y)) & (x < (x2 - x1) * (y - y1) / (y2 - y1) + x1)
    return odd


def area_at(areas: DataFrame, longitude: str, latitude: str) -> Column:
    """The smallest ``area_number`` whose ``geom`` holds the point, as a tinyint; NULL if none does.

    The boundaries go to every task, so ``areas`` must be the small area dimension; a larger table raises an error.
    """
    rows = areas.filter("area_number is not null").select("area_number", "geom").distinct().limit(MAX_AREAS + 1).collect()
    if len(rows) > MAX_AREAS:
        raise ValueError(f"over {MAX_AREAS} areas")
    polygons = [(r.area_number, p) for r in sorted(rows, key=lambda r: r.area_number) for p in read_polygons(r.geom) if p]
    boxes = [(p[0].min(axis=0), p[0].max(axis=0)) for _, p in polygons]

    @F.pandas_udf("tinyint")
    def locate(x: pd.Series, y: pd.Series) -> pd.Series:
        points = np.column_stack([x.to_numpy(float, na_value=np.nan), y.to_numpy(float, na_value=np.nan)])
        found = np.full(len(points), np.nan)
        for (number, polygon), (low, high) in zip(polygons, boxes):
            near = np.flatnonzero(np.isnan(found) & ((points >= low) & (points <= high)).all(axis=1))
            if len(near):
                found[near[inside(polygon, *points[near].T)]] = number
        return pd.Series(found).astype("Int8")

    return locate(F.col(longitude), F.col(latitude))
