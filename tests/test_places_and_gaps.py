"""Nearest places, landmark distances, gaps in the property panel and saved models."""

import math
import random

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer

from tessera.ml.property import fill_gaps
from tessera.ml.saved import saved_models
from tessera.ml.stages import sql_feature_stage
from tessera.operators.graph import bfs_distances, distance_bounds, landmark_distances
from tessera.operators.panel import panel_schema, yearly_values
from tessera.operators.places import nearest_places


def metres(a, b):
    (x, y), (u, v) = [tuple(map(math.radians, p)) for p in (a, b)]
    half = math.sin((u - x) / 2) ** 2 + math.cos(x) * math.cos(u) * math.sin((v - y) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(half)))


def test_nearest_place_anywhere_on_the_globe(spark):
    draw = random.Random(4)
    # Most places and points crowd in one town; the others lie anywhere, at the poles and at the 180th meridian.
    places = [(f"p{i:03}", 49 + draw.random() / 5, -123 + draw.random() / 5) for i in range(150)]
    places += [("pole", 90.0, 12.0), ("far", -45.0, 179.9), ("far", 10.0, 10.0), ("twin", 10.0, 10.0)]
    points = [(i, 49 + draw.random() / 5, -123 + draw.random() / 5) for i in range(200)]
    points += [(200 + i, draw.uniform(-90, 90), draw.uniform(-180, 180)) for i in range(100)] + [(900, -45.0, -179.9), (901, 89.0, -168.0), (902, 10.0, 10.0)]
    shape = "id long, lat double, lon double"
    got = {r.id: (r.place, r.distance_m) for r in nearest_places(
        spark.createDataFrame(points, shape), spark.createDataFrame(places + places, "place string, lat double, lon double")).collect()}
    for i, *point in points:
        distance, place = min((metres(point, p[1:]), p[0]) for p in places)
        assert got[i][0] == place and abs(got[i][1] - distance) < 0.01
    assert len(got) == len(points)
    assert nearest_places(spark.createDataFrame(points, shape), spark.createDataFrame([], "place string, lat double, lon double")).count() == 0


def test_landmark_distances_bound_every_search(spark):
    draw = random.Random(8)
    edges = spark.createDataFrame([(draw.randrange(60), draw.randrange(60)) for _ in range(90)] + [(3, None), (70, 71)], "src long, dst long")
    distances = landmark_distances(edges, [1, 5, 5, 99])
    rows = {(r.landmark, r.node): (r.from_landmark, r.to_landmark) for r in distances.collect()}
    assert rows[99, 99] == (0, 0) and {k for k, _ in rows} == {1, 5, 99}
    exact = {s: {r.node: r.distance for r in bfs_distances(spark, edges, s, 100).collect()} for s in (1, 5, 7, 20)}
    assert all({n: d[0] for (k, n), d in rows.items() if k == s and d[0] is not None} == exact[s] for s in (1, 5))
    pairs = [(s, n) for s in exact for n in exact[s]]
    bounds = distance_bounds(distances, spark.createDataFrame(pairs, "src long, dst long")).collect()
    assert len(bounds) == len(pairs)
    assert all(b.least <= exact[b.src][b.dst] and (b.most is None or exact[b.src][b.dst] <= b.most) for b in bounds)


def test_gaps_are_filled_from_what_is_known(spark):
    static = ["YEAR_BUILT"]
    rows = []
    for i in range(60):
        row = [i, None if i % 7 == 0 else 1990.0]
        for year in range(2006, 2025):
            row += [None if (i + year) % 31 == 0 else 1000.0 * (i + 1), None if (i * year) % 37 == 1 else 5000.0 * (i + 1) + year, None if i == 3 else 2]
        rows.append(tuple(row))
    panel = spark.createDataFrame(rows, panel_schema(2006, 2024, static))
    filled, scores = fill_gaps(yearly_values(panel, static), trees=10, static_cols=static)
    known = {(r[0], y): r[2 + 3 * (y - 2006):4 + 3 * (y - 2006)] for r in rows for y in range(2006, 2025)}
    got = {(r.property_id, r.YEAR): (r.IMPROVEMENT_VALUE, r.LAND_VALUE) for r in filled.collect()}
    assert set(got) == {key for key, values in known.items() if None in values}
    for key, values in got.items():
        for kind, (value, before) in enumerate(zip(values, known[key], strict=True)):
            every = [v[kind] for v in known.values() if v[kind] is not None]
            assert value == before if before is not None else min(every) <= value <= max(every)
    assert all(s.n > 0 and s.r2 > 0.8 for s in scores.collect())
    unknown = fill_gaps(yearly_values(panel.selectExpr(*[f"CAST(NULL AS DOUBLE) AS {c}" if "LAND" in c else c for c in panel.columns]), static),
                        trees=5, static_cols=static)[0]
    assert unknown.count() == 60 * 19 and unknown.where("LAND_VALUE IS NOT NULL OR IMPROVEMENT_VALUE IS NULL").count() == 0


def test_changed_data_gets_a_new_model(spark, scratch):
    fitted = []

    def fit(kinds):
        fitted.append(kinds)
        return {kind: PipelineModel(stages=[SQLTransformer(statement="SELECT * FROM __THIS__")]) for kind in kinds}

    for size in (5, 5, 6):
        saved_models(spark.range(size), "model", ["a", "b"], fit, scratch)
    assert fitted == [["a", "b"], ["a", "b"]]


def test_saved_colour_stages_take_either_range_of_channels(spark):
    bytes_ = spark.createDataFrame([(255, 51, 0), (10, 20, 30)], "R int, G int, B int")
    shares = bytes_.selectExpr("R / 255 AS R", "G / 255 AS G", "B / 255 AS B")
    for kind, columns in (("hsv", ["H", "S", "V"]), ("lab", ["labL", "labA", "labB"])):
        a, b = (sql_feature_stage(kind, scale=scale).transform(df).select(*columns).collect() for df, scale in ((bytes_, 255), (shares, 1)))
        assert all(math.isclose(x, y, abs_tol=1e-9) for p, q in zip(a, b, strict=True) for x, y in zip(p, q, strict=True))
