"""Nearest sites and borrowed zip locations, on made-up places."""

import numpy as np

from sellerlens.operators.geocode import CITY, LAT, LNG, ZIP, fill_locations
from sellerlens.operators.nearest import nearest_site


def test_nearest_site_matches_all_pairs(spark):
    random = np.random.default_rng(3)

    def places(n):
        """Some all over the globe, some crowded, some at the poles and the date line."""
        wide = np.stack([random.uniform(-90, 90, n), random.uniform(-180, 180, n)], 1)
        crowded = random.normal([-23.5, -46.6], 0.05, (n, 2))
        return np.concatenate([wide, crowded, [[90, 0], [-90, 12], [0, 180], [0, -180], [0, 0]]]).tolist()

    points = [(i, i % 3, lat, lng) for i, (lat, lng) in enumerate(places(60))] + [(998, 0, None, 1.0), (999, 7, 1.0, 1.0)]
    sites = [(i % 3, lat, lng) for i, (lat, lng) in enumerate(places(40))] + [(0, None, None)]
    schema = "kind int, lat double, lng double"
    found = nearest_site(spark.createDataFrame(points, f"id int, {schema}"), spark.createDataFrame(sites, schema), ["kind"], ["id"])

    def km(a, b):
        (p, l), (q, m) = np.radians(a), np.radians(b)
        h = np.sin((q - p) / 2) ** 2 + np.cos(p) * np.cos(q) * np.sin((m - l) / 2) ** 2
        return 2 * 6371.0088 * np.arcsin(np.sqrt(min(h, 1)))

    want = {i: min(km(x, y) for j, *y in sites if j == k and y[0] is not None) for i, k, *x in points if i < 998}
    got = {r.id: r.km for r in found.collect()}
    assert got.keys() == want.keys() and all(abs(got[i] - want[i]) < 1e-6 for i in want)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_zips_borrow_the_location_of_their_neighbours(spark):
    known = [("01001", "a", 1.0, 10.0), ("01002", "a", 3.0, 20.0), ("01900", "a", 8.0, 60.0), ("5", "a", 7.0, 7.0)]
    centroids = spark.createDataFrame(known, f"{ZIP} string, {CITY} string, {LAT} double, {LNG} double")
    zips = ["01001", "1001", "01009", "1009", "01999", "09999", "77777", "5", "51234", "", None, "01001", "010012"]
    found = fill_locations(spark.createDataFrame([(z,) for z in zips], "zip string"), centroids).collect()
    assert {r.zip: (r.lat, r.lng, r.matched) for r in found} == {
        "01001": (1.0, 10.0, 5), "1001": (1.0, 10.0, 5), "01009": (2.0, 15.0, 4), "1009": (2.0, 15.0, 4),
        "01999": (8.0, 60.0, 3), "09999": (4.0, 30.0, 1), "77777": (None, None, 0), "5": (4.0, 30.0, 1),
        "51234": (7.0, 7.0, 1), "": (4.0, 30.0, 1), "010012": (1.0, 10.0, 5),
    }
