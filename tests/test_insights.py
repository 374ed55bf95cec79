"""Camera and incident insights against values worked out by hand."""

from __future__ import annotations

from fleetlake.operators import incidents, insights


def _rows(df):
    return {tuple(str(v) if hasattr(v, "year") else v for v in r) for r in df.collect()}


def _timed(spark, rows, schema, *times):
    df = spark.createDataFrame(rows, schema)
    return df.withColumns({t: df[t].cast("timestamp") for t in times})


def test_dwell_and_travel_times_of_cameras(spark):
    passages = _timed(spark, [
        ("a", 1, "c1", "2026-03-01 23:59:50", "2026-03-02 00:00:10"),
        ("a", 2, "c2", "2026-03-02 00:15:10", "2026-03-02 00:15:10"),  # just within fifteen minutes
        ("a", 3, "c1", "2026-03-02 00:30:11", "2026-03-02 00:30:12"),  # a second too late
        ("b", 1, "c1", "2026-03-01 10:00:00", "2026-03-01 10:00:04"),
        ("b", 2, "c2", "2026-03-01 10:01:04", "2026-03-01 10:01:05"),
    ], "deviceId string, seq int, cameraId string, first_ts string, last_ts string", "first_ts", "last_ts")
    assert _rows(insights.camera_dwell_times(passages)) == {
        ("c1", "2026-03-01", 2, 2, 4.0, 20.0, 20.0), ("c1", "2026-03-02", 1, 1, 1.0, 1.0, 1.0),
        ("c2", "2026-03-01", 1, 1, 1.0, 1.0, 1.0), ("c2", "2026-03-02", 1, 1, 0.0, 0.0, 0.0)}
    assert _rows(insights.camera_travel_times(passages)) == {("c1", "c2", 2, 2, 60.0, 900.0, 60.0)}


def test_incidents_belong_to_the_reading_before_them(spark):
    weather = _timed(spark, [
        ("w1", "a", "2026-03-01 10:00:00", " rain\t", 1.0), ("w1", "a", "2026-03-01 10:00:00", " rain\t", 1.0),
        ("w2", "a", "2026-03-01 10:59:00", "Rain", 1.0), ("w3", "a", "2026-03-01 11:30:00", "hail", 1.0),
        ("w4", None, "2026-03-01 10:00:00", "Rain", 1.0),
    ], "id string, deviceId string, timestamp string, weatherCondition string, temperature double", "timestamp")
    reports = _timed(spark, [
        ("e1", "a", "i1", "Fire", "2026-03-01 11:01:00", "Active"),  # the reading of the hour before
        ("e2", "a", "i1", "Fire", "2026-03-01 11:30:00", "Resolved"),
        ("e3", "a", "i2", "Accident", "2026-03-01 11:40:00", "Active"),  # just ten minutes after
        ("e4", "a", "i3", "Accident", "2026-03-01 11:40:01", "Active"),  # too late
        ("e5", "a", "i4", " none", "2026-03-01 10:00:00", "Active"), ("e6", "a", "i5", None, "2026-03-01 10:00:00", "Active"),
    ], "id string, deviceId string, incidentId string, type string, timestamp string, status string", "timestamp")
    assert _rows(incidents.rate_by_weather(reports, weather)) == {
        ("Rain", "2026-03-01 10:00:00", 2, 1, 0.5), (None, "2026-03-01 11:00:00", 1, 1, 1.0)}


def test_evidence_is_near_an_incident_in_time_and_place(spark):
    reports = _timed(spark, [
        ("e1", "a", "i1", "Fire", "2026-03-01 10:00:00", "[0.0, 0.0]"),
        ("e2", "a", "i1", "Fire", "2026-03-01 12:00:00", "[5.0, 5.0]"),  # only the first report counts
        ("e3", "a", "i2", " None", "2026-03-01 10:00:00", "[0.0, 0.0]"), ("e4", "a", "i3", "Fire", "2026-03-01 10:00:00", "[0.0]"),
    ], "id string, deviceId string, incidentId string, type string, timestamp string, location string", "timestamp")
    sightings = _timed(spark, [
        ("s1", None, "c1", "2026-03-01 09:55:00", "[0.01, 0.0]", "jpg"),  # on both bounds
        ("s1", None, "c1", "2026-03-01 09:55:00", "[0.01, 0.0]", "jpg"),
        ("s2", "b", None, "2026-03-01 10:05:00", "[0.0, -0.01]", "jpg"),
        ("s3", "b", "c1", "2026-03-01 10:05:01", "[0.0, 0.0]", "jpg"), ("s4", "b", "c1", "2026-03-01 10:00:00", "[0.008, 0.008]", "jpg"),
        ("s5", "b", "c1", "2026-03-01 10:00:00", "[0.0, 0.0]", ""), ("s6", "b", "c1", "2026-03-01 12:00:00", "[5.0, 5.0]", "jpg"),
    ], "id string, deviceId string, cameraId string, timestamp string, location string, snapshot string", "timestamp")
    found = incidents.camera_evidence(reports, sightings).select("incidentId", "sighting_id", "cameraId", "deviceId", "distance_deg")
    assert sorted(map(tuple, found.collect())) == [("i1", "s1", "c1", None, 0.01), ("i1", "s2", None, "b", 0.01)]
