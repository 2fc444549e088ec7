"""Jobs whose result is approximate or iterative, checked against brute force in pandas/numpy."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from tarmac.operators import causes, traffic
from tarmac.plans import jobs
from tarmac.plans.dashboard import render_dashboard
from tarmac.sources.flights import load_flights

from .conftest import data_root


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="module")
def clean_pd(spark, data_dir):
    return load_flights(spark, data_dir, extra=True).toPandas()


def _rank_ok(values, got, q):
    values = np.sort(np.asarray(values))
    n = len(values)
    target = math.ceil(q * n)
    tol = max(1, math.floor(0.01 * n))
    positions = np.nonzero(values == got)[0] + 1
    return len(positions) > 0 and np.min(np.abs(positions - target)) <= tol


def test_approx_quantiles_are_actual_values_within_rank_error(spark, data_dir, clean_pd):
    got = jobs.approx_delay_quantiles_by_route_job(spark, data_dir).toPandas()
    groups = {k: g["arr_delay"].dropna().to_numpy() for k, g in clean_pd.groupby(["origin", "dest"], dropna=False)}
    for row in got.itertuples():
        key = [k for k in groups if (k[0] == row.origin or (pd.isna(k[0]) and pd.isna(row.origin))) and (k[1] == row.dest or (pd.isna(k[1]) and pd.isna(row.dest)))]
        vals = groups[key[0]]
        assert row.measured == len(vals)
        if len(vals) == 0:
            assert pd.isna(row.p50) and pd.isna(row.p99)
            continue
        assert row.p50 <= row.p90 <= row.p99
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _rank_ok(vals, v, q), (row, q)


def test_approx_distinct_within_tolerance(spark, data_dir, clean_pd):
    got = jobs.approx_distinct_flights_by_day_job(spark, data_dir).toPandas().set_index("flight_date")
    kept = clean_pd.dropna(subset=["flight_date", "flight_number"])
    exact = kept.groupby("flight_date").apply(lambda g: len(set(zip(g.airline, g.flight_number))))
    assert len(got) == len(exact)
    for day, n in exact.items():
        assert abs(got.loc[day, "flights_estimate"] - n) <= 0.02 * n


def test_approx_tails_within_tolerance(spark, data_dir):
    raw = pd.read_parquet(os.path.join(data_dir, "flight_records.parquet"))
    got = jobs.approx_distinct_tails_by_airline_job(spark, data_dir).toPandas().set_index("airline")
    exact = raw.groupby("Reporting_Airline")["Tail_Number"].nunique()
    assert set(got.index) == set(exact.index)
    for airline, n in exact.items():
        assert abs(got.loc[airline, "tails_estimate"] - n) <= 0.05 * n


def test_heavy_routes_bounds(spark, data_dir):
    raw = pd.read_parquet(os.path.join(data_dir, "flight_records.parquet"))
    n = len(raw)
    counts = raw.groupby(["Origin", "Dest"], dropna=False).size()
    got = jobs.approx_heavy_routes_job(spark, data_dir).toPandas()
    got_keys = {(r.origin, r.dest) for r in got.itertuples()}
    for (o, d), c in counts.items():
        if c >= 0.005 * n:
            assert (o, d) in got_keys
    for r in got.itertuples():
        exact = counts[(r.origin, r.dest)]
        assert exact >= 0.8 * 0.005 * n
        assert abs(r.est_flights - exact) <= 0.001 * n


def test_pagerank_matches_power_iteration(spark, data_dir, clean_pd):
    got = jobs.route_network_pagerank_job(spark, data_dir).toPandas().set_index("airport")["pagerank"]
    rows = clean_pd.dropna(subset=["origin", "dest"])
    nodes = sorted(set(clean_pd["origin"].dropna()) | set(clean_pd["dest"].dropna()))
    idx = {a: i for i, a in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for (o, d), c in rows.groupby(["origin", "dest"]).size().items():
        w[idx[o], idx[d]] += c
    out = w.sum(axis=1)
    pr = np.full(n, 1.0 / n)
    for _ in range(1000):
        flow = np.zeros(n)
        nz = out > 0
        flow += (pr[nz, None] * w[nz] / out[nz, None]).sum(axis=0)
        new = 0.15 / n + 0.85 * (flow + pr[~nz].sum() / n)
        if np.max(np.abs(new - pr)) < 1e-15:
            pr = new
            break
        pr = new
    assert len(got) == n
    assert abs(got.sum() - 1) < 1e-6
    for a, i in idx.items():
        assert abs(got[a] - pr[i]) <= 1e-4 * pr[i]


def test_dashboard_without_lookup_keeps_other_panels(spark, data_dir):
    flights = load_flights(spark, data_dir)
    board = render_dashboard(flights, None)
    assert board.traffic.count() == 0
    assert board.causes.count() == 5
    assert board.kpis.first()["total_flights"] > 0


def test_column_profile_brute_force(spark, data_dir):
    raw = pd.read_parquet(os.path.join(data_dir, "flight_records.parquet"))
    got = jobs.column_profile_job(spark, data_dir).toPandas().set_index("column_name")
    assert len(got) == 23
    for col in raw.columns:
        s = raw[col]
        row = got.loc[col]
        assert row["rows"] == len(s)
        assert row["nulls"] == s.isna().sum()
        assert row["distinct_values"] == s.dropna().nunique()
        if col == "loaded_at":
            ts = s.dropna().dt.tz_convert("UTC")
            assert row["min_value"] == ts.min().strftime("%Y-%m-%d %H:%M:%S")
            assert row["max_value"] == ts.max().strftime("%Y-%m-%d %H:%M:%S")
        else:
            vals = sorted(s.dropna().tolist(), key=lambda x: [ord(ch) for ch in x])
            assert row["min_value"] == vals[0] and row["max_value"] == vals[-1]
    assert got.loc["ArrDelay", "unparsable"] == (raw["ArrDelay"].notna() & ~raw["ArrDelay"].str.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)").fillna(False)).sum()
    assert got.loc["Origin", "unparsable"] == 0
