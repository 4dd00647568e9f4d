"""Approximate distinct counts stay within 15% of the exact count, and the
exact columns next to them are exact."""

import os

from conftest import data_dir
import oracle
from tidemark.plans import admissions as A
from tidemark.plans import admissions_sql as AS
from tidemark.plans import devices as V
from tidemark.plans import devices_sql as VS


def _within(est, exact):
    return est == 0 if exact == 0 else abs(est - exact) <= 0.15 * exact


def test_patients_per_department(spark):
    folder = os.path.join(data_dir(), "sf0.01")
    exact = {r[0]: (r[1], r[2]) for r in oracle.duck(folder).sql(
        "SELECT DID, count(DISTINCT NSS), count(*) FROM admissions GROUP BY DID").fetchall()}
    got = A.approx_patients_per_department(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        d, n = exact[r.DID]
        assert _within(r.patients, d) and r.rows == n


def test_patients_per_window(spark):
    folder = os.path.join(data_dir(), "sf0.01")
    sql = (f"SELECT t // 600000000 AS w, count(DISTINCT NSS), count(*) FROM (SELECT NSS, {AS.FECHA_US} AS t "
           "FROM admissions) WHERE t IS NOT NULL GROUP BY w")
    exact = {r[0]: (r[1], r[2]) for r in oracle.duck(folder).sql(sql).fetchall()}
    got = A.approx_patients_per_window(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        d, n = exact[int(r.window_start.timestamp()) // 600 if r.window_start.tzinfo else
                     int(r.window_start.replace(tzinfo=__import__("datetime").timezone.utc).timestamp()) // 600]
        assert _within(r.patients, d) and r.rows == n


def test_devices_per_window(spark):
    folder = os.path.join(data_dir(), "sf0.01")
    sql = (f"SELECT t // 600000000 AS w, count(DISTINCT id), count(*) FROM (SELECT id, {VS.TS_US} AS t "
           "FROM device_actions) WHERE t IS NOT NULL GROUP BY w")
    exact = {r[0]: (r[1], r[2]) for r in oracle.duck(folder).sql(sql).fetchall()}
    got = V.approx_devices_per_window(spark, folder).collect()
    assert len(got) == len(exact)
    import datetime as dt

    for r in got:
        d, n = exact[int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp()) // 600]
        assert _within(r.devices, d) and r.rows == n
