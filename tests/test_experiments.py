"""The A/B CTR test against a brute-force recomputation, and the t tail probability
against closed forms and table values."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedpulse.functions.stats import student_t_two_sided_p
from feedpulse.operators import experiments


@pytest.mark.parametrize(
    "t, dof, p",
    [
        (1.0, 1.0, 0.5),  # Cauchy: P(|T| > 1) = 1/2
        (2.0, 2.0, 1.0 - 2.0 / math.sqrt(6.0)),  # closed form for two degrees of freedom
        (2.0, 10.0, 0.0733880347707404),
        (2.228138851986274, 10.0, 0.05),  # two-sided 5% critical value, 10 dof
        (-2.0859634472658644, 20.0, 0.05),
        (1.959963984540054, 1e7, 0.05),  # approaches the normal
        (0.0, 5.0, 1.0),
    ],
)
def test_t_tail_probability(t, dof, p):
    assert math.isclose(student_t_two_sided_p(t, dof), p, rel_tol=1e-6, abs_tol=1e-9)


def test_t_tail_probability_undefined():
    assert student_t_two_sided_p(None, 3.0) is None
    assert student_t_two_sided_p(1.0, float("nan")) is None
    assert student_t_two_sided_p(float("inf"), 3.0) == 0.0


def _made_up_feed(spark):
    """Invented feed rows for the test: three buckets, dirty actions, repeats, a
    user with likes but no views, rows outside the range and a bucket of one user."""
    rng = random.Random(7)
    rows = []
    for user in range(1, 60):
        group = 2 if user == 59 else user % 2
        for _ in range(rng.randint(1, 25)):
            day = dt.datetime(2024, 2, rng.randint(1, 10), rng.randint(0, 23), rng.randint(0, 59))
            action = rng.choice(["view", "view", "view", "like", "share", None, " view", "Like"])
            rows.append((user, action, day, group))
        if user % 7 == 0:
            rows.append(rows[-1])  # a repeated row counts twice
    rows.append((1000, "like", dt.datetime(2024, 2, 3, 9), 0))  # likes, never views
    rows.append((1001, "view", dt.datetime(2024, 2, 11, 9), 1))  # after the range
    rows.append((1002, "view", dt.datetime(2024, 1, 31, 23, 59, 59), 1))  # before the range
    return spark.createDataFrame(rows, "user_id BIGINT, action STRING, time TIMESTAMP_NTZ, exp_group INT")


def _welch(a: np.ndarray, b: np.ndarray):
    va, vb = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
    t = (b.mean() - a.mean()) / math.sqrt(va + vb)
    dof = (va + vb) ** 2 / (va**2 / (len(a) - 1) + vb**2 / (len(b) - 1))
    return t, dof


def test_ab_test_matches_brute_force(spark):
    feed = _made_up_feed(spark)
    smoothing, sub_buckets = 5.0, 4
    got = experiments.ab_test_ctr(feed, "2024-02-01", "2024-02-10", [(0, 1), (1, 2), (0, 7)], smoothing, sub_buckets)
    got = {(r.control_group, r.treatment_group, r.method): r for r in got.collect()}

    pdf = feed.withColumn("sub_bucket", F.pmod(F.xxhash64("user_id"), F.lit(sub_buckets))).toPandas()
    pdf = pdf[(pdf.time >= "2024-02-01") & (pdf.time < "2024-02-11")]
    pdf["l"] = (pdf.action == "like").astype(int)
    pdf["v"] = (pdf.action == "view").astype(int)
    users = pdf.groupby(["exp_group", "user_id", "sub_bucket"])[["l", "v"]].sum().reset_index()
    users = users[users.v > 0]

    def units(group: int, method: str, control_group: int = 0) -> np.ndarray:
        u = users[users.exp_group == group]
        if method == "user_ctr":
            return (u.l / u.v).to_numpy()
        if method == "smoothed_ctr":
            g = u.l.sum() / u.v.sum()
            return ((u.l + smoothing * g) / (u.v + smoothing)).to_numpy()
        if method == "linearized_likes":
            control = users[users.exp_group == control_group]
            return (u.l - control.l.sum() / control.v.sum() * u.v).to_numpy()
        b = u.groupby("sub_bucket")[["l", "v"]].sum()
        return (b.l / b.v).to_numpy()

    # Bucket 7 has no users, so its pair is absent.
    assert set(got) == {(c, t, m) for c, t in [(0, 1), (1, 2)] for m in experiments.METHODS}
    for method in experiments.METHODS:
        a, b = units(0, method), units(1, method)
        row = got[(0, 1, method)]
        t, dof = _welch(a, b)
        assert (row.control_units, row.treatment_units) == (len(a), len(b))
        assert math.isclose(row.control_mean, a.mean(), rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(row.treatment_mean, b.mean(), rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(row.difference, b.mean() - a.mean(), rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(row.t_stat, t, rel_tol=1e-7)
        assert math.isclose(row.dof, dof, rel_tol=1e-7)
        assert math.isclose(row.p_value, student_t_two_sided_p(t, dof), rel_tol=1e-7)
        # Bucket 2 has one user: no variance, so no test.
        lone = got[(1, 2, method)]
        assert lone.treatment_units == 1 and lone.t_stat is None and lone.p_value is None


def test_ab_test_runs_python_only_on_result_rows(spark):
    feed = _made_up_feed(spark)
    df = experiments.ab_test_ctr(feed, "2024-02-01", "2024-02-10", [(0, 1)])
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    python = [i for i, line in enumerate(lines) if "EvalPython" in line]
    exchanges = [i for i, line in enumerate(lines) if "Exchange" in line]
    # One Python evaluation, printed above every exchange: it runs after all shuffles.
    assert len(python) == 1 and all(python[0] < i for i in exchanges)


def test_aa_test_on_every_user_repeats_the_ab_user_ctr_test(spark):
    feed = _made_up_feed(spark)
    whole = experiments.aa_test_ctr(feed, "2024-02-01", "2024-02-10", 0, 1, replicates=5, fraction=1.0).collect()
    ab = [
        r for r in experiments.ab_test_ctr(feed, "2024-02-01", "2024-02-10", [(0, 1)]).collect()
        if r.method == "user_ctr"
    ][0]
    assert sorted(r.replicate for r in whole) == [0, 1, 2, 3, 4]
    for r in whole:
        assert (r.units_a, r.units_b) == (ab.control_units, ab.treatment_units)
        assert math.isclose(r.t_stat, ab.t_stat, rel_tol=1e-9)
        assert math.isclose(r.p_value, ab.p_value, rel_tol=1e-9)
        assert r.significant == (ab.p_value < 0.05)


def test_aa_test_matches_brute_force_subsamples(spark):
    feed = _made_up_feed(spark)
    got = {r.replicate: r for r in experiments.aa_test_ctr(
        feed, "2024-02-01", "2024-02-10", 0, 1, replicates=6, fraction=0.5, alpha=0.2, seed=3
    ).collect()}
    pdf = feed.toPandas()
    pdf = pdf[(pdf.time >= "2024-02-01") & (pdf.time < "2024-02-11") & pdf.exp_group.isin([0, 1])]
    pdf["l"] = (pdf.action == "like").astype(int)
    pdf["v"] = (pdf.action == "view").astype(int)
    users = pdf.groupby(["exp_group", "user_id"])[["l", "v"]].sum().reset_index()
    users = users[users.v > 0]
    # Which users each replicate keeps, by the same hash the job uses.
    keys = spark.createDataFrame([(int(u), r) for u in users.user_id for r in range(6)], "user_id BIGINT, replicate INT")
    kept = {
        (row.user_id, row.replicate)
        for row in keys.where(F.pmod(F.xxhash64("user_id", "replicate", F.lit(3)), F.lit(1_000_000)) < 500_000).collect()
    }
    assert set(got) == set(range(6))
    for r in range(6):
        mask = [(int(u), r) in kept for u in users.user_id]
        chosen = users[mask]
        a = (chosen[chosen.exp_group == 0].l / chosen[chosen.exp_group == 0].v).to_numpy()
        b = (chosen[chosen.exp_group == 1].l / chosen[chosen.exp_group == 1].v).to_numpy()
        t, dof = _welch(a, b)
        row = got[r]
        assert (row.units_a, row.units_b) == (len(a), len(b))
        assert math.isclose(row.t_stat, t, rel_tol=1e-7)
        assert math.isclose(row.dof, dof, rel_tol=1e-7)
        assert row.significant == (student_t_two_sided_p(t, dof) < 0.2)


def test_p_values_compute_where_workers_cannot_import_the_package(tmp_path):
    # A fresh driver whose working folder is elsewhere: only the driver can import the
    # package, as on executors where it is not installed.
    import ast
    import os
    import subprocess
    import sys

    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = (
        "import sys\n"
        f"sys.path.insert(0, {root!r})\n"
        "from pyspark.sql import SparkSession, functions as F\n"
        "from feedpulse.functions.stats import two_sided_p_value\n"
        "spark = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "df = spark.createDataFrame([(2.0, 10.0), (None, 3.0)], 't DOUBLE, dof DOUBLE')\n"
        "print(sorted(str(r[0]) for r in df.select(two_sided_p_value(F.col('t'), F.col('dof'))).collect()))\n"
    )
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600
    )
    assert out.returncode == 0, out.stderr[-2000:]
    value, missing = ast.literal_eval(out.stdout.strip().splitlines()[-1])
    assert missing == "None" and math.isclose(float(value), 0.0733880347707404, rel_tol=1e-9)
