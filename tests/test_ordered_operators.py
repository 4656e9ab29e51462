"""Ordered operators against brute force on built rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from marketlens.operators.graph import connected_components
from marketlens.operators.windows import global_row_number, number_runs, top_n_per_group


def ts(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)


def test_scenario_runs(spark):
    df = spark.createDataFrame([("c", i, v) for i, v in enumerate(["A", "A", "B", "A"])] + [("d", 0, None), ("d", 1, "Z")],
                               "k string, day int, fp string")
    got = {(r.k, r.day): r.scenario for r in number_runs(df.repartition(3), "k", "day", ["fp"]).collect()}
    assert [got[("c", i)] for i in range(4)] == [0, 0, 1, 2]
    assert [got[("d", i)] for i in range(2)] == [0, 0]


def test_top_n_matches_brute_force(spark):
    rnd = random.Random(7)
    data = [(g, f"a{i:03d}", float(rnd.randint(0, 20))) for g in range(3) for i in range(200)]
    df = spark.createDataFrame(data, "g int, asin string, v double")
    got = {(r.g, r.rank): r.asin for r in top_n_per_group(df, ["g"], [F.col("v").desc(), F.col("asin")], 10,
                                                           "asin", buckets=8).collect()}
    for g in range(3):
        expect = sorted([x for x in data if x[0] == g], key=lambda x: (-x[2], x[1]))[:10]
        assert [got[(g, i + 1)] for i in range(10)] == [x[1] for x in expect]


def test_global_row_number(spark):
    rnd = random.Random(3)
    data = [(f"k{i:04d}", float(rnd.randint(0, 50))) for i in range(500)]
    df = spark.createDataFrame(data, "k string, v double").repartition(7)
    got = {r.k: r.rank for r in global_row_number(df, [F.col("v").desc(), F.col("k")]).collect()}
    expect = sorted(data, key=lambda x: (-x[1], x[0]))
    assert [got[k] for k, _ in expect] == list(range(1, 501))


def test_connected_components_brute_force(spark):
    rnd = random.Random(11)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(90)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    expect = {n: min(g) for g in groups.values() for n in g}
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                               spark.createDataFrame(edges, "src string, dst string"))
    assert {r.node: r.component for r in got.collect()} == expect


def test_event_durations_match_brute_force_with_a_hot_listing(spark):
    import pandas as pd

    from marketlens.operators.windows import event_durations

    rnd = random.Random(5)
    base = dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(600):
        key = "HOT" if i % 3 else f"K{i % 7}"
        when = base + dt.timedelta(seconds=rnd.randint(0, 40 * 86400))
        value = rnd.choice([None, -1.0, 5.0, 6.0, 7.0])
        rows.append((key, when, value))
    df = spark.createDataFrame(rows, "k string, ts timestamp, v double").repartition(5)
    got = sorted((r.k, r.ts, r.duration_seconds) for r in event_durations(df, "k", "ts", "v").collect())
    pdf = pd.DataFrame(rows, columns=["k", "ts", "v"]).sort_values(["k", "ts"], kind="stable")
    pdf["next"] = pdf.groupby("k")["ts"].shift(-1)
    expect = []
    for r in pdf.itertuples(index=False):
        if r.v is None or pd.isna(r.v) or r.v == -1.0:
            continue
        secs = None if pd.isna(r.next) else int((r.next - r.ts).total_seconds() // 1)
        expect.append((r.k, r.ts.to_pydatetime().replace(tzinfo=None), secs))
    norm = sorted((k, t.replace(tzinfo=None) if t.tzinfo else t, s) for k, t, s in got)
    assert norm == sorted(expect)
