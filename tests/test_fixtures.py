"""Hand-built edge cases for the cohort build, cleaning and page ingestion."""

import json
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenure.functions.time import parse_utc
from tenure.operators import clean as C
from tenure.operators import cohort
from tenure.operators import profile as P
from tenure.plans.contributors import PR_ROLES, rename_features
from tenure.sources import pages as pg
from tenure.sources.flatten import flatten

# id, user, created_at, merged_at, association (made-up contributors)
EVENTS = """11,1,2020-01-01T00:00:00Z,2020-01-02T00:00:00Z,NONE
12,1,2020-01-11T00:00:00Z,,NONE
13,1,2020-01-31T00:00:00Z,2020-03-01T00:00:00Z,CONTRIBUTOR
14,1,2020-02-10T00:00:00Z,,MEMBER
21,2,2020-01-01T23:00:00Z,,NONE
22,2,2020-01-02T22:00:00Z,,NONE
23,2,2020-01-03T21:00:00Z,,NONE
31,3,2020-01-01T00:00:00Z,,NONE
32,3,2020-01-02T00:00:00Z,,NONE
33,3,2020-01-03T00:00:00Z,,NONE
34,3,2020-07-01T00:00:00Z,,NONE
41,4,2020-01-01T00:00:00Z,,NONE
42,4,2020-01-02T00:00:00Z,,NONE
43,4,2020-01-03T00:00:00Z,,NONE
44,4,2020-07-01T00:00:01Z,,NONE
51,5,2020-01-01T00:00:00Z,,NONE
52,5,2020-01-02T00:00:00Z,,NONE
54,5,2020-01-03T00:00:00Z,,MEMBER
53,5,2020-01-03T00:00:00Z,,CONTRIBUTOR
61,6,2020-01-01T00:00:00Z,,NONE
62,6,2020-01-02T00:00:00Z,,NONE
63,6,2020-01-03T00:00:00Z,,NONE
64,6,2020-01-03T00:00:00Z,,NONE
65,6,2020-01-04T00:00:00Z,,NONE
71,7,2020-01-01T00:00:00Z,,NONE
72,7,2020-01-02T00:00:00Z,,NONE
81,8,2021-10-01T00:00:00Z,,NONE
82,8,2021-10-02T00:00:00Z,,NONE
83,8,2021-10-03T00:00:00Z,,NONE
84,8,2021-10-04T00:00:00Z,,NONE
91,9,2021-07-01T00:00:00Z,,NONE
92,9,2021-07-02T00:00:00Z,,MEMBER
93,9,2021-07-04T00:00:00Z,,
101,,2020-01-01T00:00:00Z,,NONE
102,,2020-01-02T00:00:00Z,,NONE
103,,2020-01-03T00:00:00Z,,NONE
104,,2021-12-31T00:00:00Z,,NONE"""


def fixture_events(spark):
    rows = []
    for line in EVENTS.splitlines():
        i, u, c, m, a = line.split(",")
        rows.append((int(i), int(u) if u else None, c, m or None, a or None))
    df = spark.createDataFrame(rows, "id bigint, user_id bigint, created_at string, merged_at string, author_association string")
    return df.select(
        "id", "user_id", parse_utc("created_at").alias("ts"), F.col("merged_at").isNotNull().alias("merged"),
        parse_utc("merged_at").alias("merged_ts"), "author_association",
    )


EXPECTED = {
    1: (2 / 3, "CONTRIBUTOR", 15.0, 30, 1),
    2: (0.0, "NONE", 0.0, 1, 0),
    3: (0.0, "NONE", 1.0, 2, 1),
    4: (0.0, "NONE", 1.0, 2, 0),
    5: (0.0, "CONTRIBUTOR", 1.0, 2, 0),
    6: (0.0, "NONE", 1.0, 2, 1),
    9: (0.0, "MEMBER", 1.5, 3, 0),
}


def test_cohort_edge_cases(spark):
    ds = rename_features(cohort.build_dataset(fixture_events(spark).repartition(5), PR_ROLES, n=3, window="180 days"))
    got = {r["user_id"]: (r["frac_merged"], r["author_association"], r["avg_days_between_prs"],
                          r["days_to_reach_Nth_pr"], r["label"]) for r in ds.collect()}
    assert set(got) == set(EXPECTED)
    for user, want in EXPECTED.items():
        assert got[user][0] == pytest.approx(want[0])
        assert got[user][1:] == want[1:], user


def test_success_as_of_cutoff(spark):
    ds = cohort.build_dataset(fixture_events(spark), PR_ROLES, n=3, window="180 days", success_as_of=True)
    frac = {r["user_id"]: r["frac_success"] for r in ds.collect()}
    assert frac[1] == pytest.approx(1 / 3)


def test_later_events_do_not_change_features(spark):
    ev = fixture_events(spark)
    moved = ev.withColumn("merged", F.when(F.col("id") == 14, F.lit(True)).otherwise(F.col("merged")))
    a = cohort.entity_features(ev, PR_ROLES, 3).collect()
    b = cohort.entity_features(moved, PR_ROLES, 3).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_larger_n_never_adds_entities(spark):
    ev = fixture_events(spark)
    sizes = [cohort.build_dataset(ev, PR_ROLES, n=n).count() for n in (2, 3, 4, 5)]
    assert sizes == sorted(sizes, reverse=True)


def cleaning_table(spark):
    """Made-up 100-row table exercising each cleaning rule."""
    rows = []
    for i in range(100):
        score = float("nan") if i < 10 else (None if i < 20 else float(i))
        rows.append((
            i, None, "x", "x" if i < 50 else None, f"https://x.example/{i}",
            None if i < 95 else f"s{i}", None if i < 96 else f"t{i}", "only" if i == 0 else None, score,
            None if i >= 90 else f"2020-01-{1 + i % 28:02d}T00:00:{i % 60:02d}Z",
        ))
    schema = ("id bigint, empty string, constant string, constant_or_null string, `user.Avatar_URL` string, "
              "sparse_95 string, sparse_96 string, body string, score double, closed_at string")
    return spark.createDataFrame(rows, schema)


def test_cleaning_rules(spark):
    df = cleaning_table(spark)
    result = C.clean(df, protect=("id",))
    dropped = dict(result.report)
    assert dropped == {"empty": "empty", "user.Avatar_URL": "url", "constant": "constant", "sparse_96": "sparse"}
    out = result.table
    assert set(out.columns) == {"id", "constant_or_null", "sparse_95", "body", "score", "closed_at"}
    assert isinstance(out.schema["closed_at"].dataType, T.TimestampType)
    assert out.where("body = 'no_description'").count() == 99
    audit = {r["column_name"]: r for r in P.audit(df).collect()}
    assert audit["score"]["missing"] == 20 and audit["score"]["pct_missing"] == 20.0
    assert audit["sparse_95"]["distinct_values"] == 5


def test_approximate_profiles_stay_within_bounds(spark, data_dir):
    import os

    from tenure.plans import raw

    folder = os.path.join(data_dir, "sf0.01")
    exact = {r["column_name"]: r for r in raw.audit_raw_columns(spark, folder).collect()}
    approx = {r["column_name"]: r for r in raw.approx_audit_columns(spark, folder).collect()}
    for name, e in exact.items():
        a = approx[name]
        assert a["missing"] == e["missing"]
        assert abs(a["distinct_values"] - e["distinct_values"]) <= 0.05 * e["distinct_values"]


def test_pages_become_flat_records(spark):
    # made-up API pages: a null author, a key on one page only, tricky text
    page1 = [
        {"id": 1, "title": "a", "body": 'line1\n  "quoted", back\\slash', "user": {"login": "u", "id": 7},
         "head": {"ref": "f", "sha": "s", "repo_id": 3}, "labels": ["bug"], "auto_merge": "squash"},
        {"id": 2, "title": "b", "body": None, "user": None, "labels": []},
    ]
    page2 = [{"id": 3, "title": "c", "user": {"login": "v", "id": 8}}]
    pages = spark.createDataFrame(
        [(1, 200, json.dumps(page1)), (2, 200, json.dumps(page2)), (3, 200, "[]"),
         (4, 502, "<html>bad gateway</html>"), (5, 200, '[{"id": 9')],
        "page_id bigint, status int, payload string",
    )
    recs = {r["id"]: r for r in pg.flat_page_records(pages).collect()}
    assert set(recs) == {1, 2, 3}
    assert recs[1]["body"] == 'line1\n  "quoted", back\\slash'
    assert recs[1]["user_id"] == 7 and recs[1]["head_repo_id"] == 3 and recs[1]["labels"] == ["bug"]
    assert recs[2]["user_id"] is None and recs[2]["user_login"] is None
    assert recs[3]["auto_merge"] is None and recs[3]["page_id"] == 2
    assert [r["page_id"] for r in pg.quarantined_pages(pages).collect()] == [5]
    assert {r["status"]: r["responses"] for r in pg.error_counts(pages).collect()} == {502: 1}


def test_flatten_keeps_order_and_nulls(spark):
    df = spark.createDataFrame(
        [(1, {"a": 1, "b": {"c": "x"}}, [1, 2]), (2, None, [])],
        "id bigint, s struct<a:bigint,b:struct<c:string>>, arr array<int>",
    )
    flat = flatten(df)
    assert flat.columns == ["id", "s_a", "s_b_c", "arr"]
    rows = {r["id"]: r for r in flat.collect()}
    assert rows[2]["s_a"] is None and rows[2]["s_b_c"] is None and rows[2]["arr"] == []


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 10]], "x double")
    r = P.describe_numeric(df, ["x"]).first()
    assert (r["q25"], r["q50"], r["q75"]) == (2.0, 3.0, 4.0)
    assert r["std"] == pytest.approx(math.sqrt(sum((v - 4) ** 2 for v in [1, 2, 3, 4, 10]) / 4))


def test_json_page_files(spark, tmp_path):
    # made-up downloaded pages: two pages of records and one empty page
    pages = [
        [{"id": 1, "title": "a", "body": "x\n\"y\", z\\\\", "user": None, "labels": ["l"]},
         {"id": 2, "title": "b", "user": {"login": "u", "id": 5}, "head": {"repo_id": 9}}],
        [{"id": 3, "title": "c", "auto_merge": "merge"}],
        [],
    ]
    for i, page in enumerate(pages):
        (tmp_path / f"page{i}.json").write_text(json.dumps(page, indent=2))
    flat = flatten(pg.read_json_pages(spark, str(tmp_path)))
    rows = {r["id"]: r for r in flat.collect()}
    assert set(rows) == {1, 2, 3}
    assert rows[1]["user_id"] is None and rows[1]["labels"] == ["l"]
    assert rows[1]["body"] == 'x\n"y", z\\\\'
    assert rows[2]["user_id"] == 5 and rows[2]["head_repo_id"] == 9
    assert rows[3]["auto_merge"] == "merge" and rows[2]["auto_merge"] is None
