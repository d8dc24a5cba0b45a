"""Every job against its reference SQL (DuckDB over the same tables), and
brute-force checks for the jobs whose result SQL cannot state."""

import base64
import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest

from cellar.plans import feed_jobs, load_jobs, store_jobs


@pytest.fixture(scope="module")
def duck(small):
    con = duckdb.connect()
    for f in os.listdir(small):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{os.path.join(small, f)}'")
    return con


def normal(rows):
    out = []
    for r in rows:
        out.append(tuple(round(v, 9) if isinstance(v, float) else bytes(v) if isinstance(v, (bytearray, memoryview)) else v for v in r))
    return sorted(out, key=repr)


def java_double(x):
    if x != x or x in (float("inf"), float("-inf")):
        return {True: "NaN"}.get(x != x, "Infinity" if x > 0 else "-Infinity")
    if x == 0:
        return "-0.0" if str(x).startswith("-") else "0.0"
    mantissa = Decimal(repr(x))
    if 1e-3 <= abs(x) < 1e7:
        text = format(mantissa, "f")
        return text if "." in text else text + ".0"
    sign, ds, e = mantissa.as_tuple()
    ds = "".join(map(str, ds)).rstrip("0") or "0"
    power = len("".join(map(str, mantissa.as_tuple()[1]))) - 1 + e
    return ("-" if sign else "") + ds[0] + "." + (ds[1:] or "0") + "E" + str(power)


def text_of(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float):
        return java_double(v)
    if isinstance(v, dt.datetime):
        frac = f"{v.microsecond:06d}".rstrip("0")
        return v.strftime("%Y-%m-%d %H:%M:%S") + ("." + frac if frac else "")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return base64.b64encode(bytes(v)).decode()
    if isinstance(v, list):
        return "[" + ", ".join("null" if x is None else text_of(x) for x in v) + "]"
    if hasattr(v, "asDict"):
        return "{" + ", ".join("null" if x is None else text_of(x) for x in v) + "}"
    return str(v)


def test_java_double_text():
    assert [java_double(x) for x in (1e7, 12.5, 1.0, 0.001, 1e-4, 123456.789)] == ["1.0E7", "12.5", "1.0", "0.001", "1.0E-4", "123456.789"]


def test_stringify_matches_text_rules(spark, small):
    src = {r["profile_id"]: r for r in spark.read.parquet(os.path.join(small, "contract_profile.parquet")).collect()}
    out = feed_jobs.stringify_columns(spark, small).collect()
    assert len(out) == len(src)
    for r in out:
        s = src[r["profile_id"]]
        for c in r.asDict():
            if c != "profile_id":
                assert r[c] == text_of(s[c]), (c, s[c], r[c])


def test_profile_load_is_text_cells(spark, small):
    text = {r["profile_id"]: r.asDict() for r in feed_jobs.stringify_columns(spark, small).collect()}
    cells = load_jobs.load_profile_bulk(spark, small).collect()
    assert len(cells) == 12 * len(text)
    for c in cells:
        row = text[int(c["rowkey"])]
        want = c["rowkey"] if c["qualifier"] == "profile_id" else row[c["qualifier"]]
        assert c["value"] == (want if want is not None else "")
        assert c["family"] == "d" and c["ts"] == dt.datetime(2024, 7, 1)
    typed = sorted(tuple(r) for r in feed_jobs.typed_source_to_cells(spark, small).collect())
    assert typed == sorted(tuple(r) for r in cells)


def test_approx_distinct_within_two_percent(spark, duck, small):
    exact = duck.execute(
        "SELECT count(DISTINCT cod_sistema_origem || '|' || num_cpf_cnpj_contrato || '|' || cod_operadora || '|' || cod_conta_contrato_dl) FROM segment_feed"
    ).fetchall()[0][0]
    est = feed_jobs.approx_distinct_row_keys(spark, small).first()[0]
    assert abs(est - exact) <= 0.02 * exact


def test_csv_load_is_extract_of_parsed_rows(spark, small):
    parsed = feed_jobs.csv_source(spark, small)
    bad = feed_jobs.csv_bad_lines(spark, small)
    lines = spark.read.parquet(os.path.join(small, "feed_csv_lines.parquet"))
    nonempty = lines.where("line_no > 1 AND regexp_replace(line, '\\r$', '') != ''").count()
    assert parsed.count() + bad.count() == nonempty


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [feed_jobs.dedup_by_row_key, feed_jobs.rows_to_cells_bulk, store_jobs.current_cells, store_jobs.cells_to_rows, feed_jobs.csv_source])
def test_plans_stay_in_the_jvm(spark, small, job):
    plan = plan_text(job(spark, small))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "ExistingRDD"):
        assert marker not in plan


def test_segment_filter_reaches_the_scan(spark, small):
    plan = plan_text(feed_jobs.segment_extract(spark, small))
    assert "EqualTo(cod_segmentacao_im,2)" in plan
