"""Ten staffing rows and five roster rows that exercise the model's rules:
padded keys, missing roles, zero and missing census, a key unknown to the
roster, a NULL key, a shared provider name, zero and unreadable beds and a
work date in another format."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from carelake.operators.model import build_dimension, build_fact, enrich, facility_attributes, with_state
from carelake.operators.standardize import standardize_provider, standardize_staffing
from carelake.plans import reports

STAFFING = [
    ("15009", "04/01/2024", 50, 40.0, 60.0, 100.0),
    ("15009", "04/02/2024", 80, 40.0, None, 120.0),
    ("15009", "05/01/2024", 0, 8.0, 8.0, 8.0),
    ("01A193", "04/01/2024", 20, None, None, None),
    ("01A193", "05/01/2024", None, 10.0, 10.0, 10.0),
    ("14E247", "05/01/2024", 30, 30.0, 30.0, 30.0),
    ("55001", "05/02/2024", 10, 10.0, 20.0, 20.0),
    ("999999", "04/01/2024", 10, 20.0, 20.0, 20.0),
    ("15009", "20240601", 25, 25.0, 25.0, 25.0),
    (None, "04/01/2024", 10, 5.0, 5.0, 0.0),
]
STAFFING_SCHEMA = ("provnum string, workdate string, mdscensus bigint, hrs_rn double, "
                   "hrs_lpn double, hrs_cna double")

ROSTER = [
    ("015009", "Alder House", "AL", "100"),
    ("01A193", "Birch Court", "AL", "40"),
    ("14E247", "Alder House", "IL", "20"),
    ("055001", "Cedar Lodge", "CA", "0"),
    ("777777", "Dune View", "TX", "N/A"),
]
ROSTER_SCHEMA = ("`cms certification number (ccn)` string, `provider name` string, "
                 "`provider state` string, `number of certified beds` string")

EXPECTED_FACT = [  # ccn, year_month, total hours, census, ratio, utilization
    ("015009", "2024-04", 200.0, 50, 4.0, 0.5),
    ("015009", "2024-04", 160.0, 80, 2.0, 0.8),
    ("015009", "2024-05", 24.0, 0, None, 0.0),
    ("01A193", "2024-04", 0.0, 20, 0.0, 0.5),
    ("01A193", "2024-05", 30.0, 0, None, 0.0),
    ("14E247", "2024-05", 90.0, 30, 3.0, 1.5),
    ("055001", "2024-05", 50.0, 10, 5.0, None),
    ("999999", "2024-04", 60.0, 10, 6.0, None),
    ("015009", None, 75.0, 25, 3.0, 0.25),
    (None, "2024-04", 10.0, 10, 1.0, None),
]


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def _same_multiset(got, want):
    key = lambda r: tuple("" if v is None else str(v) for v in r)
    got, want = sorted(got, key=key), sorted(want, key=key)
    assert len(got) == len(want), (got, want)
    for g, w in zip(got, want):
        assert all(_close(a, b) if isinstance(b, float) or b is None else a == b
                   for a, b in zip(g, w)), (g, w)


@pytest.fixture()
def model(spark):
    staffing = standardize_staffing(spark.createDataFrame(STAFFING, STAFFING_SCHEMA))
    roster = standardize_provider(spark.createDataFrame(ROSTER, ROSTER_SCHEMA))
    fact = build_fact(staffing, roster)
    return staffing, roster, fact


def test_fact(model):
    _, _, fact = model
    got = [tuple(r) for r in fact.select("ccn", "year_month", "total_nurse_hours", "mds_census",
                                         "nurse_to_patient_ratio", "bed_utilization_rate").collect()]
    _same_multiset(got, EXPECTED_FACT)


def test_dimension(model):
    _, roster, fact = model
    dim = build_dimension(fact, roster)
    rows = {r["ccn"]: tuple(r)[1:] for r in dim.collect()}
    assert len(rows) == 6 and "777777" not in rows
    assert rows["999999"] == (None, None, None) and rows[None] == (None, None, None)
    assert rows["14E247"] == ("Alder House", "IL", "20")


def test_monthly_kpis(model):
    _, _, fact = model
    got = [tuple(r) for r in reports.monthly_kpis(fact).collect()]
    _same_multiset(got, [("2024-04", 2.6, 0.6, 430.0, 34.0), ("2024-05", 4.0, 0.5, 194.0, 10.0),
                         (None, 3.0, 0.25, 75.0, 25.0)])


def test_facility_kpis(model):
    _, roster, fact = model
    enriched = enrich(fact, facility_attributes(roster))
    got = [tuple(r) for r in reports.facility_kpis(enriched).collect()]
    _same_multiset(got, [
        ("Alder House", "015009", 0.3875, 3.0, 459.0), ("Alder House", "14E247", 1.5, 3.0, 90.0),
        ("Birch Court", "01A193", 0.25, 0.0, 30.0), ("Cedar Lodge", "055001", None, 5.0, 50.0),
        (None, "999999", None, 6.0, 60.0), (None, None, None, 1.0, 10.0)])


def test_state_ranking_order(model):
    _, roster, fact = model
    got = [tuple(r) for r in reports.state_staffing_ranking(
        with_state(fact, facility_attributes(roster))).collect()]
    assert [r[0] for r in got] == [None, "CA", "IL", "AL"]
    assert [r[1] for r in got] == pytest.approx([6.0, 5.0, 3.0, 2.25])


def test_top_lists_order(model):
    _, roster, fact = model
    enriched = enrich(fact, facility_attributes(roster))
    util = [tuple(r) for r in reports.top_utilization_providers(enriched).collect()]
    assert [r[0] for r in util] == ["Alder House", "Birch Court", "Cedar Lodge", None]
    assert util[0][1] == pytest.approx(0.61) and util[2][1] is None and util[3][1] is None
    hours = [tuple(r) for r in reports.top_nurse_hours_providers(enriched).collect()]
    assert hours == [("Alder House", 549.0), (None, 70.0), ("Cedar Lodge", 50.0),
                     ("Birch Court", 30.0)]


def test_without_beds_column(spark):
    staffing = standardize_staffing(spark.createDataFrame(STAFFING, STAFFING_SCHEMA))
    roster = standardize_provider(
        spark.createDataFrame(ROSTER, ROSTER_SCHEMA).drop("number of certified beds"))
    fact = build_fact(staffing, roster)
    assert dict(fact.dtypes)["bed_utilization_rate"] == "double"
    assert fact.filter(F.col("bed_utilization_rate").isNotNull()).count() == 0
    assert build_dimension(fact, roster).columns == ["ccn", "provider_name", "facility_state"]


def test_repeated_roster_key_multiplies_rows(spark):
    staffing = standardize_staffing(spark.createDataFrame(STAFFING, STAFFING_SCHEMA))
    roster = standardize_provider(spark.createDataFrame(ROSTER + [ROSTER[0]], ROSTER_SCHEMA))
    fact = build_fact(staffing, roster)
    assert fact.count() == 14
    assert build_dimension(fact, roster).count() == 6


def test_unpadded_roster_key_gives_same_fact(spark, model):
    _, _, fact = model
    roster_rows = [("15009",) + ROSTER[0][1:]] + ROSTER[1:]
    staffing = standardize_staffing(spark.createDataFrame(STAFFING, STAFFING_SCHEMA))
    other = build_fact(staffing, standardize_provider(spark.createDataFrame(roster_rows, ROSTER_SCHEMA)))
    assert sorted(map(str, other.collect())) == sorted(map(str, fact.collect()))


def test_negative_census_gives_null_ratio(spark):
    rows = [("015009", "04/01/2024", -1, 8.0, 8.0, 8.0)]
    std = standardize_staffing(spark.createDataFrame(rows, STAFFING_SCHEMA))
    assert std.select("nurse_to_patient_ratio").first()[0] is None


def test_missing_staffing_column_is_named(spark):
    df = spark.createDataFrame(STAFFING, STAFFING_SCHEMA).drop("hrs_cna")
    with pytest.raises(ValueError, match="hrs_cna"):
        standardize_staffing(df)


def test_nan_hours_count_as_zero(spark):
    rows = [("015009", "04/01/2024", 10, float("nan"), None, 5.0)]
    std = standardize_staffing(spark.createDataFrame(rows, STAFFING_SCHEMA))
    assert std.select("total_nurse_hours").first()[0] == 5.0


def test_missing_roster_key_is_named(spark):
    roster = spark.createDataFrame(ROSTER, ROSTER_SCHEMA).drop("cms certification number (ccn)")
    with pytest.raises(ValueError, match="cms_certification_number"):
        standardize_provider(roster)
