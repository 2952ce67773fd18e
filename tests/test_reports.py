import pytest
from pyspark.sql import functions as F

from adpulse.functions.funnel import COUNT_MEASURES, MEASURES
from adpulse.operators import reports as R
from adpulse.plans import reports as plans

from .helpers import event_rows

FUNNEL_INPUT_ORDER = [
    "requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin", "adorderid", "winprice", "adpayment",
]

# Worked cases, made up for the test: inputs in FUNNEL_INPUT_ORDER and the nine measures they give.
CASES = [
    ((1, 1, 0, 0, 0, 0, 0, 0.0, 0.0), (1, 0, 0, 0, 0, 0, 0, 0.0, 0.0)),
    ((1, 2, 1, 1, 1, 0, 7, 500.0, 250.0), (1, 1, 0, 1, 0, 0, 0, 0.0, 0.0)),
    ((1, 3, 1, 1, 1, 1, 7, 2000.0, 1500.0), (1, 1, 1, 1, 1, 0, 0, 2.0, 1.5)),
    ((1, 4, 1, 1, 0, 1, 0, 1000.0, 500.0), (1, 1, 0, 0, 0, 0, 0, 1.0, 0.5)),
    ((2, 0, 1, 1, 0, 1, 9, 500.0, 250.0), (0, 0, 0, 0, 1, 1, 0, 0.5, 0.25)),
    ((3, 0, 1, 0, 1, 1, 9, 9000.0, 9000.0), (0, 0, 0, 0, 0, 0, 1, 0.0, 0.0)),
    ((3, 3, 0, 1, 1, 1, 9, 9000.0, 9000.0), (0, 0, 0, 0, 0, 0, 0, 0.0, 0.0)),
]


def _events(spark):
    rows = [dict(zip(FUNNEL_INPUT_ORDER, inp), sessionid=f"s{i}", provincename="P", cityname="C")
            for i, (inp, _) in enumerate(CASES)]
    return event_rows(spark, rows)


def test_event_measures_cases(spark):
    got = {r.sessionid: tuple(r[m] for m in MEASURES) for r in R.event_measures(_events(spark)).collect()}
    for i, (_, expected) in enumerate(CASES):
        assert got[f"s{i}"] == expected


def test_group_sums(spark):
    row = R.area_report(_events(spark)).first()
    assert tuple(row[m] for m in MEASURES) == (4, 3, 1, 2, 2, 1, 1, 3.5, 2.25)


def test_group_without_qualifying_rows_has_zeros(spark):
    df = event_rows(spark, [{"provincename": "X", "cityname": None}])
    row = R.area_report(df).first()
    assert row.cityname is None and all(row[m] == 0 for m in MEASURES)


def test_null_codes_count_as_zero(spark):
    df = event_rows(spark, [{"requestmode": None, "winprice": None, "iseffective": 1, "isbilling": 1, "iswin": 1}])
    row = R.area_report(df).first()
    assert row.original_requests == 0 and row.dsp_ad_consume == 0.0


def test_device_type_codes_keep_own_rows(spark):
    df = event_rows(spark, [{"devicetype": 1}, {"devicetype": 3}, {"devicetype": 4}])
    assert sorted(r.devicetype for r in R.device_type_report(df).collect()) == ["其他", "其他", "手机"]
    assert sorted(r.devicetype for r in R.device_type_report(df, merge_other=True).collect()) == ["其他", "手机"]


def test_report_from_measures_equals_report(spark, odd_dir):
    a = plans.report_area(spark, odd_dir)
    b = plans.report_area_from_measures(spark, odd_dir)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize(
    "job",
    [plans.report_area, plans.report_carrier, plans.report_network, plans.report_device_type, plans.report_os,
     plans.report_app, plans.report_app_resolved, plans.report_channel, plans.report_daily, plans.report_area_app],
)
def test_reports_share_totals(spark, sf_mid, job):
    base = plans.report_area(spark, sf_mid).agg(*[F.sum(m).alias(m) for m in COUNT_MEASURES]).first()
    other = job(spark, sf_mid).agg(*[F.sum(m).alias(m) for m in COUNT_MEASURES]).first()
    assert base == other


def test_request_counts_are_nested(spark, sf_mid):
    bad = plans.report_area(spark, sf_mid).where(
        (F.col("ad_requests") > F.col("effective_requests")) | (F.col("effective_requests") > F.col("original_requests"))
    )
    assert bad.count() == 0


def test_preview_is_first_twenty_in_key_order(spark, sf_mid):
    full = plans.report_area(spark, sf_mid).orderBy(
        F.col("provincename").asc_nulls_first(), F.col("cityname").asc_nulls_first()
    ).limit(20).collect()
    assert plans.report_area_preview(spark, sf_mid).collect() == full
