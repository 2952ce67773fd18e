"""Physical plan checks: no Python in the hot path, pruned scans, no needless shuffles."""

import contextlib
import io

import pytest

from adpulse.operators.ingest import ingest_lines
from adpulse.operators.tags import OS_TAGS
from adpulse.plans import geo, identity, profiles, reports, tags
from adpulse.sources.tables import read_table


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "job",
    [reports.report_area, reports.report_app_resolved, tags.event_tags, geo.report_business_area,
     identity.identity_edges, profiles.encode_profiles],
)
def test_no_python_evaluation(spark, sf_small, job):
    text = plan_text(job(spark, sf_small))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_report_scan_reads_only_needed_columns(spark, sf_small):
    text = plan_text(reports.report_area(spark, sf_small))
    read_schema = text[text.index("ReadSchema: ") :].split("\n")[0]
    assert "provincename" in read_schema and "keywords" not in read_schema and "imei" not in read_schema


def test_report_has_one_shuffle(spark, sf_small):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(reports.report_area(spark, sf_small))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert text.count("Exchange (") == 1
    assert text.count("HashAggregate (") == 2


def test_ingest_has_no_shuffle(spark, sf_small):
    text = plan_text(ingest_lines(read_table(spark, sf_small, "adlog_lines")))
    assert "Exchange" not in text


def _every_job():
    from adpulse.plans import audience

    from .test_sql_equivalence import PAIRS

    jobs = [job for job, _ in PAIRS] + [audience.approx_reach_by_app, audience.approx_spend_quantiles_by_channel]
    return jobs


@pytest.mark.parametrize("job", _every_job(), ids=lambda j: j.__name__)
def test_no_pair_joins_and_no_python(spark, sf_small, job):
    text = plan_text(job(spark, sf_small))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in text


@pytest.mark.parametrize("job", [tags.event_tags, profiles.encode_profiles])
def test_tagging_reads_the_events_once(spark, sf_small, job):
    assert plan_text(job(spark, sf_small)).count("ad_events.parquet") == 1


@pytest.mark.parametrize("job", [profiles.encode_profiles, profiles.user_top_tags])
def test_tags_of_a_user_are_shuffled_once(spark, sf_small, job):
    text = plan_text(job(spark, sf_small))
    assert text.count("hashpartitioning(user_id") == 1


def test_tags_are_made_in_compiled_code(spark, sf_small):
    # Spark interprets functions over the items of a list, for every single tag.
    assert "lambdafunction" not in plan_text(tags.event_tags(spark, sf_small))


def test_large_lookups_meet_events_before_their_tags(spark, sf_small):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(tags.event_tags(spark, sf_small))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert text.index("hashpartitioning(cell") < text.index("hashpartitioning(appid") < text.index(OS_TAGS[1])
