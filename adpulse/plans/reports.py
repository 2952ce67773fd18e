"""Funnel report jobs over a data folder, with SQL statements of the same results.

The ``*_SQL`` constants state each report in plain SQL over views named
after the tables; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators import reports as R
from adpulse.plans import inputs
from adpulse.sources.tables import read_table


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_events")


def _dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.dictionary(spark, data_dir)


def report_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel per province and city."""
    return R.area_report(_events(spark, data_dir))


def report_area_from_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel per province and city, adding up per-event measure rows."""
    measures = R.event_measures(_events(spark, data_dir), keep=R.AREA_KEYS)
    return R.report_from_measures(measures, R.AREA_KEYS)


def event_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine measures and the two undivided qualifying prices of every event."""
    return R.event_measures(_events(spark, data_dir))


def report_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ad funnel per carrier name as logged."""
    return R.funnel_report(_events(spark, data_dir), ["ispname"])


def report_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ad funnel per network connection name as logged (case-sensitive)."""
    return R.funnel_report(_events(spark, data_dir), ["networkmannername"])


def report_device_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ad funnel per raw device-type code, labelled phone, tablet or other."""
    return R.device_type_report(_events(spark, data_dir))


def report_device_type_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ad funnel per device-type label, unknown codes merged into one other row."""
    return R.device_type_report(_events(spark, data_dir), merge_other=True)


def report_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ad funnel per raw operating-system code, labelled android, ios, wp or other."""
    return R.os_report(_events(spark, data_dir))


def report_os_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ad funnel per operating-system label, unknown codes merged into one other row."""
    return R.os_report(_events(spark, data_dir), merge_other=True)


def report_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ad funnel per app name exactly as logged, blank names included."""
    return R.funnel_report(_events(spark, data_dir), ["appname"])


def report_app_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ad funnel per app name, blank names filled from the dictionary or marked unknown."""
    return R.resolved_app_report(_events(spark, data_dir), _dictionary(spark, data_dir))


def report_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ad funnel per ad platform (channel) id."""
    return R.funnel_report(_events(spark, data_dir), ["adplatformproviderid"])


def report_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ad funnel per calendar day of the request time."""
    return R.daily_report(_events(spark, data_dir))


def report_area_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ad funnel per province, city and resolved app name."""
    return R.resolved_app_report(_events(spark, data_dir), _dictionary(spark, data_dir), keys=R.AREA_KEYS)


def report_area_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first rows of the area funnel in key order, as a quick look."""
    return R.ordered_preview(report_area(spark, data_dir), R.AREA_KEYS, n)


def count_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per province and city."""
    return R.count_by_area(_events(spark, data_dir))


def app_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click-through and win rates with spend per resolved app name."""
    return R.app_rates(_events(spark, data_dir), _dictionary(spark, data_dir))


def top_apps_by_spend(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The resolved app names with the highest advertiser consumption, ranked."""
    return R.top_apps_by_spend(_events(spark, data_dir), _dictionary(spark, data_dir), k)


def report_area_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel per province and city, resent sessions counted once."""
    return R.deduplicated_area_report(_events(spark, data_dir))


def report_area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel per city with province subtotals and the grand total."""
    return R.area_rollup_report(_events(spark, data_dir))


def report_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel per hour of the request time."""
    return R.hourly_report(_events(spark, data_dir))


def resent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions that occur more than once in the log, with their copies and versions."""
    return R.resent_events(_events(spark, data_dir))


def report_all_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The funnel by area, carrier, network, device type, OS, app and channel in one pass."""
    return R.all_dimensions_report(_events(spark, data_dir))


# --- The same results in SQL ---------------------------------------------------

# The nine funnel columns.
FUNNEL_COLUMNS_SQL = """
    CAST(count(*) FILTER (WHERE requestmode = 1 AND processnode >= 1) AS BIGINT) AS original_requests,
    CAST(count(*) FILTER (WHERE requestmode = 1 AND processnode >= 2) AS BIGINT) AS effective_requests,
    CAST(count(*) FILTER (WHERE requestmode = 1 AND processnode = 3) AS BIGINT) AS ad_requests,
    CAST(count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND isbid = 1) AS BIGINT) AS join_bid,
    CAST(count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0) AS BIGINT)
        AS bid_success,
    CAST(count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1) AS BIGINT) AS show_nums,
    CAST(count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1) AS BIGINT) AS click_nums,
    CAST(coalesce(sum(winprice) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1), 0) AS DOUBLE)
        / 1000.0 AS dsp_ad_consume,
    CAST(coalesce(sum(adpayment) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1), 0) AS DOUBLE)
        / 1000.0 AS dsp_ad_cost
"""

# Java's white space (Character.isWhitespace) as a character class; a value
# is blank when it has no other character.
NOT_WHITESPACE_CLASS_SQL = (
    r"[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]"
)


def not_blank_sql(column: str) -> str:
    return f"coalesce(regexp_matches({column}, '{NOT_WHITESPACE_CLASS_SQL}'), false)"


# The app dictionary: field 4 -> field 1 of lines with at least five fields.
APP_DICTIONARY_SQL = r"""
SELECT f[5] AS appid, max(f[2]) AS appname
FROM (SELECT regexp_split_to_array(value, '[ \t\n\x0B\f\r]+') AS f FROM app_dictionary)
WHERE len(f) >= 5
GROUP BY f[5]
"""

RESOLVED_APP_NAME_SQL = f"""
SELECT e.*, CASE WHEN {not_blank_sql('e.appname')} THEN e.appname
                 ELSE coalesce(d.appname, '未知软件') END AS resolved_appname
FROM ad_events e LEFT JOIN ({APP_DICTIONARY_SQL}) d ON e.appid = d.appid
"""

AREA_FUNNEL_SQL = f"SELECT provincename, cityname, {FUNNEL_COLUMNS_SQL} FROM ad_events GROUP BY ALL"

CARRIER_FUNNEL_SQL = f"SELECT ispname, {FUNNEL_COLUMNS_SQL} FROM ad_events GROUP BY ALL"

NETWORK_FUNNEL_SQL = f"SELECT networkmannername, {FUNNEL_COLUMNS_SQL} FROM ad_events GROUP BY ALL"

CHANNEL_FUNNEL_SQL = f"SELECT adplatformproviderid, {FUNNEL_COLUMNS_SQL} FROM ad_events GROUP BY ALL"

APP_FUNNEL_SQL = f"SELECT appname, {FUNNEL_COLUMNS_SQL} FROM ad_events GROUP BY ALL"

DEVICE_TYPE_FUNNEL_SQL = f"""
SELECT CASE devicetype WHEN 1 THEN '手机' WHEN 2 THEN '平板' ELSE '其他' END AS devicetype,
       * EXCLUDE (devicetype)
FROM (SELECT devicetype, {FUNNEL_COLUMNS_SQL} FROM ad_events GROUP BY devicetype)
"""

DEVICE_TYPE_MERGED_FUNNEL_SQL = f"""
SELECT CASE devicetype WHEN 1 THEN '手机' WHEN 2 THEN '平板' ELSE '其他' END AS devicetype,
       {FUNNEL_COLUMNS_SQL}
FROM ad_events GROUP BY 1
"""

OS_FUNNEL_SQL = f"""
SELECT CASE client WHEN 1 THEN 'android' WHEN 2 THEN 'ios' WHEN 3 THEN 'wp' ELSE 'other' END AS client,
       * EXCLUDE (client)
FROM (SELECT client, {FUNNEL_COLUMNS_SQL} FROM ad_events GROUP BY client)
"""

OS_MERGED_FUNNEL_SQL = f"""
SELECT CASE client WHEN 1 THEN 'android' WHEN 2 THEN 'ios' WHEN 3 THEN 'wp' ELSE 'other' END AS client,
       {FUNNEL_COLUMNS_SQL}
FROM ad_events GROUP BY 1
"""

RESOLVED_APP_FUNNEL_SQL = f"""
SELECT resolved_appname AS appname, {FUNNEL_COLUMNS_SQL}
FROM ({RESOLVED_APP_NAME_SQL}) GROUP BY 1
"""

AREA_APP_FUNNEL_SQL = f"""
SELECT provincename, cityname, resolved_appname AS appname, {FUNNEL_COLUMNS_SQL}
FROM ({RESOLVED_APP_NAME_SQL}) GROUP BY 1, 2, 3
"""

DAILY_FUNNEL_SQL = f"SELECT substr(requestdate, 1, 10) AS day, {FUNNEL_COLUMNS_SQL} FROM ad_events GROUP BY 1"

AREA_FUNNEL_PREVIEW_SQL = f"""
SELECT * FROM ({AREA_FUNNEL_SQL})
ORDER BY provincename ASC NULLS FIRST, cityname ASC NULLS FIRST LIMIT 20
"""

AREA_COUNTS_SQL = "SELECT count(*) AS ct, provincename, cityname FROM ad_events GROUP BY ALL"

EVENT_MEASURES_SQL = """
SELECT sessionid,
    CAST(coalesce(requestmode = 1 AND processnode >= 1, false) AS INTEGER) AS original_requests,
    CAST(coalesce(requestmode = 1 AND processnode >= 2, false) AS INTEGER) AS effective_requests,
    CAST(coalesce(requestmode = 1 AND processnode = 3, false) AS INTEGER) AS ad_requests,
    CAST(coalesce(iseffective = 1 AND isbilling = 1 AND isbid = 1, false) AS INTEGER) AS join_bid,
    CAST(coalesce(iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0, false) AS INTEGER) AS bid_success,
    CAST(coalesce(requestmode = 2 AND iseffective = 1, false) AS INTEGER) AS show_nums,
    CAST(coalesce(requestmode = 3 AND iseffective = 1, false) AS INTEGER) AS click_nums,
    win_price / 1000.0 AS dsp_ad_consume,
    payment / 1000.0 AS dsp_ad_cost,
    win_price,
    payment
FROM (
    SELECT *,
        CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN coalesce(winprice, 0.0) ELSE 0.0 END
            AS win_price,
        CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN coalesce(adpayment, 0.0) ELSE 0.0 END
            AS payment
    FROM ad_events
)
"""

APP_RATES_SQL = f"""
SELECT appname, show_nums, click_nums, join_bid, bid_success,
       CASE WHEN show_nums <> 0 THEN click_nums / show_nums END::DOUBLE AS ctr,
       CASE WHEN join_bid <> 0 THEN bid_success / join_bid END::DOUBLE AS win_rate,
       dsp_ad_consume
FROM ({RESOLVED_APP_FUNNEL_SQL})
"""

TOP_APPS_BY_SPEND_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY dsp_ad_consume DESC, appname) AS INTEGER) AS rank,
       appname, dsp_ad_consume, dsp_ad_cost
FROM ({RESOLVED_APP_FUNNEL_SQL})
ORDER BY rank LIMIT 10
"""

AREA_ROLLUP_FUNNEL_SQL = f"""
SELECT provincename, cityname, CAST(grouping(provincename, cityname) AS INTEGER) AS level, {FUNNEL_COLUMNS_SQL}
FROM ad_events GROUP BY ROLLUP (provincename, cityname)
"""

HOURLY_FUNNEL_SQL = f"SELECT substr(requestdate, 1, 13) AS hour, {FUNNEL_COLUMNS_SQL} FROM ad_events GROUP BY 1"

RESENT_EVENTS_SQL = f"""
SELECT sessionid, count(*) AS copies, count(DISTINCT e) AS versions
FROM ad_events e WHERE {not_blank_sql("sessionid")} GROUP BY sessionid HAVING count(*) > 1
"""

ALL_DIMENSIONS_FUNNEL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS dimension, CAST({k1} AS VARCHAR) AS key1, "
    + (f"CAST({k2} AS VARCHAR)" if k2 else "CAST(NULL AS VARCHAR)")
    + f" AS key2, {FUNNEL_COLUMNS_SQL} FROM ad_events GROUP BY {k1}"
    + (f", {k2}" if k2 else "")
    for name, k1, k2 in R.REPORT_DIMENSIONS
)

_COPY_ORDER_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in R.COPY_ORDER)

DEDUPLICATED_AREA_FUNNEL_SQL = f"""
WITH counted AS (
    SELECT * FROM ad_events WHERE {not_blank_sql("sessionid")}
    QUALIFY row_number() OVER (PARTITION BY sessionid ORDER BY {_COPY_ORDER_SQL}) = 1
    UNION ALL SELECT * FROM ad_events WHERE NOT coalesce({not_blank_sql("sessionid")}, false)
)
SELECT provincename, cityname, {FUNNEL_COLUMNS_SQL} FROM counted GROUP BY ALL
"""
