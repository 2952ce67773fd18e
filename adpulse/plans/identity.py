"""Identity jobs: device ids of events, the identity graph, its components and unified profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.times import real_date
from adpulse.operators import identity as I
from adpulse.operators.components import connected_components
from adpulse.operators.profiles import merge_tag_weights
from adpulse.operators.tags import event_tags
from adpulse.plans import inputs
from adpulse.plans.audience import IDENTIFIED_SQL, PRIMARY_ID_SQL
from adpulse.plans.graph import components_sql
from adpulse.plans.reports import not_blank_sql
from adpulse.plans.tags import event_tag_rows_sql
from adpulse.schema import DEVICE_ID_COLUMNS
from adpulse.session import fresh_path
from adpulse.sources.component_store import ComponentStore


def event_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary device id and all prefixed device ids of every identified event."""
    return I.event_user_ids(inputs.events(spark, data_dir))


def identity_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct edges of the device identity graph: each event's first id to each of its ids."""
    return I.identity_edges(inputs.events(spark, data_dir))


def identity_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every id of every identified event with its position; position 0 carries the event's tags."""
    return I.identity_vertices(inputs.events(spark, data_dir))


def _components(events: DataFrame, reuse: bool = False) -> DataFrame:
    # The components job removes repeated links itself, in one aggregation.
    comps = connected_components(I.identity_links(events), src="src", dst="dst")
    # Jobs that read the labels twice keep them in the checkpoint folder
    # instead of deriving the identity graph from the events again.
    return comps.checkpoint() if reuse else comps


def identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every device id with the smallest id it is connected to."""
    return _components(inputs.events(spark, data_dir))


def identity_component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids and events per identity component.

    Events are counted per first id before meeting the component labels, so
    a placeholder id seen in millions of events is one row in the join.
    """
    events = inputs.events(spark, data_dir)
    comps = _components(events, reuse=True)
    ids = comps.groupBy("component").agg(F.count("*").alias("ids"))
    first = (
        I.identified_events(events)
        .select(F.get(I.all_ids(), 0).alias("vertex_id"))
        .groupBy("vertex_id")
        .agg(F.count("*").alias("n"))
    )
    per_comp = first.join(comps, "vertex_id").groupBy("component").agg(F.sum("n").cast("long").alias("events"))
    return ids.join(per_comp, "component", "left").select(
        "component", "ids", F.coalesce("events", F.lit(0)).cast("long").alias("events")
    )


def identity_changes_by_day(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Persons whose label changes each day, because that day's events link their ids to others.

    The days are taken in one after the other, as a nightly job would with its
    new events; ``store`` is the folder of the components, by default a new one.
    Events without a real date are left out.
    """
    day = F.when(real_date(F.substring("requestdate", 1, 10)).isNotNull(), F.substring("requestdate", 1, 10))
    links = I.identity_links(inputs.events(spark, data_dir), [day.alias("day")]).where("day is not null").distinct()
    path = fresh_path(spark, "daily-links")
    links.write.partitionBy("day").parquet(path)
    links = spark.read.schema("src string, dst string, day string").parquet(path)
    components = ComponentStore(spark, store or fresh_path(spark, "identity-components"))
    schema = "day string, old_component string, new_component string, ids long"
    changes = spark.createDataFrame([], schema)
    for date in sorted(r["day"] for r in links.select("day").distinct().collect()):
        changed = components.update(links.where(F.col("day") == date))
        changes = changes.unionByName(changed.withColumn("day", F.lit(date)))
    return changes


def placeholder_device_ids(spark: SparkSession, data_dir: str, min_partners: int = 10) -> DataFrame:
    """Device ids that many devices share, with their greatest number of partners of one kind and their events."""
    return I.placeholder_ids(inputs.events(spark, data_dir), min_partners)


def unified_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag weights per identity component, with member ids as zero-weight tags.

    Each identified event credits its tags once, to its first id; weights are
    summed per (first id, tag) before the component labels are joined, then
    per (component, tag).
    """
    events = I.identified_events(inputs.events(spark, data_dir)).withColumn(
        "first_id", F.get(I.all_ids(), 0)
    )
    comps = _components(inputs.events(spark, data_dir), reuse=True)
    tags = event_tags(
        events,
        ["first_id"],
        inputs.dictionary(spark, data_dir),
        inputs.stop_words(spark, data_dir),
        inputs.cell_areas(spark, data_dir),
    )
    per_first = merge_tag_weights(tags, "first_id")
    credited = per_first.join(comps.withColumnRenamed("vertex_id", "first_id"), "first_id").select(
        "component", "tag", "weight"
    )
    members = comps.select("component", F.col("vertex_id").alias("tag"), F.lit(0).cast("long").alias("weight"))
    return merge_tag_weights(credited.unionByName(members), "component")


# --- The same results in SQL ---------------------------------------------------

ALL_IDS_SQL = (
    "list_filter(["
    + ", ".join(f"CASE WHEN {not_blank_sql(c)} THEN '{prefix}' || {c} END" for c, prefix in DEVICE_ID_COLUMNS)
    + "], lambda x: x IS NOT NULL)"
)

EVENT_USER_IDS_SQL = f"""
SELECT sessionid, {PRIMARY_ID_SQL} AS primary_id, {ALL_IDS_SQL} AS all_ids FROM ad_events WHERE {IDENTIFIED_SQL}
"""

IDENTITY_EDGES_SQL = f"""
SELECT DISTINCT src, dst FROM (
    SELECT ids[1] AS src, unnest(ids) AS dst FROM (SELECT {ALL_IDS_SQL} AS ids FROM ad_events WHERE {IDENTIFIED_SQL})
)
"""

IDENTITY_VERTICES_SQL = f"""
SELECT sessionid, unnest(ids) AS vertex_id, CAST(unnest(range(0, len(ids))) AS INTEGER) AS pos
FROM (SELECT sessionid, {ALL_IDS_SQL} AS ids FROM ad_events WHERE {IDENTIFIED_SQL})
"""

IDENTITY_COMPONENTS_SQL = components_sql(IDENTITY_EDGES_SQL)

IDENTITY_COMPONENT_SIZES_SQL = f"""
WITH comps AS ({IDENTITY_COMPONENTS_SQL}),
     firsts AS (SELECT ({ALL_IDS_SQL})[1] AS v FROM ad_events WHERE {IDENTIFIED_SQL})
SELECT component, ids, CAST(coalesce(events, 0) AS BIGINT) AS events
FROM (SELECT component, count(*) AS ids FROM comps GROUP BY component)
LEFT JOIN (SELECT c.component, count(*) AS events FROM firsts f JOIN comps c ON f.v = c.vertex_id GROUP BY 1)
USING (component)
"""

UNIFIED_PROFILES_SQL = f"""
WITH comps AS ({IDENTITY_COMPONENTS_SQL}),
     credits AS (
        SELECT k AS first_id, tag, count(*) AS w
        FROM ({event_tag_rows_sql(f"({ALL_IDS_SQL})[1]", IDENTIFIED_SQL)}) GROUP BY 1, 2
     )
SELECT component, tag, CAST(sum(w) AS BIGINT) AS weight FROM (
    SELECT c.component, cr.tag, cr.w FROM credits cr JOIN comps c ON c.vertex_id = cr.first_id
    UNION ALL SELECT component, vertex_id, 0 FROM comps
) GROUP BY component, tag
"""

PLACEHOLDER_DEVICE_IDS_SQL = f"""
WITH rows AS (SELECT row_number() OVER () AS r, {ALL_IDS_SQL} AS ids FROM ad_events WHERE {IDENTIFIED_SQL}),
     ids AS (SELECT r, unnest(ids) AS id FROM rows),
     met AS (
        SELECT a.id, split_part(b.id, ':', 1) AS kind, count(DISTINCT b.id) AS n
        FROM ids a JOIN ids b USING (r) WHERE split_part(a.id, ':', 1) <> split_part(b.id, ':', 1) GROUP BY 1, 2
     )
SELECT m.id AS device_id, m.partners, e.events
FROM (SELECT id, max(n) AS partners FROM met GROUP BY id HAVING max(n) >= 10) m
JOIN (SELECT id, count(*) AS events FROM ids GROUP BY id) e USING (id)
"""
