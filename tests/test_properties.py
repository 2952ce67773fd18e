"""Properties that hold for any input: partitioning does not matter, weight is conserved."""

from pyspark.sql import functions as F

from adpulse.operators import reports as R
from adpulse.operators.components import connected_components
from adpulse.operators.identity import identity_edges
from adpulse.plans import identity, inputs, profiles

from .helpers import sorted_rows


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    events = inputs.events(spark, odd_dir)
    one, many = events.coalesce(1), events.repartition(7)
    a, b = R.count_by_area(one), R.count_by_area(many)
    assert sorted_rows(a, "provincename", "cityname") == sorted_rows(b, "provincename", "cityname")
    ca = connected_components(identity_edges(one))
    cb = connected_components(identity_edges(many))
    assert sorted_rows(ca, "vertex_id") == sorted_rows(cb, "vertex_id")


def test_daily_and_unified_profiles_carry_the_same_weight(spark, sf_small):
    daily = profiles.profile_table(spark, sf_small).agg(F.sum("weight")).first()[0]
    unified = identity.unified_profiles(spark, sf_small).agg(F.sum("weight")).first()[0]
    assert daily == unified


def test_member_ids_have_zero_weight_in_their_component(spark, sf_small):
    unified = identity.unified_profiles(spark, sf_small)
    comps = identity.identity_components(spark, sf_small)
    members = unified.join(
        comps.select(F.col("component"), F.col("vertex_id").alias("tag")), ["component", "tag"], "inner"
    )
    assert members.count() == comps.count()
    assert members.where(F.col("weight") != 0).count() == 0
