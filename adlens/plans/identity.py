"""Identity and person-graph jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import graph, identity, profiles
from adlens.plans.tagging import PROFILE_DAY, event_tags_of
from adlens.session import work_path
from adlens.sinks.profile_store import upsert_cells
from adlens.sinks.writers import materialize
from adlens.sources.tables import read_log, read_table


def identity_edges(spark: SparkSession, base: str) -> DataFrame:
    return identity.identity_edges(read_log(spark, base))


def identity_vertices(spark: SparkSession, base: str) -> DataFrame:
    log = read_log(spark, base)
    tags_by_first = event_tags_of(spark, base, log=log, key=identity.first_id())
    return identity.identity_vertices(tags_by_first, log)


def components_of_log(spark: SparkSession, log: DataFrame) -> DataFrame:
    """Device-id components of the log, written to the work folder and read back."""
    comps = graph.connected_components(identity.identity_ids(log), identity.identity_edges(log))
    return materialize(comps, work_path(spark, "identity_components"))


def device_identity_components(spark: SparkSession, base: str) -> DataFrame:
    return components_of_log(spark, read_log(spark, base))


def identity_component_sizes(spark: SparkSession, base: str) -> DataFrame:
    log = read_log(spark, base)
    return identity.component_sizes(components_of_log(spark, log), log)


def unified_profiles(spark: SparkSession, base: str) -> DataFrame:
    log = read_log(spark, base)
    vertices = identity.identity_vertices(event_tags_of(spark, base, log=log, key=identity.first_id()), log)
    return identity.unified_profiles(vertices, components_of_log(spark, log))


def unified_profile_store_job(spark: SparkSession, base: str, day: int = PROFILE_DAY,
                              store_path: str | None = None) -> DataFrame:
    """Merge device ids into users, sum their tags and upsert one cell per merged user for ``day``."""
    cells = profiles.profile_cells(unified_profiles(spark, base), day, key="component")
    initial = None
    if store_path is None:
        store_path = work_path(spark, "profile_store")
        initial = read_table(spark, base, "profile_store")
    return upsert_cells(spark, cells, store_path, initial)


def unified_profile_history(spark: SparkSession, base: str) -> DataFrame:
    """All stored days and devices of each merged user as one long-term tag profile."""
    stored = profiles.decode_profile_store(read_table(spark, base, "profile_store")).where(F.col("family") == profiles.PROFILE_FAMILY)
    return identity.profile_history(stored, device_identity_components(spark, base))


def identity_link_support(spark: SparkSession, base: str) -> DataFrame:
    """Every link between two device ids with the number of ids that confirm it. Weak links glue strangers together."""
    return identity.link_support(identity_edges(spark, base), lambda df: materialize(df, work_path(spark, "identity_links")))


def person_components(spark: SparkSession, base: str) -> DataFrame:
    nodes = read_table(spark, base, "person_nodes")
    links = read_table(spark, base, "person_links")
    comps = graph.connected_components(nodes.select("id"), links)
    return materialize(comps, work_path(spark, "person_components"))


def person_component_attributes(spark: SparkSession, base: str) -> DataFrame:
    comps = person_components(spark, base)
    nodes = read_table(spark, base, "person_nodes")
    return graph.component_members(comps, nodes).select("id", "component", "name", "age")


def graph_demo_components(spark: SparkSession, base: str) -> DataFrame:
    """Each component's members (id, name, age), sorted by id."""
    attrs = person_component_attributes(spark, base)
    return attrs.groupBy("component").agg(
        F.sort_array(F.collect_list(F.struct("id", "name", "age"))).alias("members"))
