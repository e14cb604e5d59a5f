"""Queries for link cleaning and graph statistics."""

from pyspark.sql import DataFrame, SparkSession

from colink.operators import edges
from colink.operators.numbering import build_id_dictionary
from colink.plans.intake import audit_lines
from colink.queries import sql_parts as sql
from colink.queries.inputs import HUB_CAP, unpack_to_text_files
from colink.sources.scratch import scratch_path
from colink.sources.tables import read_table
from colink.sources.text import read_lines


def clean_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, deduplicated links from the web graph's edge-list files."""
    return edges.links_from_lines(
        read_lines(spark, unpack_to_text_files(spark, data_dir, "edge_lines"))
    )


CLEAN_EDGES_SQL = f"SELECT * FROM {sql.EDGE_LINKS}"


def in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct referrers of each target in the crawl."""
    return edges.in_degrees(
        edges.links_from_table(read_table(spark, data_dir, "crawl_links"))
    )


IN_DEGREE_SQL = f"SELECT * FROM {sql.in_degrees(sql.CRAWL_LINKS)}"


def out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct targets of each source in the crawl."""
    return edges.out_degrees(
        edges.links_from_table(read_table(spark, data_dir, "crawl_links"))
    )


OUT_DEGREE_SQL = (
    f"SELECT site_id AS src_id, out_degree FROM {sql.out_degrees(sql.CRAWL_LINKS)}"
)


def hub_capped_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the web graph's links, excluding those to targets with more than 1000 referrers."""
    links = edges.links_from_lines(read_table(spark, data_dir, "edge_lines"))
    return edges.drop_hubs(links, HUB_CAP)


HUB_CAPPED_EDGES_SQL = f"SELECT * FROM {sql.capped(sql.EDGE_LINKS, 1000)}"


def id_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every id in the host graph with its position in the sort order of the output files."""
    return build_id_dictionary(
        edges.parse_links(read_table(spark, data_dir, "host_lines"))
    )


ID_ORDER_SQL = f"""
    SELECT site_id, {sql.number("site_id")} IS NOT NULL AS is_integer,
        row_number() OVER (ORDER BY {sql.id_order("site_id")}) AS position
    FROM (SELECT DISTINCT unnest([src_id, dst_id]) AS site_id FROM {sql.HOST_LINKS})"""


def edge_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected lines by input file and reason. Rejected lines are quarantined."""
    return audit_lines(
        read_table(spark, data_dir, "edge_lines"), scratch_path(spark, "quarantine")
    )


EDGE_LINE_AUDIT_SQL = f"""
    SELECT file_name,
        CASE WHEN coalesce(len(tokens), 0) = 0 THEN 'blank'
            WHEN len(tokens) = 1 THEN 'one_token'
            WHEN len(tokens) > 2 THEN 'extra_tokens'
            WHEN NOT {sql.IS_LINK} THEN 'outer_white_space'
            WHEN starts_with(tokens[1], '#') THEN 'comment_as_link'
            ELSE 'link' END AS verdict,
        count(*) AS line_count
    FROM (SELECT *, {sql.TOKENS} AS tokens FROM edge_lines) GROUP BY ALL"""


def sample_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all links of a deterministic 10% sample of crawled sites, as input for a trial run."""
    observations = edges.select_links(read_table(spark, data_dir, "crawl_links"))
    return edges.sample_sources(observations, fraction=0.1).distinct()
