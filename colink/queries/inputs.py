"""Standard table loaders and settings shared by the queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from colink.operators.graph import LinkGraph
from colink.sources.scratch import scratch_path
from colink.sources.tables import read_table

TOP_K = 10
CRAWL_TOP_K = 20
HUB_CAP = 1000
# Links and labels on or after this date are held out for evaluation.
HOLDOUT_FROM = date(2025, 4, 14)


def load_site_graph(spark: SparkSession, data_dir: str) -> LinkGraph:
    """Load the graph of manually created links."""
    return LinkGraph.from_table(read_table(spark, data_dir, "site_links"))


def load_crawl_graph(spark: SparkSession, data_dir: str) -> LinkGraph:
    """Load the graph of crawled links, including links to hubs."""
    return LinkGraph.from_table(read_table(spark, data_dir, "crawl_links"))


def site_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "site_directory")


def unpack_to_text_files(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Write a table of archived edge-list lines to text files and return the output directory."""
    output_dir = scratch_path(spark, table_name)
    read_table(spark, data_dir, table_name).select("value").write.text(output_dir)
    return output_dir
