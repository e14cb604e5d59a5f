"""Map sites to their domains and hosts using a directory with one row per ``site_id``."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colink.operators.edges import LINK_COLUMNS
from colink.operators.joins import lookup_join
from colink.sources.scratch import materialize


def get_site_domains(directory: DataFrame) -> DataFrame:
    """Return ``src_id`` and ``owner``, the ASCII-lowercased domain name, where it is known."""
    normalized_domain = F.translate("domain_name", ascii_uppercase, ascii_lowercase)
    with_domain_df = directory.where(F.col("domain_name").isNotNull())
    return with_domain_df.select(
        F.col("site_id").alias("src_id"), normalized_domain.alias("owner")
    )


def get_cross_domain_links(links: DataFrame, directory: DataFrame) -> DataFrame:
    """Return distinct links between different domains, dropping those with an unknown endpoint."""
    site_domains = materialize(get_site_domains(directory))
    for endpoint in LINK_COLUMNS:
        links = lookup_join(
            links, site_domains.named(endpoint, "owner"), endpoint
        ).drop(endpoint)
        links = links.withColumnRenamed("owner", endpoint)
    return (
        links.where(F.col("src_id") != F.col("dst_id")).select(*LINK_COLUMNS).distinct()
    )


def with_hosts(recommendations: DataFrame, directory: DataFrame) -> DataFrame:
    """Add ``similar_host``, the host name of the recommended site, or null if unknown."""
    hosts = materialize(directory.select("site_id", "host")).named(
        "similar_site", "similar_host"
    )
    return lookup_join(recommendations, hosts, "similar_site", "left").select(
        "site_id", "similar_site", "similar_host", "similarity", "rank"
    )
