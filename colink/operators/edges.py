"""Build ``(src_id, dst_id)`` links from raw text lines or any two id columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colink.functions.draws import hash_uniform
from colink.functions.lines import is_link, extract_link_fields
from colink.operators.joins import lookup_join
from colink.sources.scratch import materialize

LINK_COLUMNS = ["src_id", "dst_id"]


def parse_links(lines: DataFrame, comment_prefix: str | None = None) -> DataFrame:
    """Parse each line in the ``value`` column into a link, dropping lines that are not links.

    The format has no comment syntax, so ``# note`` is a link unless ``comment_prefix`` is set.
    """
    line = F.col("value")
    if comment_prefix:
        lines = lines.where(~F.ltrim(line).startswith(comment_prefix))
    return lines.where(is_link(line)).select(*extract_link_fields(line))


def links_from_lines(lines: DataFrame, comment_prefix: str | None = None) -> DataFrame:
    """Parse and deduplicate an edge list, keeping self-links."""
    return parse_links(lines, comment_prefix).distinct()


def select_links(
    df: DataFrame, source_col: str = "src_id", target_col: str = "dst_id"
) -> DataFrame:
    """Select two columns as links, dropping rows where either is null."""
    missing_cols = [name for name in (source_col, target_col) if name not in df.columns]
    if missing_cols:
        raise ValueError(
            f"no column {', '.join(missing_cols)} among {', '.join(df.columns)}"
        )
    return (
        df.select(_quoted_col(source_col), _quoted_col(target_col))
        .toDF(*LINK_COLUMNS)
        .where(has_both_endpoints())
    )


def links_from_table(
    df: DataFrame, source_col: str = "src_id", target_col: str = "dst_id"
) -> DataFrame:
    """Return the distinct links in a table, preserving the id types."""
    return select_links(df, source_col, target_col).distinct()


def links_from_html(pages: DataFrame) -> DataFrame:
    """Extract distinct links from each ``url`` to the raw ``href`` values in its ``html``."""
    hrefs = F.regexp_extract_all("html", F.lit('href="([^"]*)"'), 1)
    hrefs_df = pages.select("url", F.explode(hrefs).alias("href")).where(
        F.col("href") != ""
    )
    return links_from_table(hrefs_df, "url", "href")


def has_both_endpoints() -> Column:
    return F.col("src_id").isNotNull() & F.col("dst_id").isNotNull()


def out_degrees(edges: DataFrame) -> DataFrame:
    """Compute ``out_degree`` per ``src_id``. The links must be distinct."""
    return edges.groupBy("src_id").agg(F.count("*").alias("out_degree"))


def in_degrees(edges: DataFrame) -> DataFrame:
    """Compute ``referrer_count`` per ``dst_id``. The links must be distinct."""
    return edges.groupBy("dst_id").agg(F.count("*").alias("referrer_count"))


def is_hub_cap_disabled(hub_cap: int | None) -> bool:
    return hub_cap is None or hub_cap <= 0


def drop_hubs(edges: DataFrame, hub_cap: int | None) -> DataFrame:
    """Filter distinct links to those whose target has at most ``hub_cap`` referrers.

    A cap that is ``None``, zero or negative keeps every link.
    """
    if is_hub_cap_disabled(hub_cap):
        return edges
    edges = materialize(edges).rows
    referrer_count = F.col("referrer_count")
    hubs = materialize(in_degrees(edges).where(referrer_count > hub_cap))
    return lookup_join(edges, hubs, "dst_id", "left_anti", load=referrer_count).select(
        *LINK_COLUMNS
    )


def sample_sources(links: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Sample a fraction of the sources and return all of their links.

    Sampling hashes the seed and the source id, so it is deterministic and each sampled site keeps
    its full link set. Uncapped scores within the sample match those of the full graph.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must lie between 0 and 1, not {fraction}")
    return links.where(hash_uniform("src_id", seed) < fraction)


def _quoted_col(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")
