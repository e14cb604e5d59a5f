"""Approximate queries that trade a bounded error for lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from colink.operators import minhash, sketches
from colink.operators.pairs import score_pairs
from colink.operators.recommend import recommend
from colink.plans.summaries import summarise_weeks
from colink.queries.inputs import HUB_CAP, TOP_K, load_crawl_graph, load_site_graph
from colink.sources.scratch import scratch_path
from colink.sources.tables import read_table, write_table


def minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table with a 128-value MinHash signature of each crawled site's link set."""
    signatures = minhash.signatures(load_crawl_graph(spark, data_dir))
    return write_table(signatures, scratch_path(spark, "signatures"))


def approx_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use LSH to find crawled site pairs with out-degree >= 5 and similarity >= 0.5.

    A few pairs may be missed, but the returned scores are exact.
    """
    pairs = minhash.find_lsh_pairs(
        load_crawl_graph(spark, data_dir), threshold=0.5, min_degree=5
    )
    return pairs.drop("intersection_count")


def approx_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's top 10 in the uncapped crawl, excluding neighbours with similarity < 0.3."""
    return recommend(load_crawl_graph(spark, data_dir), TOP_K, min_similarity=0.3)


def banding_tuning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the LSH candidates and the pairs found with similarity >= 0.5 for 16, 32 and 64 bands."""
    return minhash.banding_report(
        load_site_graph(spark, data_dir), (16, 32, 64), threshold=0.5
    )


def approx_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each target's in-degree from stored weekly sketches of the crawl."""
    crawl_links = read_table(spark, data_dir, "crawl_links")
    return sketches.estimate_referrers(
        summarise_weeks(crawl_links, scratch_path(spark, "summaries"))
    )


def approx_partner_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many sites share a target with each crawled site, to size an exact uncapped run."""
    return sketches.estimate_partners(load_crawl_graph(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate six quantiles of the pair scores in the hub-capped crawl."""
    pairs = score_pairs(load_crawl_graph(spark, data_dir).capped(HUB_CAP))
    return sketches.score_quantiles(pairs, percents=(10, 25, 50, 75, 90, 99))
