"""The recommendation job split into checkpointed stages, so that an interrupted run can resume."""

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colink.operators.edges import LINK_COLUMNS, select_links
from colink.operators.graph import LinkGraph
from colink.operators.pairs import score_pairs
from colink.operators.ranking import rank_stored_pairs
from colink.plans.settings import DEFAULT_K, NO_CAP, check_settings
from colink.sources.filesystem import FileSystem
from colink.sources.paths import join_path, resolve_shared
from colink.sources.scratch import scratch_scope

STAGES = ("cleaned_edges", "pair_scores", "recommendations")


@scratch_scope()
def run_staged_job(
    table: DataFrame,
    work_dir: str,
    k: int = DEFAULT_K,
    hub_cap: int = NO_CAP,
    source: str = "src_id",
    target: str = "dst_id",
    until: str = STAGES[-1],
) -> DataFrame:
    """Run any incomplete stages up to and including ``until``, and return that stage's output.

    Each stage is written to ``<work_dir>/<stage>/<key>``. The cache key hashes the input data and
    all parameters up to that stage, so output is never reused for different data or settings, while
    changing only ``k`` reuses the pair scores. Partially written output is overwritten.
    """
    check_settings(k, hub_cap)
    if until not in STAGES:
        raise ValueError(f"the stages are {', '.join(STAGES)}, not {until}")
    spark = table.sparkSession
    work_dir = resolve_shared(table.sparkSession, work_dir)
    fs = FileSystem(spark, work_dir)
    df = select_links(table, source, target)
    steps: list[tuple[object, Callable[[DataFrame], DataFrame]]] = [
        (_fingerprint(df), lambda links: links.distinct()),
        (hub_cap, lambda edges: score_pairs(LinkGraph(edges).capped(hub_cap))),
        (k, lambda pairs: rank_stored_pairs(pairs, k)),
    ]

    cache_key = ""
    for stage, (dependency, transform) in zip(STAGES[: STAGES.index(until) + 1], steps):
        cache_key = hashlib.sha256(
            f"{cache_key} {stage} {dependency}".encode()
        ).hexdigest()[:32]
        stage_dir = join_path(work_dir, stage, cache_key)
        if not fs.is_complete(stage_dir):
            transform(df).write.mode("overwrite").parquet(stage_dir, compression="zstd")
        df = spark.read.parquet(stage_dir)
    return df


def _fingerprint(links: DataFrame) -> str:
    """Compute an order-independent fingerprint of the links in one scan, without shuffling the rows."""
    hashes = (
        F.xxhash64(F.lit(seed), *LINK_COLUMNS).cast("decimal(20)") for seed in (1, 2)
    )
    totals = links.agg(F.count("*"), *map(F.sum, hashes)).first()
    return " ".join(map(str, [links.schema.simpleString(), *totals]))
