"""Link-graph similarity and recommendation on Spark."""

from colink.operators.graph import LinkGraph
from colink.operators.pairs import score_pairs
from colink.operators.ranking import rank_scored_pairs
from colink.operators.recommend import recommend
from colink.operators.threshold import similar_pairs

__all__ = [
    "LinkGraph",
    "rank_scored_pairs",
    "recommend",
    "score_pairs",
    "similar_pairs",
]
