"""Weekly referrer sketches, used to detect hubs without rescanning the crawl."""

from pyspark.sql import DataFrame

from colink.operators.sketches import weekly_referrer_sketches
from colink.sources.tables import overwrite_partitions


def summarise_weeks(observations: DataFrame, table_path: str) -> DataFrame:
    """Overwrite the week partitions in ``observations`` and return the table. Weeks must be complete."""
    sketches = weekly_referrer_sketches(observations)
    return overwrite_partitions(
        sketches, table_path, sketches.select("week").distinct()
    )
