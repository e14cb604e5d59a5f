"""Size thresholds at which operators switch execution strategy.

None of them affects results. They bound the size of a single array, task or broadcast.
"""

# Materialized tables up to this size are broadcast.
BROADCAST_BYTES = 48 * 1024 * 1024
# Larger tables use a shuffled hash join if the build side is at most this size per task.
HASHED_BYTES = 48 * 1024 * 1024

# Target number of output rows per task for steps that multiply rows.
ROWS_PER_TASK = 4_000_000
# Minimum row count at which the largest shuffles benefit from packing rows into batches.
PACKED_ROWS = 1_000_000
# Part files have five-digit numbers, so beyond this count name order differs from partition order.
MAX_TASKS = 100_000

# A key is salted once its row count or join match count exceeds this threshold.
HOT_KEY_ROWS = 1_000_000
# Keys outside the top MAX_HOT_KEYS each hold under 1 / MAX_HOT_KEYS of the rows, so cause no skew.
MAX_HOT_KEYS = 100_000

# A target with more referrers than this is a hub: it has too many referrer pairs to enumerate.
HUB_REFERRERS = 1000
# Maximum number of codes a site receives in a single array.
MERGED_CODES = 4_000_000
# Link sets up to this size are shuffled as arrays. Larger sets remain one row per link.
SHORT_SET = 128

# Up to this many distinct hub sets are compared pairwise by brute force.
FEW_HUB_SETS = 1000
# Hub sets up to this size (at most SHORT_SET) are matched on their n (n + 1) / 2 profiles.
NARROW_HUB_SET = 10
