"""Reusable SQL fragments for building the queries' SQL statements."""

_WHITESPACE = r" \t\v\f"
_LINK_LINE_PATTERN = f"'^ *([^{_WHITESPACE}]+)[{_WHITESPACE}]+([^{_WHITESPACE}]+) *$'"
IS_LINK = f"regexp_matches(value, {_LINK_LINE_PATTERN})"
TOKENS = f"regexp_extract_all(value, '[^{_WHITESPACE}]+')"
HOLDOUT_START = "TIMESTAMPTZ '2025-04-14 00:00:00+00'"
RECOMMENDATION_COLUMNS = "site_id, similar_site, similarity, rank"


def links(table: str, condition: str = "true") -> str:
    return f"""(SELECT DISTINCT src_id, dst_id FROM {table}
        WHERE src_id IS NOT NULL AND dst_id IS NOT NULL AND {condition})"""


def parsed_links(table: str) -> str:
    return f"""(SELECT DISTINCT regexp_extract(value, {_LINK_LINE_PATTERN}, 1) AS src_id,
        regexp_extract(value, {_LINK_LINE_PATTERN}, 2) AS dst_id FROM {table} WHERE {IS_LINK})"""


def capped(edges: str, hub_cap: int | str) -> str:
    return f"(SELECT * FROM {edges} QUALIFY count(*) OVER (PARTITION BY dst_id) <= {hub_cap})"


def out_degrees(edges: str) -> str:
    return f"(SELECT src_id AS site_id, count(*) AS out_degree FROM {edges} GROUP BY 1)"


def in_degrees(edges: str) -> str:
    return f"(SELECT dst_id, count(*) AS referrer_count FROM {edges} GROUP BY 1)"


def scored_pairs(edges: str) -> str:
    """Return SQL for the Jaccard similarity of site pairs sharing a target, in both directions."""
    return f"""(
        WITH sized AS (SELECT *, count(*) OVER (PARTITION BY src_id) AS n FROM {edges})
        SELECT a.src_id AS site_id, b.src_id AS similar_site, count(*) AS shared,
            a.n AS degree_a, b.n AS degree_b, count(*) / (a.n + b.n - count(*)) AS similarity
        FROM sized a JOIN sized b ON a.dst_id = b.dst_id AND a.src_id <> b.src_id
        GROUP BY a.src_id, b.src_id, a.n, b.n)"""


def unordered_pairs(edges: str) -> str:
    return f"""(SELECT * RENAME (site_id AS site_a, similar_site AS site_b)
        FROM {scored_pairs(edges)} WHERE site_id < similar_site)"""


def ranked(
    relation: str,
    k: int,
    order_by: str = "similarity DESC, similar_site",
    per: str = "site_id",
) -> str:
    rank_expr = f"row_number() OVER (PARTITION BY {per} ORDER BY {order_by})::INTEGER"
    return f"(SELECT * FROM (SELECT *, {rank_expr} AS rank FROM {relation}) WHERE rank <= {k})"


def top_k_similar(edges: str, k: int = 10) -> str:
    return f"(SELECT {RECOMMENDATION_COLUMNS} FROM {ranked(scored_pairs(edges), k)})"


def votes(edges: str) -> str:
    """Return SQL counting each site's top-10 neighbours (similarity >= 0.05) per unlinked target."""
    return f"""(
        SELECT site_id, theirs.dst_id, count(*)::INTEGER AS votes,
            max(similarity) AS best_similarity
        FROM {top_k_similar(edges)} JOIN {edges} theirs ON theirs.src_id = similar_site
            ANTI JOIN {edges} own ON own.src_id = site_id AND own.dst_id = theirs.dst_id
        WHERE similarity >= 0.05 AND theirs.dst_id <> site_id GROUP BY ALL)"""


def mirrors(edges: str) -> str:
    return f"""(
        SELECT site_id, min(site_id) OVER same AS group_id, count(*) OVER same AS group_size,
            len(targets) AS out_degree
        FROM (SELECT src_id AS site_id, list(dst_id ORDER BY dst_id) AS targets
            FROM {edges} GROUP BY 1)
        WINDOW same AS (PARTITION BY targets))"""


def number(column: str) -> str:
    return f"""CASE WHEN regexp_full_match({column}, '[+-]?0*[0-9]{{1,38}}')
        THEN TRY_CAST({column} AS HUGEINT) END"""


def id_order(column: str) -> str:
    return f"{number(column)} NULLS LAST, {column}"


def precedes(left: str, right: str) -> str:
    return f"""CASE WHEN {number(left)} <> {number(right)} THEN {number(left)} < {number(right)}
        ELSE {left} < {right} END"""


def ranked_mixed_ids(pairs: str, k: int) -> str:
    """Return SQL ranking directed pairs, merging tied integer and other IDs lexicographically."""
    with_sort_key = f"""(
        SELECT *, CASE WHEN number IS NULL THEN similar_site ELSE max(similar_site) OVER (
            PARTITION BY site_id, similarity ORDER BY number NULLS LAST, similar_site) END AS turn
        FROM (SELECT *, {number("similar_site")} AS number FROM {pairs}))"""
    return ranked(with_sort_key, k, "similarity DESC, turn, number, similar_site")


def latest_changes(table: str) -> str:
    return f"""(
        SELECT src_id, dst_id, change_type = 'add' AS present, change_id, changed_at FROM {table}
        WHERE src_id IS NOT NULL AND dst_id IS NOT NULL AND changed_at IS NOT NULL
            AND change_type IN ('add', 'remove')
        QUALIFY row_number() OVER (
            PARTITION BY src_id, dst_id ORDER BY changed_at DESC, change_id DESC) = 1)"""


SITE_LINKS = links("site_links")
CRAWL_LINKS = links("crawl_links")
EDGE_LINKS = parsed_links("edge_lines")
HOST_LINKS = parsed_links("host_lines")
LATEST_CHANGES = latest_changes("link_changes")

REQUEST_SCORES = f"""(
    WITH asked AS (
        SELECT *, count(*) OVER (PARTITION BY request_id) AS size
        FROM (SELECT DISTINCT request_id, unnest(targets) AS dst_id FROM lookup_requests)
        WHERE dst_id IS NOT NULL),
    known AS (SELECT *, count(*) OVER (PARTITION BY src_id) AS n FROM {SITE_LINKS})
    SELECT request_id, size, src_id AS similar_site, count(*) / (size + n - count(*)) AS similarity
    FROM asked JOIN known USING (dst_id) GROUP BY request_id, size, src_id, n)"""
