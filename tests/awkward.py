"""Small edge-case versions of the standard tables. All values are synthetic.

They cover cases that occur in real data but rarely in a sample: nulls, duplicates, ids at the
64-bit limits, malformed lines, hubs, a high-out-degree catalogue site, and duplicate site clusters.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

UTC_TIMESTAMP = pa.timestamp("us", "UTC")
ID, TEXT = pa.int64(), pa.string()
SCHEMAS = {
    "edge_lines": {"file_name": TEXT, "value": TEXT},
    "host_lines": {"file_name": TEXT, "value": TEXT},
    "crawl_links": {
        "src_id": ID,
        "dst_id": ID,
        "seen_at": UTC_TIMESTAMP,
        "loaded_at": UTC_TIMESTAMP,
    },
    "site_links": {"src_id": ID, "dst_id": ID, "seen_at": UTC_TIMESTAMP},
    "link_changes": {
        "change_id": ID,
        "src_id": ID,
        "dst_id": ID,
        "change_type": TEXT,
        "changed_at": UTC_TIMESTAMP,
        "logged_at": UTC_TIMESTAMP,
    },
    "site_directory": {
        "site_id": ID,
        "host": TEXT,
        "domain_name": TEXT,
        "topic": TEXT,
        "labeled_at": UTC_TIMESTAMP,
    },
    "lookup_requests": {
        "request_id": ID,
        "requested_at": UTC_TIMESTAMP,
        "targets": pa.list_(ID),
    },
    "scored_pairs": {"site_a": TEXT, "site_b": TEXT, "similarity": pa.float64()},
    "run_files": {
        "dataset_name": TEXT,
        "run_id": TEXT,
        "folder": TEXT,
        "file_name": TEXT,
        "line_no": ID,
        "value": TEXT,
    },
    "pages": {"page_id": ID, "url": TEXT, "html": TEXT},
    "orders": {"o_orderkey": ID, "o_custkey": ID},
    "lineitem": {"l_orderkey": ID, "l_partkey": ID},
    "hosted_links": {"src_id": ID, "dst_id": ID},
}
SCHEMAS["hosted_changes"] = SCHEMAS["link_changes"]

EDGE_CASE_STRING_IDS = [
    *"2 10 1a 7 007 +7 -7 0 -0 9 100 1.5 1e3 12a a A b.example # #x".split(),
    *("\u00e9", "e\u0301", "\uff11", "\U0001f600"),
    *('"q"', "a,b", "a\\b", "a\u00a0b", "x\u2028y", "7\u0085"),
    *(str(2**53 + offset) for offset in (-1, 0, 1)),
    *(
        "0" + str(2**53 + 2),
        "9" * 38,
        "9" * 37 + "8",
        "9" * 39,
        "-" + "9" * 38,
        "0" * 44 + "3",
    ),
]
MALFORMED_EDGE_LINES = [
    *(None, "", "   ", "\t", "7", "8 14 extra"),
    *("\t1 2", "1 2\t", "1\xa02", "1,2", "\f1 2"),
]
MALFORMED_RECOMMENDATION_LINES = [
    *(
        None,
        "",
        "a b 0.5 1",
        "a b 1.0000000001 1",
        "a b 0.5000000000 01",
        "a  b 0.5000000000 1",
    ),
    *("a b 0.5000000000 1 ", "a b 0.5000000000 1234567890", "a b NaN 1"),
]


def generate_skewed_links(seed: int = 1, num_sites: int = 90) -> set[tuple[int, int]]:
    """Generate eight hubs, a catalogue site, exact and near-duplicates, self-links and a chain."""
    rng = random.Random(seed)
    links = set()
    for site in range(num_sites):
        links |= {
            (site, rng.randrange(8, 2 * num_sites)) for _ in range(rng.randrange(5))
        }
        links |= {(site, hub) for hub in range(8) if rng.random() < 0.9 / (hub + 1.5)}
    links |= {
        (5, target) for target in range(0, 2 * num_sites) if target % 3 or target < 8
    }
    for duplicate in range(num_sites, num_sites + 16):
        links |= {
            (duplicate, target)
            for target in (0, 2, 3, 5, 900, 901, *[duplicate + 500] * (duplicate % 2))
        }
    for step in range(12):
        links |= {(300 + 7 * step % 12, 1000 + step + offset) for offset in range(3)}
    return links | {(400, 400), (401, 400), (401, 401), (402, 2000)}


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all standard tables as Parquet. Tables missing from ``tables`` are written empty."""
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice
    boundary_ids = {1: -(2**63), 2: 2**63 - 1, 11: -5, 12: 2**40}
    links = [
        (boundary_ids.get(a, a), boundary_ids.get(b, b))
        for a, b in sorted(generate_skewed_links(seed))
    ]
    sites, targets = (sorted(set(endpoints)) for endpoints in zip(*links))
    dirty_links = links + links[::4] + [(None, 3), (3, None), (None, None)]
    cutoff = datetime(2025, 4, 14, tzinfo=UTC)

    def random_timestamp() -> datetime | None:
        typical = cutoff + timedelta(hours=rng.randrange(-1000, 330))
        edge_cases = [
            None,
            cutoff,
            cutoff - timedelta(microseconds=1),
            cutoff.replace(year=1969),
        ]
        return choice([typical] * 16 + edge_cases)

    def make_edge_lines() -> list[tuple]:
        separators = [" ", "\t", "  ", "\v", " \f\t"]
        valid_lines = [
            choice(["", " "])
            + choice(EDGE_CASE_STRING_IDS)
            + choice(separators)
            + choice(EDGE_CASE_STRING_IDS[:5])
            + choice(["", "  "])
            for _ in range(90)
        ]
        return [
            (choice(["a.txt", "b c.txt", ""]), line)
            for line in valid_lines + valid_lines[:9] + MALFORMED_EDGE_LINES
        ]

    def make_change(change_id: int) -> tuple:
        link = choice(
            [
                choice(dirty_links),
                (choice(sites[:9]), choice(targets[:5])),
                (7000, choice(targets)),
            ]
        )
        offset = timedelta(minutes=30 * rng.randrange(8), microseconds=rng.randrange(2))
        change_type = choice(["add"] * 8 + ["remove"] * 4 + ["ADD", "touch", None])
        return (
            change_id,
            *link,
            change_type,
            choice([cutoff + offset] * 12 + [None]),
            random_timestamp() or cutoff,
        )

    def make_request(request_id: int) -> tuple:
        source_site = choice(sites)
        copied_targets = [target for site, target in links if site == source_site]
        return (
            request_id,
            random_timestamp() or cutoff,
            copied_targets + choice([[], [None], copied_targets[:1], [-77], [0, 3]]),
        )

    def make_run_files(dataset: str, run_id: str) -> list[tuple]:
        rows = []
        for folder in (
            "topk_recommendations",
            choice(["pair_similarity", "cleaned_edges", "logs"]),
        ):
            rows += [
                (
                    dataset,
                    run_id,
                    folder,
                    choice(["_SUCCESS"] * 4 + ["_success"]),
                    0,
                    None,
                )
            ]
            for file_name in ["part-10", "part-9", ".part-9.tmp"][: rng.randrange(4)]:
                for line_no in rng.sample(range(1, 30), 12):
                    score = choice([0, 0.25, 0.5, 1])
                    rank = choice([1, 1, 2, 3, 32768, 999999999])
                    valid_line = f"{choice(EDGE_CASE_STRING_IDS[:14])} {choice(EDGE_CASE_STRING_IDS[:3])} {score:.10f} {rank}"
                    line = choice([valid_line] * 30 + MALFORMED_RECOMMENDATION_LINES)
                    rows.append((dataset, run_id, folder, file_name, line_no, line))
        return rows

    sightings = [(*link, random_timestamp()) for link in dirty_links]
    delays = [timedelta(0), timedelta(days=1), timedelta(days=1, microseconds=1)]
    changes = [make_change(change_id) for change_id in range(220)]
    changes += [
        (500 + n, 401, 400 + n, "remove", cutoff + timedelta(1), cutoff) for n in (0, 1)
    ]
    requests = [make_request(request_id) for request_id in range(40)]
    requests += [
        (50, cutoff, None),
        (51, cutoff, []),
        (52, cutoff, [None]),
        (53, cutoff, [-1, -2]),
    ]
    scores = [0.0, 0.5, 0.5, 0.5, 0.5, 1.0, -1.0, 1.5, None, float("nan"), float("inf")]
    domains = ["big.example", "BIG.example", "\u00c9.test", "\u00e9.test", "", None]
    anchors = [
        'href="/a"',
        'href="/b"',
        'href=""',
        'HREF="/a"',
        'href=" /a\n"',
        'href="',
        "text",
    ]
    return {
        "edge_lines": make_edge_lines(),
        "host_lines": make_edge_lines(),
        "site_links": sightings,
        "crawl_links": [
            (*row, (row[2] or cutoff) + choice(delays)) for row in sightings * 2
        ],
        "link_changes": changes + changes[::9],
        "hosted_links": dirty_links,
        "hosted_changes": changes[-12:] * 2,
        "site_directory": [
            (
                site,
                choice([f"{site}.example", None]),
                choice([*domains, f"{site % 17}"]),
                choice(
                    ["news", "News", "food", "", None, None, None, None, None, None]
                ),
                random_timestamp(),
            )
            for site in sorted({*sites[::2], *sites[:60], *targets[::2], -999})
        ],
        "lookup_requests": requests + requests[::7],
        "scored_pairs": [
            (
                choice([*EDGE_CASE_STRING_IDS[:4], None]),
                choice([*EDGE_CASE_STRING_IDS, None]),
                choice(scores),
            )
            for _ in range(160)
        ],
        "run_files": [
            row
            for dataset in ("web", "007", "../up", "_a b+%41*:\u00e9", "")
            for run_id in ("20250101-000000", "20250102-000000", "20250103-000000")
            for row in make_run_files(dataset, run_id)
        ],
        "pages": [
            (
                page_id,
                choice([*EDGE_CASE_STRING_IDS, None]),
                " ".join(rng.sample(anchors, 4)) if page_id else None,
            )
            for page_id in range(50)
        ],
        "orders": [(order_key, choice([*range(15), None])) for order_key in range(40)],
        "lineitem": [
            (rng.randrange(45), choice([*range(12), None])) for _ in range(90)
        ],
    }
