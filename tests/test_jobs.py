"""Tests for batch job output, recovery after interruption and idempotent reruns."""

from datetime import UTC, date, datetime

import pytest
from colink.cli import main
from colink.plans.backfill import backfill
from colink.plans.intake import audit_lines, import_scored_pairs, load_runs
from colink.plans.mirror_merge import merge_mirrors
from colink.plans.staged import run_staged_job
from colink.sources.tables import write_table
from tests import brute_force
from tests.helpers import create_df, rows, read_text_output

# Compatibility sample and its expected output. The input includes duplicates, extra whitespace
# and three malformed lines.
RAW_EDGES_TEXT = (
    "1 10\n1 11\n1 11\n\n2 10\n2 11\n2 12\n3 11\n3 12\n4 12\n4 13\n5 13\n"
    "  6 99  \n7\n8 14 extra\n3     11\n"
)
CLEANED_EDGES_TEXT = (
    "1 10\n1 11\n2 10\n2 11\n2 12\n3 11\n3 12\n4 12\n4 13\n5 13\n6 99\n"
)
PAIRS_TEXT = (
    "1 2 0.6666666667\n1 3 0.3333333333\n2 3 0.6666666667\n"
    "2 4 0.2500000000\n3 4 0.3333333333\n4 5 0.5000000000\n"
)
TOP_TWO_TEXT = (
    "1 2 0.6666666667 1\n1 3 0.3333333333 2\n2 1 0.6666666667 1\n"
    "2 3 0.6666666667 2\n3 2 0.6666666667 1\n3 1 0.3333333333 2\n"
    "4 5 0.5000000000 1\n4 3 0.3333333333 2\n5 4 0.5000000000 1\n"
)
LINKS = [tuple(map(int, line.split())) for line in CLEANED_EDGES_TEXT.splitlines()]
RUN_FILES_SCHEMA = (
    "dataset_name string, run_id string, folder string, file_name string, line_no bigint, "
    "value string"
)
TOP_K_NAME = "topk_recommendations"


@pytest.fixture
def edge_list(tmp_path) -> str:
    (tmp_path / "edges.txt").write_text(RAW_EDGES_TEXT)
    return str(tmp_path / "edges.txt")


def list_part_files(directory) -> set:
    return set(directory.rglob("part-*"))


def test_cli_exports_and_validates_named_run(spark, edge_list, tmp_path, capsys):
    runs_dir = str(tmp_path / "runs")
    export_dir = tmp_path / "export"
    run_args = ["--dataset", "web 1", "--run-id", "007"]
    job_args = ["--topk", "2", "--hub-cap", "2", "--write-intermediate"]
    assert (
        main(
            [
                "recommend",
                "--input",
                edge_list,
                "--output",
                runs_dir,
                *run_args,
                *job_args,
            ]
        )
        == 0
    )
    assert (
        main(["export", "--input", runs_dir, "--output", str(export_dir), *run_args])
        == 0
    )
    exported_run_dir = export_dir / "web%201" / "007"
    assert (exported_run_dir / "cleaned_edges.txt").read_text() == CLEANED_EDGES_TEXT
    assert (
        exported_run_dir / "pair_similarity.txt"
    ).read_text() == "1 2 1.0000000000\n4 5 1.0000000000\n"
    assert "web 1 007 topk_recommendations 4\n" in capsys.readouterr().out

    assert main(["validate", "--input", runs_dir]) == 0
    (tmp_path / "runs" / "web%201" / "007" / TOP_K_NAME / "part-99999.txt").write_text(
        "cut sho"
    )
    assert main(["validate", "--input", runs_dir]) == 1


def test_write_table_does_not_overwrite_existing_data(spark, edge_list, tmp_path):
    links_df = write_table(
        create_df(spark, LINKS, "src_id int, dst_id int"), str(tmp_path / "links")
    )
    for path in (str(tmp_path), edge_list, str(tmp_path / "links")):
        with pytest.raises(FileExistsError):
            write_table(spark.range(1), path)
    assert (
        rows(links_df) == LINKS
        and (tmp_path / "edges.txt").read_text() == RAW_EDGES_TEXT
    )


def test_stages_are_reused_only_if_complete_and_inputs_are_unchanged(spark, tmp_path):
    def run_job(links, k=2, **options):
        links_df = create_df(spark, links, "src_id bigint, dst_id bigint")
        files_before = list_part_files(tmp_path)
        result = rows(run_staged_job(links_df, str(tmp_path), k, **options))
        return result, {
            file.parts[-3] for file in list_part_files(tmp_path) - files_before
        }

    expected = brute_force.select_top_k(brute_force.scores(LINKS), 2)
    assert run_job(LINKS, until="pair_scores")[1] == {"cleaned_edges", "pair_scores"}
    assert run_job(LINKS[::-1]) == (expected, {"recommendations"})
    assert run_job(LINKS) == (expected, set())

    next(tmp_path.glob("pair_scores/*/_SUCCESS")).unlink()
    next(tmp_path.glob("pair_scores/*/part-*")).write_text("cut short by a stop")
    assert run_job(LINKS) == (expected, {"pair_scores"})
    assert run_job(LINKS, k=1)[1] == {"recommendations"}
    assert run_job(LINKS, hub_cap=2)[1] == {"pair_scores", "recommendations"}
    assert run_job([*LINKS[1:], (1, 13)], until="cleaned_edges")[1] == {"cleaned_edges"}


def test_backfill_overwrites_only_requested_date_partitions(spark, tmp_path):
    def create_events_df(*site_days):
        events = [
            (site, 9, datetime(2025, 3, day, tzinfo=UTC)) for site, day in site_days
        ]
        return create_df(
            spark, events, "src_id bigint, dst_id bigint, seen_at timestamp"
        )

    first_date = date(2025, 3, 2)
    second_date = date(2025, 3, 3)
    backfill(
        create_events_df((1, 1), (2, 1), (3, 2)),
        [first_date, second_date],
        str(tmp_path),
        k=1,
    )
    files_before = list_part_files(tmp_path / "as_of=2025-03-02")
    result_df = backfill(create_events_df((1, 1)), [second_date], str(tmp_path), k=1)
    assert rows(result_df) == [(first_date, 1, 2, 1.0, 1), (first_date, 2, 1, 1.0, 1)]
    assert list_part_files(tmp_path / "as_of=2025-03-02") == files_before


@pytest.fixture(params=["copying", "concatenation"])
def file_system(request, spark):
    """Run with and without Hadoop's RawLocalFileSystem, which supports concat like HDFS."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    if request.param == "concatenation":
        hadoop_conf.set("fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
        hadoop_conf.set("fs.file.impl.disable.cache", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    hadoop_conf.unset("fs.file.impl")
    hadoop_conf.unset("fs.file.impl.disable.cache")


@pytest.mark.parametrize(
    "naming, k", [([], 10), (["--dataset", "web", "--run-id", "1"], 20)]
)
def test_named_run_uses_larger_default_k(spark, tmp_path, naming, k):
    (tmp_path / "star").write_text("".join(f"{site} hub\n" for site in range(30)))
    main(
        [
            "recommend",
            "--input",
            str(tmp_path / "star"),
            "--output",
            str(tmp_path),
            *naming,
        ]
    )
    assert read_text_output(next(tmp_path.rglob(TOP_K_NAME))).count("\n") == 30 * k


def test_merge_mirrors_remaps_source_and_destination_ids(spark, tmp_path):
    links = [(site, target) for site in (7, 8) for target in (8, 20, 21, 22, 23)]
    links += [(8, 24), (9, 8)]
    clusters_path = str(tmp_path / "families")
    links_df = create_df(spark, links, "src_id bigint, dst_id bigint")
    merged_df = merge_mirrors(links_df, clusters_path, str(tmp_path / "edges"))
    assert rows(merged_df) == [
        *((7, n, 2) for n in (7, 20, 21, 22, 23)),
        (7, 24, 1),
        (9, 7, 1),
    ]
    assert rows(spark.read.parquet(clusters_path)) == [(7, 7), (8, 7)]


def test_reloading_a_run_overwrites_only_that_run(spark, tmp_path):
    table_path = str(tmp_path / "table")
    quarantine_path = str(tmp_path / "quarantine")

    def load(**runs):
        file_rows = [
            ("a:b", run_id, TOP_K_NAME, "_SUCCESS", 0, None) for run_id in runs
        ]
        file_rows += [
            ("a:b", run_id, TOP_K_NAME, "part-0", 4, line)
            for run_id, line in runs.items()
        ]
        loaded_df = load_runs(
            create_df(spark, file_rows, RUN_FILES_SCHEMA), table_path, quarantine_path
        )
        quarantined_df = spark.read.parquet(quarantine_path).select(
            "run_id", "file_name", "line_no", "value"
        )
        return rows(loaded_df.select("run_id", "site_id")), rows(quarantined_df)

    assert load(x="a b 0.5000000000 1", y="c d 0.5000000000 1", z="cut") == (
        [("x", "a"), ("y", "c")],
        [("z", "part-0", 4, "cut")],
    )
    assert load(y="cut", z="e f 1.0000000000 1") == (
        [("x", "a"), ("z", "e")],
        [("y", "part-0", 4, "cut")],
    )


def test_rejected_lines_and_pairs_are_quarantined_with_reason(spark, tmp_path):
    lines = [("f", line) for line in (None, "a", "a b", "\ta b", "\ta b c", "#a b")]
    audit_lines(
        create_df(spark, lines, "file_name string, value string"),
        str(tmp_path / "lines"),
    )
    assert rows(spark.read.parquet(str(tmp_path / "lines"))) == [
        ("f", "blank", None),
        ("f", "extra_tokens", "\ta b c"),
        ("f", "one_token", "a"),
        ("f", "outer_white_space", "\ta b"),
    ]
    pairs = [
        ("a", "b", 0.0),
        (None, "b", 0.5),
        ("a", "a", 0.5),
        ("a", "b", None),
        ("a", "b", -1.0),
    ]
    schema = "site_a string, site_b string, similarity double"
    import_scored_pairs(create_df(spark, pairs, schema), str(tmp_path / "pairs"))
    reasons = ["missing_id", "self_pair", "missing_score", "score_out_of_range"]
    assert rows(spark.read.parquet(str(tmp_path / "pairs"))) == [
        (*pair, reason) for pair, reason in zip(pairs[1:], reasons)
    ]
