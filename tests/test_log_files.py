"""Tests for gzip log processing against a pure Python reference implementation. The corrupt files are synthetic."""

import gzip
import re
import zlib

import pytest

from runledger.jobs.log_archive import LogArchive
from runledger.operators.joins import prefilter_by_keys
from runledger.operators.log_files import (
    decode_driver_logs,
    failure_diagnostics,
    log_availability,
)
from runledger.operators.outcomes import with_outcomes
from runledger.plans import logs
from runledger.session import scoped_settings
from runledger.sources import files
from runledger.sources.log_tree import list_log_tree, read_log_tree
from tests.compare import assert_rows, get_physical_plan, query
from tests.rows import BASE_TIME, timestamp_at, make_df, make_poll


def reference_gunzip(body):
    """Decompress all gzip members with zlib; return None if the data is missing, truncated, corrupt or not UTF-8."""
    data = b""
    try:
        while True:
            decompressor = zlib.decompressobj(wbits=31)
            data += decompressor.decompress(body or b"")
            if not decompressor.eof:
                return None
            if not (body := decompressor.unused_data):
                return data.decode()
    except (zlib.error, UnicodeDecodeError):
        return None


def read_driver_logs(data_dir):
    for uri, modified_at, body in query(data_dir, "FROM log_objects"):
        match uri.split("/"):
            case [
                _,
                *_,
                "applications",
                application_id,
                "jobs",
                run_id,
                "SPARK_DRIVER",
                filename,
            ] if filename.endswith(".gz"):
                if all(key := (application_id, run_id, filename[:-3])):
                    yield uri, key, reference_gunzip(body), modified_at


def failed_run_logs(data_dir):
    failed_runs = query(
        data_dir,
        "SELECT application_id, job_run_id, stderr_uri, stdout_uri FROM {{artifact_paths}} "
        "JOIN {{shared/outcomes}} USING (application_id, job_run_id) WHERE status = 'FAILED'",
    )
    for application_id, run_id, stderr_uri, stdout_uri in failed_runs:
        yield (application_id, run_id, "stderr"), 1, stderr_uri
        yield (application_id, run_id, "stdout"), 2, stdout_uri


def make_log_uri(run_id, log_type="stderr", root="s3://logs/"):
    return f"{root}applications/app/jobs/{run_id}/SPARK_DRIVER/{log_type}.gz"


def test_driver_logs_are_fully_decoded_or_marked_unreadable(spark, data_dir):
    expected = [
        (uri, *key, text or "", text is not None)
        for uri, key, text, _ in read_driver_logs(data_dir)
    ]
    assert_rows(logs.read_driver_logs(spark, data_dir), expected)


def test_diagnostics_include_stderr_and_stdout_for_each_failed_run(spark, data_dir):
    bodies = dict(query(data_dir, "SELECT uri, body FROM log_objects"))
    expected = [
        (*key, order, uri, reference_gunzip(bodies.get(uri)) or "")
        for key, order, uri in failed_run_logs(data_dir)
    ]
    assert_rows(logs.failure_diagnostics(spark, data_dir), expected)


def test_log_availability_reports_highest_priority_status(spark, data_dir):
    bodies = dict(query(data_dir, "SELECT uri, body FROM log_objects"))
    archived_keys = {
        log[:3] for log in query(data_dir, "FROM driver_logs WHERE content IS NOT NULL")
    }
    expected = []
    for key, _, uri in failed_run_logs(data_dir):
        status_checks = {
            "in_store": reference_gunzip(bodies.get(uri)) is not None,
            "archived": key in archived_keys,
            "unreadable": uri in bodies,
            "no_location": uri is None,
        }
        expected.append(
            (*key, uri, next(filter(status_checks.get, status_checks), "missing"))
        )
    assert_rows(logs.failure_log_availability(spark, data_dir), expected)


def test_archive_merge_upserts_latest_readable_version(spark, data_dir):
    existing = {
        tuple(key): (text, modified_at)
        for *key, text, modified_at in query(data_dir, "FROM driver_logs")
    }
    merged = {key: (*value, "kept") for key, value in existing.items()}
    for _, key, text, modified_at in sorted(read_driver_logs(data_dir)):
        if text is not None and (key not in merged or modified_at > merged[key][1]):
            merged[key] = (
                text,
                modified_at,
                "updated" if key in existing else "inserted",
            )
    assert_rows(
        logs.merge_log_archive(spark, data_dir),
        [(*key, *value) for key, value in merged.items()],
    )


def test_archive_merge_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    archive = LogArchive(spark, str(tmp_path))
    archive.start_from(
        make_df(spark, "driver_logs", {"content": "old"}, {"log_type": "stdout"})
    )
    uploads_df = make_df(
        spark,
        "log_objects",
        {
            "uri": make_log_uri("run"),
            "modified_at": timestamp_at(1),
            "body": gzip.compress(b"new"),
        },
        {
            "uri": make_log_uri("run", "stdout"),
            "modified_at": timestamp_at(1),
            "body": b"not gzip",
        },
    )
    unchanged_row = ("app", "run", "stdout", None, BASE_TIME, "kept")
    original_write_text = files.write_text

    def fail_before_commit(spark, path, *args):
        if "/logs/" in path:
            raise OSError("stopped")
        original_write_text(spark, path, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "write_text", fail_before_commit)
        archive.merge(uploads_df)
    assert_rows(
        archive.read(),
        [("app", "run", "stderr", "old", BASE_TIME, "kept"), unchanged_row],
    )
    for _ in range(2):
        archive.merge(uploads_df)
        assert_rows(
            archive.read(),
            [
                ("app", "run", "stderr", "new", timestamp_at(1), "updated"),
                unchanged_row,
            ],
        )
        assert_rows(
            archive.quarantined(), [(make_log_uri("run", "stdout"), timestamp_at(1))]
        )


def test_log_bodies_are_filtered_before_shuffle(spark):
    runs_df = make_df(
        spark,
        "job_runs",
        *[
            {"job_run_id": str(run_id), "logs_prefix": "s3://logs/"}
            for run_id in range(2)
        ],
    )
    finished_df = with_outcomes(
        runs_df,
        make_df(
            spark,
            "run_polls",
            make_poll(0, "FAILED", run="0"),
            make_poll(0, "SUCCESS", run="1"),
        ),
    )
    objects_df = make_df(
        spark,
        "log_objects",
        *[
            {"uri": make_log_uri(run_id), "body": gzip.compress(b"x")}
            for run_id in range(500)
        ],
    )
    assert_rows(
        prefilter_by_keys(objects_df, objects_df.limit(3), ["uri"]),
        objects_df.limit(3).collect(),
    )
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        archive_df = make_df(spark, "driver_logs")
        for result_df in (
            failure_diagnostics(finished_df, objects_df),
            log_availability(finished_df, objects_df, archive_df),
        ):
            plan_above_scan = re.split(
                r"LocalTableScan \[uri#\d+, body", get_physical_plan(result_df)
            )[0]
            assert "LeftSemi" in plan_above_scan.rpartition("Exchange")[2]


def test_repeated_merge_fetches_only_new_or_modified_logs(
    spark, log_root, tmp_path, monkeypatch
):
    def merge_and_get_keys():
        archive.merge(list_log_tree(spark, log_root))
        return {(row.job_run_id, row.log_type) for row in archive.read().collect()}

    archive = LogArchive(spark, f"{tmp_path}/archive")
    decoded_counts = []
    assert merge_and_get_keys() == {("good", "stderr"), ("good", "stdout")}
    patch_target = "runledger.jobs.log_archive.decode_driver_logs"
    monkeypatch.setattr(
        patch_target,
        lambda objects_df: decoded_counts.append(objects_df.count())
        or decode_driver_logs(objects_df),
    )
    assert len(merge_and_get_keys()) == 2 and decoded_counts == []
    (tmp_path / make_log_uri("cut", root=log_root)).write_bytes(
        gzip.compress(b"mended")
    )
    assert (
        ("cut", "stderr") in merge_and_get_keys()
        and decoded_counts == [1]
        and archive.quarantined().count() == 3
    )
    archive.merge(list_log_tree(spark, log_root), retry_quarantined=True)
    assert decoded_counts == [1, 3]


@pytest.fixture
def log_root(tmp_path):
    valid_gzip = gzip.compress("é\r\nline\n".encode())
    root = f"{tmp_path}/old logs 100%/"
    bodies = {
        make_log_uri("good", root=root): valid_gzip + valid_gzip,
        make_log_uri("good", "stdout", root): gzip.compress(b""),
        make_log_uri("good", root=f"{root}backup/"): valid_gzip,
        make_log_uri("_zero", root=root): b"",
        make_log_uri("cut", root=root): valid_gzip[:-3],
        make_log_uri("plain", root=root): b"plain text",
        make_log_uri("latin", root=root): gzip.compress(b"\xe9"),
        make_log_uri("good", "archived/stderr", root): valid_gzip,
    }
    for path, body in bodies.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(body)
    return root


def test_read_log_tree_retains_unreadable_logs(spark, log_root):
    decoded_df = decode_driver_logs(read_log_tree(spark, log_root)).select(
        "uri", "content", "readable"
    )
    expected = [
        (make_log_uri("good", root=log_root), "é\r\nline\n" * 2, True),
        (make_log_uri("good", "stdout", log_root), "", True),
        (make_log_uri("good", root=f"{log_root}backup/"), "é\r\nline\n", True),
        *[
            (make_log_uri(run_id, root=log_root), "", False)
            for run_id in ("_zero", "cut", "plain", "latin")
        ],
    ]
    assert_rows(decoded_df, expected)


def test_failure_diagnostics_reads_log_files_directly(spark, log_root):
    prefixes = {
        "good": f"file://{log_root}",
        "cut": log_root,
        "no prefix": None,
        "bad prefix": "what://b/",
    }
    runs_df = make_df(
        spark,
        "job_runs",
        *[
            {"job_run_id": run_id, "logs_prefix": prefix}
            for run_id, prefix in prefixes.items()
        ],
    )
    polls_df = make_df(
        spark, "run_polls", *[make_poll(0, "FAILED", run=run_id) for run_id in prefixes]
    )
    expected_content = {
        (run_id, order): "" for run_id in prefixes for order in (1, 2)
    } | {("good", 1): "é\r\nline\n" * 2}
    report_df = failure_diagnostics(with_outcomes(runs_df, polls_df))
    assert_rows(
        report_df.select("job_run_id", "log_order", "content"),
        [(*key, text) for key, text in expected_content.items()],
    )


def test_decoded_logs_stay_aligned_with_rows_across_batches(spark):
    sizes = {"a": 20_000_000, "b": 1, "c": 15_000_000, "d": 2}
    objects = [
        {"uri": make_log_uri(run_id), "body": gzip.compress(b"x" * size)}
        for run_id, size in sizes.items()
    ]
    decoded_df = decode_driver_logs(make_df(spark, "log_objects", *objects).coalesce(1))
    assert_rows(decoded_df.selectExpr("job_run_id", "length(content)"), sizes.items())


def test_missing_log_root_returns_no_rows(spark, empty_dir, tmp_path):
    assert (
        logs.read_driver_logs(
            spark, empty_dir, log_root=str(tmp_path / "absent")
        ).collect()
        == []
    )
