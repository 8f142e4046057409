from unittest.mock import Mock

import pytest

from starloom.operators.frames import create_literal_df
from starloom.session import new_work_dir, run_concurrently, get_checkpoint_dir
from starloom.sources import store as store_module
from starloom.sources.commits import CommitLog, ConcurrentCommitError
from starloom.sources.formats import DELIMITED
from starloom.sources.store import Store
from tests.support import collect_sorted_rows


def test_multi_table_replace_is_atomic(spark, store):
    store.replace({"a.one": spark.range(1), "a.two": spark.range(2)})
    failing_df = spark.range(1).selectExpr("int(raise_error('disk full')) AS id")
    with pytest.raises(Exception, match="disk full"):
        store.replace({"a.one": spark.range(5), "a.two": failing_df})

    reopened_store = Store(spark, store.root)
    assert [reopened_store.read(name).count() for name in ("a.one", "a.two")] == [1, 2]


def test_reader_keeps_snapshot_when_table_is_replaced(spark, store):
    store.replace({"a.one": spark.range(1)})
    snapshot_df = store.read("a.one")
    old_folders = store.live_folders()
    store.replace({"a.one": spark.range(3)})
    assert (snapshot_df.count(), store.read("a.one").count()) == (1, 3)
    assert store.live_folders().isdisjoint(old_folders)
    assert store.unused_folders() == sorted(old_folders)


def test_drafts_and_unpublished_writes_are_invisible(spark, store):
    store.write("a.one", spark.range(1))
    store.draft("trial").replace({"a.one": spark.range(2)})
    with pytest.raises(LookupError, match="a.one"):
        store.read("a.one")
    store.adopt(store.draft("trial"))
    assert store.read("a.one").count() == 2
    assert store.draft("trial").tables() == {}


def test_commit_does_not_overwrite_concurrent_commit(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))

    def simulate_concurrent_commit(_):
        (tmp_path / "000000000001.json").write_text('{"by": "them"}')
        return {"by": "us"}

    with pytest.raises(ConcurrentCommitError):
        commit_log.append(simulate_concurrent_commit)
    assert commit_log.head() == (1, {"by": "them"})


def test_appends_and_empty_partitioned_writes_preserve_schema(spark, store):
    for num_rows in (0, 2, 3):
        df = spark.range(num_rows).selectExpr("string(id % 2) AS part", "id")
        store.publish(
            {"a.log": store.appended("a.log", store.write("a.log", df, ["part"]))}
        )
        assert store.read("a.log").dtypes == df.dtypes
    assert collect_sorted_rows(store.read("a.log")) == [
        ("0", 0),
        ("0", 0),
        ("0", 2),
        ("1", 1),
        ("1", 1),
    ]


@pytest.mark.parametrize("folders", [2, 16], ids=["compacted", "merged on reading"])
def test_out_of_order_upserts_are_resolved_by_sequence_column(
    spark, store, monkeypatch, folders
):
    monkeypatch.setattr(store_module, "FOLDERS_PER_MERGE", folders)
    batches = [
        [(1, 5, "first", False), (2, 5, "first", False), (3, 5, "first", False)],
        [(1, 6, None, False), (2, 7, None, True)],
        [(2, 6, "stale", False), (3, 4, "stale", False), (4, 1, "new", False)],
    ]
    for batch in batches:
        changes = create_literal_df(
            spark, batch, "id int, at int, name string, is_deleted boolean"
        )
        store.publish({"a.rows": store.upserted("a.rows", changes, ["id"], "at")})
    assert collect_sorted_rows(store.read("a.rows")) == [
        (1, 6, None),
        (3, 5, "first"),
        (4, 1, "new"),
    ]


def test_compaction_limits_folder_count_without_rewriting_old_folders(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "FOLDERS_PER_MERGE", 3)
    folders_per_commit = []
    for batch_id in range(12):
        df = spark.range(2).selectExpr(f"{batch_id} AS number", "id AS side")
        partition = store.write("a.log", df, ["side"]).part("side = 1", ["number"])
        store.publish({"a.log": store.appended("a.log", partition)})
        folders_per_commit.append(store.tables()["a.log"].folders)
    assert collect_sorted_rows(store.read("a.log")) == [
        (batch_id,) for batch_id in range(12)
    ]
    assert list(map(len, folders_per_commit)) == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2, 3, 2]
    assert folders_per_commit[8][0] == folders_per_commit[11][0]


def test_delimited_format_round_trips_special_characters(spark, store, tmp_path):
    texts = [
        " a ",
        "a;b",
        'say "x"',
        '""',
        "a\nb",
        "a\r\nb",
        "a\r",
        "Ação\\",
        "#1",
        " ",
        "",
        None,
    ]
    rows = [(text, i, text) for i, text in enumerate(texts)]
    df = create_literal_df(spark, rows, "a string, n int, b string")
    store.publish(store.write_all({"reports.texts": df}, DELIMITED))
    assert collect_sorted_rows(store.read("reports.texts")) == collect_sorted_rows(df)
    (file,) = tmp_path.glob("store/reports/texts/*.csv")
    assert file.read_bytes().startswith(b"a;n;b\n")


def test_work_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = new_work_dir(spark)
    second_dir = new_work_dir(spark)
    assert first_dir != second_dir
    assert first_dir.startswith(get_checkpoint_dir(spark))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_checkpoint_dir_is_required_on_cluster(master):
    mock_spark = Mock(**{"conf.get.return_value": None, "sparkContext.master": master})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)


def test_concurrent_jobs_inherit_caller_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        job_groups = run_concurrently(
            spark, {1: lambda: sc.getLocalProperty("spark.jobGroup.id")}
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert job_groups == {1: "nightly"}
