import uuid
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from formguide.errors import SourceError
from formguide.operators.touched import AffectedGames
from formguide.plans.mlb.form import mlb_features
from formguide.runtime import get_shared_dir
from formguide.sources import StoredTable, open_source
from formguide.sources.schemas import conform_to_schema
from formguide.sources.stored import BatchTable, GameLog
from tests.support import assert_same_rows, make_df, session_settings


def test_source_error_identifies_missing_or_invalid_input(spark, tmp_path):
    with pytest.raises(SourceError, match="No source"):
        open_source(spark, "")
    with pytest.raises(SourceError, match="Table games is missing"):
        open_source(spark, tmp_path).read("games")
    with pytest.raises(SourceError, match="batter_stats lacks the column.*walks"):
        conform_to_schema(
            make_df(spark, [], "hits long"), "batter_stats", ["hits", "walks"]
        )
    with pytest.raises(SourceError, match="batter_stats.hits is string"):
        conform_to_schema(make_df(spark, [], "hits string"), "batter_stats", ["hits"])


def test_conform_to_schema_casts_types_and_drops_extra_columns(spark):
    raw_df = spark.sql("SELECT 1, timestamp'2024-07-01 12:00:00Z', 3e0, 0")
    raw_df = raw_df.toDF("GAME_ID", "commence_time", "home_score", "extra")
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Chicago"}):
        conformed_df = conform_to_schema(
            raw_df, "games", ["game_id", "commence_time", "home_score"]
        )
        assert conformed_df.dtypes == [
            ("game_id", "bigint"),
            ("commence_time", "timestamp_ntz"),
            ("home_score", "bigint"),
        ]
        assert_same_rows(conformed_df, [(1, datetime(2024, 7, 1, 12), 3)])


def test_fractional_count_raises_instead_of_truncating(spark):
    with pytest.raises(Exception, match="batter_stats.hits must be a whole number"):
        conform_to_schema(
            make_df(spark, [(2.5,)], "hits double"), "batter_stats", ["hits"]
        ).collect()


def test_layered_source_reads_table_from_first_matching_layer(spark, messy, folder):
    StoredTable(spark, folder, "nfl_aliases").replace(
        make_df(spark, [("X", "Y")], "nfl_aliases")
    )
    source = open_source(spark, [folder, messy])
    assert (source.read("nfl_aliases").count(), source.read("mlb_aliases").count()) == (
        1,
        6,
    )


def test_failed_write_leaves_previous_version_readable(spark, folder):
    table = StoredTable(spark, folder, "numbers")
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(
            spark.range(8, numPartitions=8).selectExpr(
                "if(id = 7, raise_error('disk on fire'), id) AS id"
            )
        )
    assert_same_rows(table.read(), [(0,), (1,), (2,)])
    assert_same_rows(table.replace(table.read().filter("id > 1")), [(2,)])


def test_labeled_append_is_idempotent_even_after_replace(spark, folder):
    table = StoredTable(spark, folder, "numbers")
    for label in ("first", "second", "first"):
        table.append(spark.range(1), label=label)
    table.replace(table.read())
    table.append(spark.range(1), label="second")
    assert table.read().count() == 2
    assert (len(table.current()), len(table.superseded())) == (1, 2)
    assert table.holds("first") and not table.holds("third")


def test_replace_preserves_unrelated_files(spark, folder):
    unrelated_file = Path(folder, "numbers", "note.txt")
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("keep")
    assert StoredTable(spark, folder, "numbers").replace(spark.range(2)).count() == 2
    assert unrelated_file.read_text() == "keep"


@pytest.mark.parametrize("mounted", [False, True])
def test_publish_keeps_previous_data_on_failure_and_preserves_unrelated_files(
    spark, tmp_path, mounted
):
    mount_table = uuid.uuid4().hex
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./output", tmp_path.as_uri()
    )
    table = StoredTable(
        spark, f"viewfs://{mount_table}/output" if mounted else str(tmp_path), "numbers"
    )
    table.publish(spark.range(9))
    (tmp_path / "numbers" / "note.txt").write_text("keep")
    table.publish(table.read().filter("id < 2"))
    with pytest.raises(Exception, match="disk on fire"):
        table.publish(
            spark.range(8).selectExpr(
                "if(id = 7, raise_error('disk on fire'), id) AS id"
            )
        )
    assert_same_rows(table.read(), [(0,), (1,)])
    assert {path.name for path in tmp_path.glob("numbers/[!.]*")} == {
        "note.txt",
        "rows.parquet",
    }


def test_batch_table_deletes_only_its_own_superseded_versions(spark, folder):
    BatchTable(spark, folder, "state").replace(spark.range(1), label="earlier-run")
    table = BatchTable(spark, folder, "state")
    for num_rows in range(2, 6):
        table.replace(spark.range(num_rows))
    assert (
        table.read().count() == 5
        and table.holds("earlier-run")
        and len(table.superseded()) == 2
    )


def test_log_compaction_does_not_drop_or_duplicate_rows(spark, folder, monkeypatch):
    monkeypatch.setattr(GameLog, "FAN_IN", 3)
    log = GameLog(spark, folder, "log")
    for game_id in range(1, 14):
        for _ in range(2):
            log.append(
                make_df(spark, [(game_id,)], "game_id long"), label=f"batch-{game_id}"
            )
    assert_same_rows(log.read(), [(game_id,) for game_id in range(1, 14)])
    assert len(log.current()) == len(list(Path(folder).glob("log/_versions/*"))) == 3


def test_lookup_of_sparse_game_ids_skips_unrelated_files(spark, folder):
    log = GameLog(spark, folder, "log")
    for season in range(6):
        log.append(spark.range(season * 1_000, season * 1_000 + 1_000).toDF("game_id"))
    affected_games = AffectedGames(
        make_df(spark, [(3,), (5_999,), (None,)], "game_id long")
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = affected_games.rows_of(log.read())
        assert sorted(matched_df.collect()) == [(3,), (5_999,)]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        "Scan parquet" in scan.nodeName()
        and 2 <= scan.metrics().apply("numOutputRows").value() <= 2_000
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
