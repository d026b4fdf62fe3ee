"""Play-store jobs: bulk ingest, validation with a quarantine, and reconciliation with the schedule.

Jobs that write take their destination from the caller; ``work_dir`` names a fresh folder under
the cluster's shared folder when a job is run for its result only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginline.session import work_dir
from marginline.sources import store
from marginline.sources.tables import scan_table, table_path


def ingest_plays(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Load the raw play files into a season-partitioned store and return the stored rows."""
    dest = dest or work_dir(spark, "play-store")
    return store.ingest_plays(spark, table_path(data_dir, "plays"), dest)


def validate_plays(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Quarantine play rows that break the play table's domain and list (game_id, play_id, rule).

    Clean rows are written unchanged beside the quarantine; the listing is read back from the
    written quarantine.
    """
    dest = dest or work_dir(spark, "play-validation")
    _, bad_path = store.quarantine_plays(scan_table(spark, data_dir, "plays"), dest)
    return store.read_quarantine(spark, bad_path).select("game_id", "play_id", F.explode("broken_rules").alias("rule"))


def reconcile_plays_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games whose play feed and schedule disagree, with the kind of disagreement."""
    plays = scan_table(spark, data_dir, "plays", ["game_id", "play_id", "home_team", "away_team", "home_score", "away_score"])
    return store.reconcile_plays_schedules(plays, scan_table(spark, data_dir, "schedules"))


# Reference SQL (DuckDB dialect) for the store jobs.
INGEST_PLAYS_SQL = "SELECT DISTINCT * FROM plays"
VALIDATE_PLAYS_SQL = """WITH p AS (SELECT DISTINCT * FROM plays)
SELECT game_id, play_id, 'bad_flag' AS rule FROM p
  WHERE sack NOT IN (0, 1) OR interception NOT IN (0, 1) OR first_down_rush NOT IN (0, 1)
     OR first_down_pass NOT IN (0, 1) OR first_down_penalty NOT IN (0, 1)
UNION ALL SELECT game_id, play_id, 'bad_quarter' FROM p WHERE qtr IS NULL OR qtr < 1
UNION ALL SELECT game_id, play_id, 'bad_clock' FROM p
  WHERE drive_time_of_possession IS NOT NULL AND NOT regexp_full_match(drive_time_of_possession, '[0-9]+:[0-5][0-9]')
UNION ALL SELECT game_id, play_id, 'bad_result' FROM p WHERE result <> home_score - away_score
UNION ALL SELECT game_id, play_id, 'bad_possession' FROM p
  WHERE posteam IS NOT NULL AND posteam <> '' AND posteam IS DISTINCT FROM home_team
    AND posteam IS DISTINCT FROM away_team"""
RECONCILE_PLAYS_SCHEDULES_SQL = """WITH p AS (SELECT DISTINCT * FROM plays),
g AS (SELECT game_id,
        arg_min(home_team, play_id) FILTER (WHERE home_team IS NOT NULL) AS home_team,
        arg_min(away_team, play_id) FILTER (WHERE away_team IS NOT NULL) AS away_team,
        arg_min(home_score, play_id) FILTER (WHERE home_score IS NOT NULL) AS home_score,
        arg_min(away_score, play_id) FILTER (WHERE away_score IS NOT NULL) AS away_score
      FROM p GROUP BY game_id),
s AS (SELECT DISTINCT * FROM schedules)
SELECT game_id, 'no_plays' AS issue FROM s WHERE game_id NOT IN (SELECT game_id FROM g)
UNION ALL SELECT game_id, 'not_scheduled' FROM g WHERE game_id NOT IN (SELECT game_id FROM s)
UNION ALL SELECT g.game_id, 'team_mismatch' FROM g JOIN s ON s.game_id = g.game_id
  WHERE g.home_team IS DISTINCT FROM s.home_team OR g.away_team IS DISTINCT FROM s.away_team
UNION ALL SELECT g.game_id, 'score_mismatch' FROM g JOIN s ON s.game_id = g.game_id
  WHERE g.home_score IS DISTINCT FROM s.home_score OR g.away_score IS DISTINCT FROM s.away_score"""
