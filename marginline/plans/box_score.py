"""Box-score jobs: play filters, drive roll-ups and per team-game statistics.

Each function takes ``(spark, data_dir)``, reads the tables it needs from ``data_dir`` and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginline.operators import rollups, sides
from marginline.plans.inputs import PlayTables
from marginline.sources.tables import distinct_plays, scan_table


def possession_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct plays with a team in possession, every column unchanged."""
    return rollups.possession_plays(distinct_plays(scan_table(spark, data_dir, "plays")))


def drive_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per drive with yardage, sacks, interceptions, first-down kinds and carried attributes."""
    return PlayTables(spark, data_dir).drives


def game_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per game with its descriptive attributes, scores, margin and betting line."""
    return PlayTables(spark, data_dir).games


def drive_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each drive's possession clock in seconds; malformed or missing clocks give NULL."""
    return rollups.drive_seconds(PlayTables(spark, data_dir).drives)


def team_yards(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.team_yards(PlayTables(spark, data_dir).drives)


def team_quarter_yards(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.team_quarter_yards(PlayTables(spark, data_dir).drives)


def team_yac(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.team_yac(PlayTables(spark, data_dir).drives)


def team_yac_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.team_yac_by_quarter(PlayTables(spark, data_dir).drives)


def time_of_possession(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.time_of_possession(PlayTables(spark, data_dir).drives)


def play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.play_counts(PlayTables(spark, data_dir).drives)


def defense_sacks_ints(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.defense_sacks_ints(PlayTables(spark, data_dir).defense_drives)


def offense_sacks_ints(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.offense_sacks_ints(PlayTables(spark, data_dir).drives)


def first_downs(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.first_downs(PlayTables(spark, data_dir).drives)


def first_downs_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.first_downs_by_quarter(PlayTables(spark, data_dir).drives)


def quarter_pivot_yards(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.quarter_pivot_yards(PlayTables(spark, data_dir).drives)


def distinct_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.distinct_teams(PlayTables(spark, data_dir).games)


def game_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.game_count(scan_table(spark, data_dir, "plays", ["game_id"]))


def team_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each game from each team's side: opponent, points, points allowed and signed margin."""
    return PlayTables(spark, data_dir).team_games


def team_game_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per team and game with every box-score metric, quarter pivots and allowed twins."""
    return PlayTables(spark, data_dir).team_stats()


def game_box_score(spark: SparkSession, data_dir: str) -> DataFrame:
    t = PlayTables(spark, data_dir)
    return sides.game_box_score(t.games, t.drives, t.defense_drives)


def yards_allowed(spark: SparkSession, data_dir: str) -> DataFrame:
    t = PlayTables(spark, data_dir)
    return sides.yards_allowed(t.games, t.drives)


def first_downs_allowed(spark: SparkSession, data_dir: str) -> DataFrame:
    t = PlayTables(spark, data_dir)
    return sides.first_downs_allowed(t.games, t.drives)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the box-score jobs, over tables registered under their own
# names. Each statement states independently what its job returns; the test suite compares them.
# ---------------------------------------------------------------------------------------------

_DISTINCT_PLAYS = "p AS (SELECT DISTINCT * FROM plays)"
_POSSESSION = "pp AS (SELECT * FROM p WHERE posteam IS NOT NULL AND posteam <> '')"


def _first(c: str) -> str:
    return f"arg_min({c}, play_id) FILTER (WHERE {c} IS NOT NULL) AS {c}"


_DRIVES = f"""drives AS (
  SELECT game_id, posteam, fixed_drive, {_first('defteam')}, {_first('qtr')},
    SUM(passing_yards) AS pass_yards, SUM(rushing_yards) AS rush_yards, SUM(yards_after_catch) AS yac,
    CAST(SUM(sack) AS BIGINT) AS sacks, CAST(SUM(interception) AS BIGINT) AS ints,
    CAST(SUM(first_down_rush) AS BIGINT) AS rush_first_downs, CAST(SUM(first_down_pass) AS BIGINT) AS pass_first_downs,
    CAST(SUM(first_down_penalty) AS BIGINT) AS penalty_first_downs,
    {_first('drive_time_of_possession')}, {_first('drive_play_count')}, {_first('drive_first_downs')}
  FROM pp GROUP BY game_id, posteam, fixed_drive)"""
_DRIVE_SECONDS = """ds AS (
  SELECT *, CASE WHEN regexp_full_match(drive_time_of_possession, '[0-9]+:[0-5][0-9]')
    THEN TRY_CAST(split_part(drive_time_of_possession, ':', 1) AS INTEGER) * 60
       + CAST(split_part(drive_time_of_possession, ':', 2) AS INTEGER) END AS drive_seconds
  FROM drives)"""
DRIVES_WITH = f"WITH {_DISTINCT_PLAYS}, {_POSSESSION}, {_DRIVES}, {_DRIVE_SECONDS}"

POSSESSION_PLAYS_SQL = f"WITH {_DISTINCT_PLAYS} SELECT * FROM p WHERE posteam IS NOT NULL AND posteam <> ''"
DRIVE_ROLLUP_SQL = f"{DRIVES_WITH} SELECT * FROM drives"
DRIVE_SECONDS_SQL = f"{DRIVES_WITH} SELECT game_id, posteam, fixed_drive, drive_time_of_possession, drive_seconds FROM ds"

_HEADER_COLUMNS = [
    "season", "week", "season_type", "game_date", "start_time", "roof", "surface", "weather", "game_stadium",
    "home_coach", "away_coach", "home_team", "away_team", "home_score", "away_score",
]
_HEADER = (
    "hdr AS (SELECT game_id, " + ", ".join(_first(c) for c in _HEADER_COLUMNS)
    + ", arg_min(result, play_id) FILTER (WHERE result IS NOT NULL) AS point_differential, "
    + _first("spread_line") + " FROM p GROUP BY game_id)"
)
HEADER_WITH = f"WITH {_DISTINCT_PLAYS}, {_HEADER}"
GAME_HEADER_SQL = f"{HEADER_WITH} SELECT * FROM hdr"

TEAM_YARDS_SQL = f"""{DRIVES_WITH}
SELECT game_id, posteam AS team, SUM(pass_yards) AS off_pass_yards_tot, SUM(rush_yards) AS off_rush_yards_tot,
  COUNT(*) AS total_drives, SUM(pass_yards) / COUNT(*) AS off_pass_yards_drive_avg,
  SUM(rush_yards) / COUNT(*) AS off_rush_yards_drive_avg
FROM drives GROUP BY game_id, posteam"""
TEAM_QUARTER_YARDS_SQL = f"""{DRIVES_WITH}
SELECT game_id, posteam AS team, qtr, SUM(pass_yards) AS off_passing_yards, SUM(rush_yards) AS off_rushing_yards,
  COUNT(*) AS drive_count, SUM(pass_yards) / COUNT(*) AS off_pass_yds_drive_avg,
  SUM(rush_yards) / COUNT(*) AS off_rush_yds_drive_avg
FROM drives GROUP BY game_id, posteam, qtr"""
TEAM_YAC_SQL = f"""{DRIVES_WITH}
SELECT game_id, posteam AS team, SUM(yac) AS total_yac, SUM(yac) / COUNT(*) AS yac_drive_avg
FROM drives GROUP BY game_id, posteam"""
TEAM_YAC_BY_QUARTER_SQL = f"""{DRIVES_WITH}
SELECT game_id, posteam AS team, qtr, SUM(yac) AS total_yac, SUM(yac) / COUNT(*) AS yac_drive_avg
FROM drives GROUP BY game_id, posteam, qtr"""
TIME_OF_POSSESSION_SQL = f"""{DRIVES_WITH}
SELECT game_id, posteam AS team, CAST(COALESCE(SUM(drive_seconds), 0) AS BIGINT) AS total_time_pos,
  AVG(drive_seconds) AS avg_drive_time_pos
FROM ds GROUP BY game_id, posteam"""
PLAY_COUNTS_SQL = f"""{DRIVES_WITH}
SELECT game_id, posteam AS team, CAST(SUM(drive_play_count) AS BIGINT) AS total_plays,
  AVG(drive_play_count) AS avg_plays_per_drive
FROM drives GROUP BY game_id, posteam"""
DEFENSE_SACKS_INTS_SQL = f"""WITH {_DISTINCT_PLAYS}, {_POSSESSION},
dd AS (SELECT game_id, defteam, fixed_drive, CAST(SUM(sack) AS BIGINT) AS sacks, CAST(SUM(interception) AS BIGINT) AS ints
       FROM pp GROUP BY game_id, defteam, fixed_drive)
SELECT game_id, defteam AS team, CAST(SUM(sacks) AS BIGINT) AS total_sacks, AVG(sacks) AS avg_sacks_per_drive,
  CAST(SUM(ints) AS BIGINT) AS total_ints, AVG(ints) AS avg_ints_per_drive
FROM dd GROUP BY game_id, defteam"""
OFFENSE_SACKS_INTS_SQL = f"""{DRIVES_WITH}
SELECT game_id, posteam AS team, CAST(SUM(sacks) AS BIGINT) AS total_sacks_allow, AVG(sacks) AS avg_sacks_allow_per_drive,
  CAST(SUM(ints) AS BIGINT) AS total_ints_throw, AVG(ints) AS avg_ints_throw_per_drive
FROM drives GROUP BY game_id, posteam"""
_FIRST_DOWN_SUMS = """CAST(SUM(drive_first_downs) AS BIGINT) AS {a}, CAST(SUM(rush_first_downs) AS BIGINT) AS {b},
  CAST(SUM(pass_first_downs) AS BIGINT) AS {c}, CAST(SUM(penalty_first_downs) AS BIGINT) AS {d},
  SUM(drive_first_downs) / COUNT(*) AS {e}, SUM(rush_first_downs) / COUNT(*) AS {f},
  SUM(pass_first_downs) / COUNT(*) AS {g}, SUM(penalty_first_downs) / COUNT(*) AS {h}"""
FIRST_DOWNS_SQL = f"""{DRIVES_WITH}
SELECT game_id, posteam AS team, {_FIRST_DOWN_SUMS.format(
    a='first_down_tot', b='rush_conv_first_down_tot', c='pass_conv_first_down_tot', d='penalty_conv_first_down_tot',
    e='first_down_tot_drive_avg', f='rush_conv_first_down_tot_drive_avg', g='pass_conv_first_down_tot_drive_avg',
    h='penalty_conv_first_down_tot_drive_avg')}
FROM drives GROUP BY game_id, posteam"""
FIRST_DOWNS_BY_QUARTER_SQL = f"""{DRIVES_WITH}
SELECT game_id, posteam AS team, qtr, {_FIRST_DOWN_SUMS.format(
    a='first_downs', b='rush_conversions_first_down', c='pass_conversions_first_down', d='penalty_conversions_first_down',
    e='first_down_drive_avg', f='rush_conv_first_down_drive_avg', g='pass_conv_first_down_drive_avg',
    h='penalty_conv_first_down_drive_avg')}
FROM drives GROUP BY game_id, posteam, qtr"""
QUARTER_PIVOT_YARDS_SQL = f"""{DRIVES_WITH},
tq AS (SELECT game_id, posteam, qtr, SUM(pass_yards) AS py, SUM(rush_yards) AS ry, COUNT(*) AS dc
       FROM drives GROUP BY game_id, posteam, qtr)
SELECT game_id, posteam AS team,
  {", ".join(f"MAX(py) FILTER (WHERE qtr = {q}) AS off_passing_yards_qtr_{q}" for q in range(1, 6))},
  {", ".join(f"MAX(ry) FILTER (WHERE qtr = {q}) AS off_rushing_yards_qtr_{q}" for q in range(1, 6))},
  {", ".join(f"MAX(dc) FILTER (WHERE qtr = {q}) AS drive_count_qtr_{q}" for q in range(1, 6))}
FROM tq GROUP BY game_id, posteam"""
DISTINCT_TEAMS_SQL = f"{HEADER_WITH} SELECT DISTINCT home_team AS team FROM hdr"
GAME_COUNT_SQL = "SELECT COUNT(DISTINCT game_id) AS games FROM plays"
_TEAM_GAMES = """tg AS (
  SELECT game_id, home_team AS team, 'home' AS side, away_team AS opponent, season, week,
    home_score AS points, away_score AS points_allowed, home_score - away_score AS margin FROM hdr
  UNION ALL
  SELECT game_id, away_team, 'away', home_team, season, week, away_score, home_score, away_score - home_score FROM hdr)"""
TEAM_GAMES_WITH = f"WITH {_DISTINCT_PLAYS}, {_HEADER}, {_TEAM_GAMES}"
TEAM_GAMES_SQL = f"{TEAM_GAMES_WITH} SELECT * FROM tg"
_TEAM_BOX = """box AS (
  SELECT game_id, posteam AS team, SUM(pass_yards) AS off_pass_yards_tot, SUM(rush_yards) AS off_rush_yards_tot,
    COUNT(*) AS total_drives, SUM(pass_yards) / COUNT(*) AS off_pass_yards_drive_avg,
    SUM(rush_yards) / COUNT(*) AS off_rush_yards_drive_avg, SUM(yac) AS total_yac, SUM(yac) / COUNT(*) AS yac_drive_avg,
    CAST(SUM(drive_play_count) AS BIGINT) AS total_plays,
    CAST(COALESCE(SUM(drive_seconds), 0) AS BIGINT) AS total_time_pos,
    CAST(SUM(drive_first_downs) AS BIGINT) AS first_down_tot, CAST(SUM(rush_first_downs) AS BIGINT) AS rush_conv_first_down_tot,
    CAST(SUM(pass_first_downs) AS BIGINT) AS pass_conv_first_down_tot,
    CAST(SUM(penalty_first_downs) AS BIGINT) AS penalty_conv_first_down_tot
  FROM ds GROUP BY game_id, posteam)"""
_DEFENCE = """dd AS (SELECT game_id, defteam, fixed_drive, SUM(sack) AS sacks, SUM(interception) AS ints
       FROM pp GROUP BY game_id, defteam, fixed_drive),
de AS (SELECT game_id, defteam AS team, CAST(SUM(sacks) AS BIGINT) AS total_sacks, CAST(SUM(ints) AS BIGINT) AS total_ints
       FROM dd GROUP BY game_id, defteam)"""
GAME_BOX_SCORE_SQL = f"""{DRIVES_WITH}, {_HEADER}, {_TEAM_BOX}, {_DEFENCE}
SELECT g.game_id,
  h.off_pass_yards_tot AS off_pass_yards_tot_home, h.off_rush_yards_tot AS off_rush_yards_tot_home,
  h.total_drives AS total_drives_home, h.total_yac AS home_yac, h.total_plays AS home_total_plays,
  h.total_time_pos AS home_total_time_pos, hd.total_sacks AS total_sacks_home, hd.total_ints AS total_ints_home,
  h.first_down_tot AS first_down_tot_home,
  a.off_pass_yards_tot AS off_pass_yards_tot_away, a.off_rush_yards_tot AS off_rush_yards_tot_away,
  a.total_drives AS total_drives_away, a.total_yac AS away_yac, a.total_plays AS away_total_plays,
  a.total_time_pos AS away_total_time_pos, ad.total_sacks AS total_sacks_away, ad.total_ints AS total_ints_away,
  a.first_down_tot AS first_down_tot_away
FROM hdr g
LEFT JOIN box h ON h.game_id = g.game_id AND h.team = g.home_team
LEFT JOIN box a ON a.game_id = g.game_id AND a.team = g.away_team
LEFT JOIN de hd ON hd.game_id = g.game_id AND hd.team = g.home_team
LEFT JOIN de ad ON ad.game_id = g.game_id AND ad.team = g.away_team"""


def _allowed_sql(metrics: list[str]) -> str:
    cols = [f"a.{m} AS {m}_home_defense_allowed" for m in metrics] + [f"h.{m} AS {m}_away_defense_allowed" for m in metrics]
    return f"""{DRIVES_WITH}, {_HEADER}, {_TEAM_BOX}
SELECT g.game_id, {", ".join(cols)}
FROM hdr g
LEFT JOIN box h ON h.game_id = g.game_id AND h.team = g.home_team
LEFT JOIN box a ON a.game_id = g.game_id AND a.team = g.away_team"""


YARDS_ALLOWED_SQL = _allowed_sql(sides.YARDS_ALLOWED_METRICS)
FIRST_DOWNS_ALLOWED_SQL = _allowed_sql(sides.FIRST_DOWNS_ALLOWED_METRICS)
