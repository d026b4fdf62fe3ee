"""Jobs about what can be known before a game: forecasts of unplayed games, and features that rest on late plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginline.functions.expressions import backed_side
from marginline.operators import modelling, point_in_time, rollups, series, sides
from marginline.operators.backtest import distinct_schedule
from marginline.plans.features import basic_feature_set
from marginline.plans.form import _FORM_WITH, PREGAME_FORM_BASIC_SQL, basic_form, basic_rows
from marginline.plans.inputs import PlayTables
from marginline.plans.modelling import BASIC_FEATURES
from marginline.sources.tables import distinct_plays, scan_table

YARDS = {"off_pass_yards_tot": "passing_yards", "off_rush_yards_tot": "rushing_yards"}
SCHEDULED = ["game_id", "season", "week", "home_team", "away_team", "spread_line"]


def audit_late_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-game yardage features that were different at kickoff, because some of their plays were published later.

    One row per game and feature with both values. A backtest that used the final value would know the future.
    """
    kickoffs = scan_table(spark, data_dir, "schedules").groupBy("game_id").agg(F.min("kickoff").alias("kickoff"))
    columns = ["game_id", "play_id", "posteam", "feed_ts", *YARDS.values()]
    plays = distinct_plays(rollups.possession_plays(scan_table(spark, data_dir, "plays", columns)))
    means = point_in_time.known_means(PlayTables(spark, data_dir).team_games, kickoffs, plays, YARDS)
    rows = means.select("game_id", "side", F.inline(F.array(*[
        F.struct(F.lit(v).alias("value"), F.col(f"{v}_known").alias("known_value"), F.col(f"{v}_final").alias("final_value"))
        for v in YARDS
    ])))
    known, final = F.col("known_value"), F.col("final_value")
    differs = (F.abs(known - final) > 1e-9) | (known.isNull() != final.isNull())
    feature = F.concat("value", F.lit("_"), "side", F.lit("_5w_avg")).alias("feature")
    return rows.where(differs).select("game_id", feature, "known_value", "final_value")


def unplayed_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled games without any play, with both teams' five-game form.

    Each takes its place in its teams' series and looks back on the games played before it, so several unplayed games in
    a row have the same form.
    """
    t = PlayTables(spark, data_dir)
    games = distinct_schedule(scan_table(spark, data_dir, "schedules")).select(*SCHEDULED).join(t.games, "game_id", "left_anti")
    unscored = games.select("*", *[F.lit(None).cast("int").alias(f"{s}_score") for s in sides.SIDES])
    upcoming = sides.team_games(unscored).drop("opponent", "points_allowed").withColumn("played", F.lit(False))
    rows = series.stack_blocks(basic_rows(t).withColumn("played", F.lit(True)), upcoming)
    return games.join(basic_form(rows, counted="played"), "game_id", "left")


def predict_unplayed_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unplayed scheduled game's form, predicted margin and the side to back against the betting line.

    The model learns from all regular-season games played so far.
    """
    games = unplayed_form(spark, data_dir)
    columns = [*SCHEDULED, *[c for c in BASIC_FEATURES if c not in SCHEDULED]]
    model = modelling.fit_for_unseen_seasons(basic_feature_set(spark, data_dir), BASIC_FEATURES)
    scored = modelling.predict_margin(model, games, keep=columns)
    return scored.withColumn("pick", backed_side("spread_line", modelling.PREDICTION))


# Reference SQL (DuckDB dialect).
AUDIT_LATE_PLAYS_SQL = f"""{_FORM_WITH},
placed AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY team ORDER BY season, week, game_id) AS n FROM rows),
k AS (SELECT game_id, MIN(kickoff) AS kickoff FROM schedules GROUP BY game_id),
looks AS (SELECT f.game_id AS later_game, f.side, k.kickoff, g.game_id, g.team
  FROM placed f JOIN k USING (game_id) JOIN placed g ON g.team = f.team AND g.n BETWEEN f.n - 5 AND f.n - 1),
known AS (SELECT later_game, l.side, l.game_id, SUM(passing_yards) AS pass, SUM(rushing_yards) AS rush
  FROM looks l LEFT JOIN pp ON pp.game_id = l.game_id AND pp.posteam = l.team AND pp.feed_ts < l.kickoff GROUP BY ALL),
m AS (SELECT later_game AS game_id, side, CASE WHEN COUNT(pass) = 5 THEN AVG(pass) END AS pass,
  CASE WHEN COUNT(rush) = 5 THEN AVG(rush) END AS rush FROM known GROUP BY ALL),
b AS ({PREGAME_FORM_BASIC_SQL}),
both_values AS (
{" UNION ALL ".join(
    f"SELECT b.game_id, '{v}_{s}_5w_avg' AS feature, m.{short} AS known_value, b.{v}_{s}_5w_avg AS final_value "
    f"FROM b JOIN k USING (game_id) LEFT JOIN m ON m.game_id = b.game_id AND m.side = '{s}'"
    for v, short in (("off_pass_yards_tot", "pass"), ("off_rush_yards_tot", "rush")) for s in sides.SIDES)})
SELECT * FROM both_values
WHERE ABS(known_value - final_value) > 1e-9 OR (known_value IS NULL) <> (final_value IS NULL)"""
UNPLAYED_FORM_SQL = f"""{_FORM_WITH},
u AS (SELECT DISTINCT game_id, season, week, home_team, away_team, spread_line FROM schedules
  WHERE game_id NOT IN (SELECT game_id FROM plays)),
sides AS (SELECT game_id, season, week, home_team AS team, 'home' AS side FROM u
  UNION ALL SELECT game_id, season, week, away_team, 'away' FROM u),
back AS (SELECT s.game_id, s.side, r.points, r.off_pass_yards_tot, r.off_rush_yards_tot, r.margin
  FROM sides s JOIN rows r ON r.team = s.team AND (r.season, r.week, r.game_id) < (s.season, s.week, s.game_id)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY s.game_id, s.side ORDER BY r.season DESC, r.week DESC, r.game_id DESC) <= 5),
m AS (SELECT game_id, side, {", ".join(f"CASE WHEN COUNT({v}) = 5 THEN AVG({v}) END AS {v}" for v in
    ("points", "off_pass_yards_tot", "off_rush_yards_tot", "margin"))} FROM back GROUP BY ALL)
SELECT u.*, h.points AS home_score_5w_avg, a.points AS away_score_5w_avg,
  h.off_pass_yards_tot AS off_pass_yards_tot_home_5w_avg, a.off_pass_yards_tot AS off_pass_yards_tot_away_5w_avg,
  h.off_rush_yards_tot AS off_rush_yards_tot_home_5w_avg, a.off_rush_yards_tot AS off_rush_yards_tot_away_5w_avg,
  h.margin AS home_point_differential_5w_avg, a.margin AS away_point_differential_5w_avg
FROM u LEFT JOIN m h ON h.game_id = u.game_id AND h.side = 'home' LEFT JOIN m a ON a.game_id = u.game_id AND a.side = 'away'"""
