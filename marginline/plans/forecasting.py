"""Published-forecast jobs: the forecast in force at kickoff, graded bets and error summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginline.operators import backtest
from marginline.sources.tables import scan_table


def pregame_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each game and forecasting model, the forecast in force at kickoff."""
    return backtest.pregame_forecasts(
        scan_table(spark, data_dir, "forecasts"), scan_table(spark, data_dir, "schedules")
    )


def attach_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's pre-game forecast beside the regular-season game's season, week, result and line."""
    games = backtest.schedule_games(scan_table(spark, data_dir, "schedules"), "REG")
    return backtest.attach_predictions(pregame_forecasts(spark, data_dir), games)


def grade_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (game, model) forecast graded as a winning or losing bet against the line."""
    return backtest.grade_bets(attach_predictions(spark, data_dir)).select(
        "game_id", "model", "spread_line", "point_differential", "pred_point_differential", "win_bet"
    )


def bet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wins, losses and win rate per model."""
    return backtest.bet_summary(grade_bets(spark, data_dir), ["model"])


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual margin, forecast and residual per game and model."""
    return backtest.actual_vs_predicted(attach_predictions(spark, data_dir))


def forecast_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root mean squared error of each model's pre-game forecasts."""
    return backtest.rmse(actual_vs_predicted(spark, data_dir), ["model"])


def backtest_by_model_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and season, the bet record and the forecast error."""
    scored = backtest.grade_bets(attach_predictions(spark, data_dir))
    with_residual = scored.withColumn(
        "residual", scored["point_differential"] - scored["pred_point_differential"]
    )
    return backtest.backtest_by_group(with_residual, ["model", "season"])


# Reference SQL (DuckDB dialect) for the forecast jobs.
_IN_FORCE = """s AS (SELECT DISTINCT * FROM schedules),
f AS (SELECT f.game_id, f.model, f.forecast_id, f.issued_at,
        CASE WHEN isnan(f.predicted_margin) THEN NULL ELSE f.predicted_margin END AS predicted_margin,
        ROW_NUMBER() OVER (PARTITION BY f.game_id, f.model ORDER BY f.issued_at DESC, f.forecast_id DESC) AS rn
      FROM forecasts f JOIN s ON s.game_id = f.game_id WHERE f.issued_at <= s.kickoff),
pf AS (SELECT game_id, model, forecast_id, issued_at, predicted_margin FROM f WHERE rn = 1),
ap AS (SELECT pf.game_id, pf.model, s.season, s.week, s.home_score - s.away_score AS point_differential,
         s.spread_line, pf.predicted_margin AS pred_point_differential
       FROM pf JOIN s ON s.game_id = pf.game_id WHERE s.season_type = 'REG'),
gb AS (SELECT ap.*, CASE
         WHEN spread_line < 0 AND ((point_differential > spread_line AND pred_point_differential > spread_line)
              OR (point_differential <= spread_line AND pred_point_differential <= spread_line)) THEN 'Win'
         WHEN spread_line > 0 AND ((point_differential >= spread_line AND pred_point_differential >= spread_line)
              OR (point_differential < spread_line AND pred_point_differential < spread_line)) THEN 'Win'
         ELSE 'Lose' END AS win_bet,
         point_differential - pred_point_differential AS residual
       FROM ap)"""
PREGAME_FORECASTS_SQL = f"WITH {_IN_FORCE} SELECT * FROM pf"
ATTACH_PREDICTIONS_SQL = f"WITH {_IN_FORCE} SELECT * FROM ap"
GRADE_BETS_SQL = (
    f"WITH {_IN_FORCE} SELECT game_id, model, spread_line, point_differential, pred_point_differential, win_bet FROM gb"
)
BET_SUMMARY_SQL = f"""WITH {_IN_FORCE}
SELECT model, COUNT(*) FILTER (WHERE win_bet = 'Win') AS wins, COUNT(*) FILTER (WHERE win_bet = 'Lose') AS losses,
  (COUNT(*) FILTER (WHERE win_bet = 'Win'))::DOUBLE / COUNT(*) AS win_rate
FROM gb GROUP BY model"""
ACTUAL_VS_PREDICTED_SQL = f"""WITH {_IN_FORCE}
SELECT game_id, model, point_differential AS actual, pred_point_differential AS predicted, residual FROM gb"""
FORECAST_RMSE_SQL = f"""WITH {_IN_FORCE}
SELECT model, COUNT(residual) AS n, sqrt(AVG(residual * residual)) AS rmse FROM gb GROUP BY model"""
BACKTEST_BY_MODEL_SEASON_SQL = f"""WITH {_IN_FORCE}
SELECT model, season, COUNT(*) AS games, COUNT(*) FILTER (WHERE win_bet = 'Win') AS wins,
  COUNT(*) FILTER (WHERE win_bet = 'Lose') AS losses,
  (COUNT(*) FILTER (WHERE win_bet = 'Win'))::DOUBLE / COUNT(*) AS win_rate,
  sqrt(AVG(residual * residual)) AS rmse
FROM gb GROUP BY model, season"""
