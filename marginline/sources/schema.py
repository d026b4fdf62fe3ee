"""Declared schemas of the input tables. Reads never infer a schema."""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PLAYS = _struct(
    ("game_id", S), ("play_id", I), ("posteam", S), ("defteam", S), ("fixed_drive", I), ("qtr", I),
    ("passing_yards", D), ("rushing_yards", D), ("yards_after_catch", D),
    ("sack", I), ("interception", I), ("first_down_rush", I), ("first_down_pass", I), ("first_down_penalty", I),
    ("drive_time_of_possession", S), ("drive_play_count", I), ("drive_first_downs", I),
    ("season", I), ("week", I), ("season_type", S), ("game_date", T.DateType()), ("start_time", S),
    ("roof", S), ("surface", S), ("weather", S), ("game_stadium", S), ("home_coach", S), ("away_coach", S),
    ("home_team", S), ("away_team", S), ("home_score", I), ("away_score", I), ("result", I),
    ("spread_line", D), ("feed_ts", T.TimestampType()),
)

SCHEDULES = _struct(
    ("game_id", S), ("season", I), ("week", I), ("season_type", S), ("game_date", T.DateType()),
    ("kickoff", T.TimestampType()), ("home_team", S), ("away_team", S), ("home_score", I), ("away_score", I),
    ("spread_line", D), ("total_line", D), ("neutral_site", T.BooleanType()), ("status", S),
    ("stadium", S), ("roof", S), ("surface", S), ("home_coach", S), ("away_coach", S),
)

FORECASTS = _struct(
    ("forecast_id", L), ("game_id", S), ("model", S), ("model_version", S),
    ("issued_at", T.TimestampType()), ("predicted_margin", D),
)

EVENTS = _struct(
    ("event_id", L), ("ts", T.TimestampNTZType()), ("user_id", L), ("event_type", S), ("value", D), ("props", S),
)

SCHEMAS: dict[str, T.StructType] = {
    "plays": PLAYS,
    "schedules": SCHEDULES,
    "forecasts": FORECASTS,
    "events": EVENTS,
}

# Columns that hold one value per game and are repeated on each of its plays.
GAME_ATTRIBUTES = [
    "season", "week", "season_type", "game_date", "start_time", "roof", "surface", "weather",
    "game_stadium", "home_coach", "away_coach", "home_team", "away_team", "home_score", "away_score",
]
