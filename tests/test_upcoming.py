"""What was known at kickoff, the form of unplayed games, weekly standings and season summaries."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F
from table_compare import duck

from marginline.functions.expressions import backed_side
from marginline.operators import point_in_time, series
from marginline.plans import features as feature_jobs
from marginline.plans import form
from marginline.plans import ratings as rating_jobs

FIRST = datetime(2024, 9, 1, 18)


def games_of_one_team(spark, late_by: timedelta):
    """Six weekly games, made up for the test: each has one play of 10 yards at kickoff, and the third one more of 5,
    published ``late_by`` after the sixth kickoff."""
    team = [(f"g{i}", "AAA", "home", 2024, i) for i in range(1, 7)]
    kickoffs = [(f"g{i}", FIRST + timedelta(weeks=i)) for i in range(1, 7)]
    plays = [(g, "AAA", 10.0, k + timedelta(hours=1)) for g, k in kickoffs] + [("g3", "AAA", 5.0, kickoffs[5][1] + late_by)]
    return (
        spark.createDataFrame(team, "game_id string, team string, side string, season int, week int"),
        spark.createDataFrame(kickoffs, "game_id string, kickoff timestamp"),
        spark.createDataFrame(plays, "game_id string, posteam string, passing_yards double, feed_ts timestamp"),
    )


@pytest.mark.parametrize("late_by, known", [(timedelta(microseconds=-1), 11.0), (timedelta(0), 10.0)])
def test_a_play_counts_only_if_published_before_kickoff(spark, late_by, known):
    found = point_in_time.known_means(*games_of_one_team(spark, late_by), {"yards": "passing_yards"})
    last = found.where("game_id = 'g6'").first()
    assert (last.yards_known, last.yards_final) == (known, 11.0)
    assert found.where("game_id <> 'g6' AND (yards_known IS NOT NULL OR yards_final IS NOT NULL)").count() == 0


@pytest.mark.parametrize("chunk_rows", [3, 1024])
def test_unplayed_games_look_back_on_played_ones_only(spark, chunk_rows):
    pick = random.Random(8)
    rows = [
        (f"g{i:03d}", pick.choice("AAB"), 2020 + i // 30, i % 30 // 3, pick.choice([None, 1.0, 2.0, 7.0, 9.0]), pick.random() < 0.7)
        for i in range(120)
    ]
    rows += [("g500", "A", 2024, 1, 5.0, False), ("g501", "A", 2024, 1, None, False), ("g502", "A", 2024, 1, 3.0, True)]
    table = spark.createDataFrame(rows, "game_id string, team string, season int, week int, points double, played boolean")
    found = series.team_trailing(table, {"points": None}, widths=(3,), chunk_rows=chunk_rows, counted="played")
    want = {}
    for game, team, season, week, _, _ in rows:
        past = sorted((r for r in rows if r[1] == team and r[5] and (r[2], r[3], r[0]) < (season, week, game)), key=lambda r: (r[2], r[3], r[0]))
        last = [r[4] for r in past[-3:]]
        want[game] = sum(last) / 3 if len(last) == 3 and None not in last else None
    assert {r.game_id: r.points_3w_avg for r in found.collect()} == pytest.approx(want)
    assert want["g500"] == want["g501"]


def test_side_to_back(spark):
    cases = [(None, 1.0, None), (math.nan, 1.0, None), (0.0, 1.0, None), (-3.0, -3.0, "away"), (-3.0, -2.0, "home"),
             (3.0, 3.0, "home"), (3.0, 2.0, "away")]
    table = spark.createDataFrame(cases, "line double, predicted double, want string")
    assert table.where(~backed_side("line", "predicted").eqNullSafe(F.col("want"))).count() == 0


def test_leaderboard_laws(spark, sf01):
    rows = rating_jobs.rating_leaderboard(spark, sf01).toPandas()
    assert rows.groupby(["season", "week"]).elo.mean().round(6).eq(1500).all()
    for _, week in rows.groupby(["season", "week"]):
        assert list(week.elo_rank) == [1 + (week.elo > elo + 1e-6).sum() for elo in week.elo]
    last = rows[rows.week == rows.groupby("season").week.transform("max")]
    final = rating_jobs.season_final_ratings(spark, sf01).toPandas()
    both = last.merge(final, on=["season", "team"], how="outer")
    assert len(both) == len(final) and (both.elo - both.final_elo).abs().max() < 1e-9


def test_feature_drift_equals_a_plain_summary(spark, sf01):
    drift = feature_jobs.feature_drift(spark, sf01).toPandas()
    assert set(drift.groupby("season").size()) == {924}
    con = duck(sf01)
    sides = con.execute(form._FORM_WITH + " SELECT game_id, team, side, season FROM rows").fetchdf()
    got = drift.set_index(["season", "side", "feature"])
    for sql in (form.TRAILING_TEAM_MEANS_SQL, form.WEIGHTED_TRAILING_RATES_SQL, form.MOMENTUM_RATIOS_SQL, form.TRAILING_MARGIN_SQL):
        rows = sides.merge(con.execute(sql).fetchdf(), on=["game_id", "team"])
        for column in rows.columns[4:]:
            want = rows.groupby(["season", "side"])[column].agg(["size", "count", "mean", "std"])
            for key, (games, filled, mean, spread) in want.iterrows():
                own = got.loc[(*key, column)]
                assert (own.games, own.filled) == (games, filled)
                for a, b in ((own["mean"], mean), (own["stddev"], spread)):
                    assert (pd.isna(a) and pd.isna(b)) or a == pytest.approx(b)
    rated = rating_jobs.elo_ratings(spark, sf01).toPandas().groupby("season").home_elo.mean()
    for season, mean in rated.items():
        assert got.loc[(season, "home", "elo"), "mean"] == pytest.approx(mean)
