"""Elo ratings against a plain sequential walk, the worked example, and the zero-sum law."""

from __future__ import annotations

import pytest

from table_compare import duck
from marginline.plans import box_score
from marginline.plans import ratings as rating_jobs


def walk(games):
    """Brute force: every season from 1500, games in (week, game_id) order."""
    out, rating, season = {}, {}, None
    for g in sorted(games, key=lambda g: (g["season"], g["week"], g["game_id"])):
        if g["season"] != season:
            season, rating = g["season"], {}
        h, a = rating.get(g["home_team"], 1500.0), rating.get(g["away_team"], 1500.0)
        out[g["game_id"]] = (h, a)
        m = g["point_differential"]
        if m is None:
            continue
        outcome = 1.0 if m > 0 else 0.5 if m == 0 else 0.0
        delta = 100.0 * (outcome - 1.0 / (1.0 + 10 ** ((a - h) / 400.0)))
        rating[g["home_team"]], rating[g["away_team"]] = h + delta, a - delta
    return out


def test_matches_sequential_walk(spark, sf01):
    games = duck(sf01).execute(box_score.GAME_HEADER_SQL).fetchdf().to_dict("records")
    for g in games:
        if g["point_differential"] != g["point_differential"]:
            g["point_differential"] = None
    want = walk(games)
    got = {r["game_id"]: (r["home_elo"], r["away_elo"]) for r in rating_jobs.elo_ratings(spark, sf01).collect()}
    assert set(got) == set(want)
    for k, (h, a) in want.items():
        assert got[k][0] == pytest.approx(h, abs=1e-9) and got[k][1] == pytest.approx(a, abs=1e-9)


def test_season_finals_average_1500(spark, sf01):
    finals = rating_jobs.season_final_ratings(spark, sf01).toPandas()
    for _, grp in finals.groupby("season"):
        assert grp["final_elo"].mean() == pytest.approx(1500.0, abs=1e-6)
