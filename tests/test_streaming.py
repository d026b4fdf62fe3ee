"""Micro-batch writers survive first batches that leave their tables without any file."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from marginline.session import work_dir
from marginline.sources.schema import FORECASTS
from marginline.sources.tables import scan_table
from marginline.streaming import jobs


def test_play_store_after_an_empty_first_batch(spark, sf001):
    plays = scan_table(spark, sf001, "plays")
    store = work_dir(spark, "store")
    jobs.append_new_plays(plays.where("false"), store)
    jobs.append_new_plays(plays, store)
    jobs.append_new_plays(plays, store)  # a replayed batch
    assert jobs.read_play_store(spark, store).count() == plays.select("game_id", "play_id").distinct().count()


def test_team_totals_after_a_first_batch_without_possession_plays(spark, sf001):
    plays = scan_table(spark, sf001, "plays")
    root, once = work_dir(spark, "totals"), work_dir(spark, "totals")
    jobs.update_team_totals(plays.where("posteam is null"), 0, root)
    jobs.update_team_totals(plays, 1, root)
    jobs.update_team_totals(plays, 1, root)
    jobs.update_team_totals(plays, 0, once)
    got, want = (sorted(map(tuple, jobs.read_team_totals(spark, r).collect())) for r in (root, once))
    assert got == want and got


def test_a_batch_adds_few_files_to_the_counted_plays(spark):
    """Made-up plays of 40 games in each of three seasons: one file a season, not one for every task."""
    rows = [(f"{s}_{g}", p, "AAA", s, 1.5, None) for s in (2001, 2002, 2003) for g in range(40) for p in range(5)]
    known = spark.createDataFrame(rows, "game_id string, play_id int, posteam string, season int, passing_yards double, rushing_yards double")
    root = work_dir(spark, "totals")
    jobs.update_team_totals(known.union(known), 0, root)
    assert len(spark.read.parquet(f"{root}/seen").inputFiles()) == 3
    totals = jobs.read_team_totals(spark, root).collect()
    assert len(totals) == 120 and {(r.pass_yards, r.rush_yards, r.plays) for r in totals} == {(7.5, None, 5)}


def test_forecasts_survive_replays_around_snapshots(spark):
    """Made-up forecasts in nine batches, folded every three; some batches run twice, and the first have none in time."""
    late, early = datetime(2024, 9, 2), datetime(2024, 8, 1)
    kickoffs = spark.createDataFrame([("g1", datetime(2024, 9, 1)), ("g2", datetime(2024, 9, 1))], "game_id string, kickoff timestamp")
    pick = random.Random(2)
    batches = [[(i, "g1", "m", "v1", late, 1.0)] for i in range(3)] + [
        [(10 * b + i, pick.choice(["g1", "g2", "g3"]), pick.choice("mn"), "v1", early + timedelta(hours=pick.randint(0, 40)), float(b))
         for i in range(4)]
        for b in range(3, 9)
    ]
    root, want = work_dir(spark, "forecasts"), {}
    for number in (0, 1, 2, 2, 3, 4, 5, 5, 5, 6, 7, 7, 8):
        batch = spark.createDataFrame(batches[number], FORECASTS)
        jobs.log_best_forecasts(batch, number, kickoffs, root, span_batches=3)
        for forecast, game, model, _, issued, margin in batches[number]:
            if game != "g3" and issued != late:
                want[game, model] = max(want.get((game, model), (early, -1)), (issued, forecast, margin))
        got = {(r.game_id, r.model): (r.issued_at, r.forecast_id, r.predicted_margin) for r in jobs.read_forecasts_in_force(spark, root).collect()}
        assert got == want
    assert want
