"""Category indicators are spread over tasks by how many there are, with the same values."""

from __future__ import annotations

from marginline.plans.features import category_indicators
from marginline.session import work_dir
from marginline.sources.schema import PLAYS


def test_indicators_are_dealt_over_tasks(spark):
    """Made-up games of two seasons: 30 home coaches in the first, which trains, and one unknown coach in the second."""
    games = [(f"g{i}", 1, 2001, "REG", f"Coach {i}", "Guest") for i in range(30)] + [("late", 1, 2002, "REG", "New", "Guest")]
    names = ["game_id", "play_id", "season", "season_type", "home_coach", "away_coach"]
    plays = [tuple(dict(zip(names, g)).get(c) for c in PLAYS.fieldNames()) for g in games]
    data_dir = work_dir(spark, "indicator-plays")
    spark.createDataFrame(plays, PLAYS).write.parquet(f"{data_dir}/plays.parquet")
    table = category_indicators(spark, data_dir, task_indicators=100)
    assert table.rdd.getNumPartitions() == 1 + 31 * 31 // 100
    rows = {r.game_id: r.asDict() for r in table.collect()}
    assert len(rows) == 31
    for game, row in rows.items():
        assert row["away_coach_Guest"] == 1
        assert [i for i in range(30) if row[f"home_coach_Coach {i}"]] == ([] if game == "late" else [int(game[1:])])
