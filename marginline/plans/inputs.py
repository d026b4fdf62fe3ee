"""Shared, lazily built inputs of the play jobs: distinct possession plays, game headers, drives
and team-game statistics.

Drives and every statistic built on them derive from one pruned, filtered shuffle of plays by
game_id. Game headers aggregate the scan directly and combine map-side.

Wide tables use headers and team statistics several times over. Spark would go back to the plays for each use, so for
them both are stored once: they hold one row for a game or a team, where plays hold hundreds.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from marginline.operators import rollups, sides
from marginline.session import work_dir
from marginline.sources.tables import distinct_plays, scan_table


class PlayTables:
    """Derived play tables of one data folder, built on first use and shared within a plan.

    With ``stored``, headers and team statistics are written to the shared folder when first used, and read from there.
    """

    def __init__(self, spark: SparkSession, data_dir: str, stored: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = work_dir(spark, "play-tables") if stored else None

    def _shared(self, name: str, table: DataFrame) -> DataFrame:
        if self.folder is None:
            return table
        table.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(table.schema).parquet(f"{self.folder}/{name}")

    @cached_property
    def plays(self) -> DataFrame:
        """Distinct possession plays with the columns the drive roll-ups read.

        The possession filter and column pruning run before the one shuffle of plays (hash by
        game_id), which every drive, team-quarter and team-game aggregate then reuses.
        """
        scan = scan_table(self.spark, self.data_dir, "plays", rollups.DRIVE_INPUT_COLUMNS)
        return distinct_plays(rollups.possession_plays(scan))

    @cached_property
    def games(self) -> DataFrame:
        """Game headers straight from the scan: a first non-NULL value by play_id is the same with or
        without re-sent copies, so no de-duplication is needed and the aggregation combines map-side,
        shuffling one partial row per game and task instead of the plays."""
        scan = scan_table(self.spark, self.data_dir, "plays", rollups.HEADER_INPUT_COLUMNS)
        return self._shared("games", rollups.game_header(scan))

    @cached_property
    def drives(self) -> DataFrame:
        return rollups.drive_rollup(self.plays)

    @cached_property
    def defense_drives(self) -> DataFrame:
        return rollups.defense_drives(self.plays)

    @cached_property
    def team_games(self) -> DataFrame:
        return sides.team_games(self.games)

    def team_stats(self, names=None, allowed_names=None) -> DataFrame:
        """Team-game statistics restricted to the named own and allowed metrics (default: all)."""
        if self.folder is None:
            return sides.team_game_stats(self.games, self.drives, self.defense_drives, names, allowed_names)
        return sides.attach_stats(self.games, self.team_box, self.team_defence, names, allowed_names)

    @cached_property
    def team_box(self) -> DataFrame:
        return self._shared("box", sides.team_box(self.drives))

    @cached_property
    def team_defence(self) -> DataFrame:
        return self._shared("defence", rollups.defense_sacks_ints(self.defense_drives))
