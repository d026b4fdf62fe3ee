"""marginline: play-by-play football analytics as composable Spark DataFrame jobs.

Plays are rolled up into drives, team-games and games; pre-game form features
(trailing means, momentum ratios, Elo ratings) are computed from earlier games
only; boosted-tree margin models are trained and tuned with Spark MLlib; and
predictions are graded against the betting line.

Sub-packages:

* ``sources``    declared schemas, table scans, the versioned play store, validation
* ``functions``  column expressions (clock parsing, first-non-NULL picks, bet rule, Elo maths)
* ``operators``  DataFrame-in / DataFrame-out building blocks (roll-ups, sides, windows, ratings, features)
* ``plans``      end-to-end jobs taking ``(spark, data_dir)`` and returning a DataFrame
* ``streaming``  Structured Streaming ingest, upsert and live-total jobs
"""

__version__ = "0.1.0"
