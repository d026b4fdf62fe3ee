"""The wide pre-game tables hold the values that plain SQL finds for the same games."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from table_compare import duck
from marginline.plans import box_score, features, form
from marginline.plans import ratings as rating_jobs


@pytest.fixture(scope="module")
def table(spark, sf01) -> pd.DataFrame:
    return features.build_game_features(spark, sf01).toPandas().set_index("game_id").sort_index()


def assert_same_values(got: pd.DataFrame, want: pd.DataFrame) -> None:
    assert got.index.equals(want.index)
    for c in want.columns:
        if pd.api.types.is_numeric_dtype(want[c]):
            np.testing.assert_allclose(got[c].astype(float), want[c].astype(float), rtol=1e-9, atol=1e-9, err_msg=c)
        else:
            assert got[c].fillna("").astype(str).equals(want[c].fillna("").astype(str)), c


@pytest.mark.parametrize("sql", [
    box_score.GAME_HEADER_SQL, box_score.GAME_BOX_SCORE_SQL, box_score.YARDS_ALLOWED_SQL, box_score.FIRST_DOWNS_ALLOWED_SQL,
    form.PREGAME_FORM_BASIC_SQL,
], ids=["header", "box score", "yards allowed", "first downs allowed", "form"])
def test_game_features_equal_plain_sql(table, sf01, sql):
    assert_same_values(table, duck(sf01).execute(sql).fetchdf().set_index("game_id").sort_index())


def test_game_features_hold_pre_game_ratings(spark, table, sf01):
    rated = rating_jobs.elo_ratings(spark, sf01).toPandas().set_index("game_id").sort_index()
    assert_same_values(table, rated[["home_elo", "away_elo"]])
