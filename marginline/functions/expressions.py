"""Column expressions shared by the jobs. All are built-in Spark expressions (no Python UDFs),
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_non_null(value: str | Column, order: str | Column = "play_id") -> Column:
    """Aggregate: the value of the row with the smallest ``order`` among rows where value is not NULL.

    ``min_by`` ignores rows whose ordering value is NULL, so masking the order with the
    value's own NULL-ness skips NULL values; the result is NULL only when every value is.
    """
    v = col(value)
    return F.min_by(v, F.when(v.isNotNull(), col(order)))


def json_number(props: str | Column, key: str) -> Column:
    """The number under ``key`` of a JSON object; NULL for invalid JSON, a missing key or a value that is no number.

    The text is read as an array of one object, because Spark's parser overlooks what follows an object.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    objects = F.from_json(F.concat(F.lit("["), col(props), F.lit("]")), f"array<struct<`{key}`: double>>", strict)
    return F.when(F.size(objects) == 1, objects[0].getField(key))


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; NULL and ordinary numbers pass through."""
    x = col(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


# A readable drive clock: one or more ASCII digits of minutes, a colon, two digits of seconds 00-59.
# \A and \z anchor the whole text, so a trailing newline or blank is not accepted.
CLOCK_PATTERN = r"\A([0-9]+):([0-5][0-9])\z"


def clock_seconds(text: str | Column) -> Column:
    """``"M:SS"`` to 60*M + SS as int; NULL when missing or malformed."""
    t = col(text)
    minutes = F.regexp_extract(t, CLOCK_PATTERN, 1).try_cast("int")
    seconds = F.regexp_extract(t, CLOCK_PATTERN, 2).try_cast("int")
    total = F.try_add(F.try_multiply(minutes, F.lit(60)), seconds)
    return F.when(t.rlike(CLOCK_PATTERN), total).cast("int")


def game_outcome(margin: str | Column) -> Column:
    """Home result as a score: 1 for a win, 0.5 for a tie, 0 for a loss, NULL without a result."""
    m = col(margin)
    return F.when(m > 0, F.lit(1.0)).when(m == 0, F.lit(0.5)).when(m < 0, F.lit(0.0))


def expected_home_score(home_elo: str | Column, away_elo: str | Column) -> Column:
    """Elo expectation E = 1 / (1 + 10^((away - home) / 400))."""
    return F.lit(1.0) / (F.lit(1.0) + F.pow(F.lit(10.0), (col(away_elo) - col(home_elo)) / F.lit(400.0)))


def bet_result(line: str | Column, actual: str | Column, predicted: str | Column) -> Column:
    """'Win' or 'Lose' for a bet on the side the prediction favours against the line.

    All three values are home-side margins. With a negative line the bet wins when the
    result and the prediction fall on the same side of the line, a result exactly on the
    line going with the lower side; with a positive line exactly on the line goes with the
    upper side. A zero line, or a NULL or NaN anywhere, loses.
    """
    s, a, p = nan_to_null(col(line)), nan_to_null(col(actual).cast("double")), nan_to_null(col(predicted))
    win_neg = (s < 0) & (((a > s) & (p > s)) | ((a <= s) & (p <= s)))
    win_pos = (s > 0) & (((a >= s) & (p >= s)) | ((a < s) & (p < s)))
    return F.when(F.coalesce(win_neg | win_pos, F.lit(False)), F.lit("Win")).otherwise(F.lit("Lose"))


def backed_side(line: str | Column, predicted: str | Column) -> Column:
    """'home' or 'away', whichever the prediction favours against the line; NULL without a line or with a zero line.

    A prediction exactly on the line goes the way ``bet_result`` grades it.
    """
    s, p = nan_to_null(col(line)), col(predicted)
    home = F.when(s < 0, p > s).when(s > 0, p >= s)
    return F.when(home, F.lit("home")).when(~home, F.lit("away"))


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator, NULL when either is NULL or the denominator is 0."""
    return F.try_divide(col(numerator), col(denominator))
