"""Schema definitions and validation for the input tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, floor, isnan, lit, raise_error, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FractionalType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from formguide.errors import SourceError
from formguide.functions.times import instant_to_utc

BATTING_STATS = ("at_bats", "hits", "home_runs", "walks", "strikeouts")
PITCHING_STATS = ("earned_runs", "innings_pitched")
TEAMS = ("home_team", "away_team")
SCORES = ("home_score", "away_score")
FIXTURE_COLUMNS = ("game_id", "commence_time", *TEAMS)

_WHOLE = LongType()
_TEXT = StringType()
_TIME = TimestampNTZType()

_GAME_COLUMNS = {
    "game_id": _WHOLE,
    "commence_time": _TIME,
    **dict.fromkeys(TEAMS, _TEXT),
    **dict.fromkeys(SCORES, _WHOLE),
}
_LINE_COLUMNS = {"game_id": _WHOLE, "team": _TEXT, "player_id": _WHOLE}
_BATTER_LINE_COLUMNS = {
    **_LINE_COLUMNS,
    **dict.fromkeys(BATTING_STATS, _WHOLE),
    "loaded_at": _TIME,
}
_ALIAS_COLUMNS = {"raw_name": _TEXT, "team": _TEXT}

COLUMNS: dict[str, dict[str, DataType]] = {
    "games": _GAME_COLUMNS,
    "batter_stats": _BATTER_LINE_COLUMNS,
    "pitcher_stats": {
        **_LINE_COLUMNS,
        "earned_runs": _WHOLE,
        "innings_pitched": DoubleType(),
        "loaded_at": _TIME,
    },
    "nfl_games": _GAME_COLUMNS,
    "mlb_aliases": _ALIAS_COLUMNS,
    "nfl_aliases": _ALIAS_COLUMNS,
    "batter_corrections": {"correction_id": _WHOLE, **_BATTER_LINE_COLUMNS},
    "nfl_game_updates": {
        "update_id": _WHOLE,
        **_GAME_COLUMNS,
        "commence_time": _TEXT,
        "is_deleted": BooleanType(),
        "loaded_at": _TIME,
    },
}

# Game IDs are opaque, and string start times are parsed downstream, where each job decides how strict to be.
_STRING_ALLOWED_COLUMNS = ("game_id", "commence_time")


def declared_schema(table: str) -> StructType:
    """Return a table's declared schema, for readers that require an explicit one."""
    return StructType(
        [StructField(name, data_type) for name, data_type in COLUMNS[table].items()]
    )


def conform_to_schema(
    df: DataFrame, table: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Select only ``columns`` (all declared columns by default) and cast them to their declared types."""
    required = list(columns or COLUMNS[table])
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    missing = [name for name in required if name not in actual_types]
    if missing:
        raise SourceError(
            f"Table {table} lacks the column(s) {', '.join(missing)}; it has {', '.join(actual_types)}."
        )
    return df.select(
        [_cast_to_declared_type(table, name, actual_types[name]) for name in required]
    )


def _cast_to_declared_type(table: str, name: str, actual: DataType) -> Column | str:
    declared = COLUMNS[table][name]
    if actual == declared or (actual == _TEXT and name in _STRING_ALLOWED_COLUMNS):
        return name
    column = col(name)
    match declared, actual:
        case TimestampNTZType(), TimestampType():
            return instant_to_utc(column).alias(name)
        case LongType(), FractionalType():
            return _float_to_integer(column, f"{table}.{name}").alias(name)
        case (
            (_, NullType())
            | (NumericType(), NumericType())
            | (StringType(), StringType())
            | (TimestampNTZType(), DateType())
        ):
            return column.cast(declared).alias(name)
    raise SourceError(
        f"Column {table}.{name} is {actual.simpleString()}, but must be {declared.simpleString()}."
    )


def _float_to_integer(column: Column, label: str) -> Column:
    """Cast a count exported as a float to long, treating NaN as null and failing on fractional values."""
    return (
        when(column.isNull() | isnan(column), None)
        .when(column == floor(column), column.cast("long"))
        .otherwise(
            raise_error(
                concat(
                    lit(f"{label} must be a whole number, not "), column.cast("string")
                )
            )
        )
    )
