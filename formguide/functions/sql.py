"""DuckDB SQL fragments shared by the jobs' SQL definitions."""

from formguide.functions.text import WHITE_SPACE

_WHITE_SPACE = "concat(" + ", ".join(f"chr({ord(char)})" for char in WHITE_SPACE) + ")"
_ISO_TIME = (
    r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    r"(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)?)?"
)


def stripped(text: str) -> str:
    return f"trim({text}, {_WHITE_SPACE})"


def parsed_time(text: str) -> str:
    """Build SQL to parse ISO-8601 text as UTC. DuckDB's cast applies offsets, so only the format needs validating."""
    trimmed = stripped(text)
    is_valid = f"regexp_full_match({trimmed}, '{_ISO_TIME}') AND NOT starts_with({trimmed}, '0000')"
    has_zone = f"regexp_matches({trimmed}, '(Z|[+-]..:..)$')"
    value = f"if({has_zone}, timezone('UTC', try_cast({trimmed} AS TIMESTAMPTZ)), try_cast({trimmed} AS TIMESTAMP))"
    return f"CASE WHEN {is_valid} THEN {value} END"


def format_list(template: str, *values: object) -> str:
    """Format ``template`` with each value and join with commas. Tuples fill multiple placeholders."""
    return ", ".join(
        template.format(*(value if isinstance(value, tuple) else (value,)))
        for value in values
    )


def feature_changes(old_query: str, new_query: str, features: list[str]) -> str:
    """Build SQL that diffs the feature values of two snapshot queries."""
    long_form = f"team, unnest({features}) AS feature, unnest([{format_list('{0}', *features)}])"
    return f"""
SELECT team, feature,
    CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    old_value, new_value
FROM (SELECT {long_form} AS old_value FROM ({old_query})) earlier
FULL JOIN (SELECT {long_form} AS new_value FROM ({new_query})) later USING (team, feature)
WHERE (old_value IS NULL) <> (new_value IS NULL) OR abs(old_value - new_value) > 1e-6"""
