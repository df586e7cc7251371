"""Built-in MLB and NFL team alias tables, for sources that do not provide their own."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, explode, lit

# Maps each MLB team's canonical code to its accepted aliases.
MLB_ALIASES = {
    "ARI": ("ARI", "ARZ", "AZ", "Arizona Diamondbacks", "Diamondbacks", "D-backs"),
    "ATL": ("ATL", "Atlanta Braves", "Braves"),
    "BAL": ("BAL", "Baltimore Orioles", "Orioles"),
    "BOS": ("BOS", "Boston Red Sox", "Red Sox"),
    "CHC": ("CHC", "Chicago Cubs", "Cubs"),
    "CHW": ("CHW", "CWS", "Chicago White Sox", "White Sox"),
    "CIN": ("CIN", "Cincinnati Reds", "Reds"),
    "CLE": ("CLE", "Cleveland Guardians", "Guardians", "Indians"),
    "COL": ("COL", "Colorado Rockies", "Rockies"),
    "DET": ("DET", "Detroit Tigers"),
    "HOU": ("HOU", "Houston Astros"),
    "KC": ("KCR", "KC", "Kansas City Royals"),
    "LAA": ("LAA", "Los Angeles Angels", "Angels"),
    "LAD": ("LAD", "Los Angeles Dodgers", "Dodgers"),
    "MIA": ("MIA", "Miami Marlins", "Marlins"),
    "MIL": ("MIL", "Milwaukee Brewers", "Brewers"),
    "MIN": ("MIN", "Minnesota Twins", "Twins"),
    "NYM": ("NYM", "New York Mets", "NY Mets", "Mets", "METS"),
    "NYY": ("NYY", "New York Yankees", "Yankees", "YANKEES"),
    "OAK": ("OAK", "ATH", "Oakland Athletics", "Athletics"),
    "PHI": ("PHI", "Philadelphia Phillies", "Phillies"),
    "PIT": ("PIT", "Pittsburgh Pirates", "Pirates"),
    "SD": ("SDP", "SD", "San Diego Padres", "Padres"),
    "SEA": ("SEA", "Seattle Mariners", "Mariners"),
    "SF": ("SFG", "SF", "San Francisco Giants", "Giants"),
    "STL": ("STL", "St. Louis Cardinals", "Cardinals"),
    "TB": ("TBR", "TB", "Tampa Bay Rays", "Rays"),
    "TEX": ("TEX", "Texas Rangers", "Rangers"),
    "TOR": ("TOR", "Toronto Blue Jays", "Blue Jays"),
    "WSH": ("WSN", "WAS", "Washington Nationals", "WSH Nationals", "Nationals"),
}

# Maps each NFL team's full name to its accepted codes.
NFL_ALIASES = {
    "Arizona Cardinals": ("ARI",),
    "Atlanta Falcons": ("ATL",),
    "Baltimore Ravens": ("BAL",),
    "Buffalo Bills": ("BUF",),
    "Carolina Panthers": ("CAR",),
    "Chicago Bears": ("CHI",),
    "Cincinnati Bengals": ("CIN",),
    "Cleveland Browns": ("CLE",),
    "Dallas Cowboys": ("DAL",),
    "Denver Broncos": ("DEN",),
    "Detroit Lions": ("DET",),
    "Green Bay Packers": ("GB",),
    "Houston Texans": ("HOU",),
    "Indianapolis Colts": ("IND",),
    "Jacksonville Jaguars": ("JAX",),
    "Kansas City Chiefs": ("KC",),
    "Las Vegas Raiders": ("LV", "OAK"),
    "Los Angeles Chargers": ("LAC",),
    "Los Angeles Rams": ("LA",),
    "Miami Dolphins": ("MIA",),
    "Minnesota Vikings": ("MIN",),
    "New England Patriots": ("NE",),
    "New Orleans Saints": ("NO",),
    "New York Giants": ("NYG",),
    "New York Jets": ("NYJ",),
    "Philadelphia Eagles": ("PHI",),
    "Pittsburgh Steelers": ("PIT",),
    "San Francisco 49ers": ("SF",),
    "Seattle Seahawks": ("SEA",),
    "Tampa Bay Buccaneers": ("TB",),
    "Tennessee Titans": ("TEN",),
    "Washington Commanders": ("WAS",),
}


def builtin_aliases(spark: SparkSession) -> dict[str, DataFrame]:
    """Return ``mlb_aliases`` and ``nfl_aliases`` for use as a fallback source: ``[url, builtin_aliases(spark)]``."""
    return {
        "mlb_aliases": _build_alias_table(spark, MLB_ALIASES),
        "nfl_aliases": _build_alias_table(spark, NFL_ALIASES),
    }


def _build_alias_table(
    spark: SparkSession, team_aliases: Mapping[str, Sequence[str]]
) -> DataFrame:
    entries = [
        lit(value)
        for team, aliases in team_aliases.items()
        for alias in aliases
        for value in (alias, team)
    ]
    return spark.range(1, numPartitions=1).select(
        explode(create_map(entries)).alias("raw_name", "team")
    )
