"""Build and store the point-in-time feature table from raw match rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftworks.catalog import job
from siftworks.errors import InputError
from siftworks.functions import text
from siftworks.operators import history, ratings
from siftworks.operators.frames import ObservedMetrics, with_columns_once, fetch
from siftworks.operators.ordered import with_row_numbers
from siftworks.session import overridden
from siftworks.sources.commits import CommitStore
from siftworks.sources.matches import read_matches
from siftworks.sources.output import Output

# Ordinal encoding of tournament rounds; unlisted rounds default to 1.
ROUND_ORDER = {
    "2nd Round": 2,
    "Round Robin": 2,
    "3rd Round": 3,
    "4th Round": 4,
    "Quarterfinals": 5,
    "Quarter Finals": 5,
    "Semifinals": 6,
    "The Final": 7,
    "Final": 7,
}
# Importance feature values and Elo K-factor multipliers for the major series; other series default to 1.
SERIES_IMPORTANCE = {"Grand Slam": 4, "Masters 1000": 3, "ATP 500": 2}
SERIES_K_MULTIPLIER = {"Grand Slam": 1.25, "Masters 1000": 1.15, "ATP 500": 1.05}
BASE_K_FACTOR = 32.0
DEFAULT_BEST_OF = 3

# Inclusive year range of each split. Earlier years are only used to warm up the history features.
SPLIT_YEARS = {"train": (2006, 2021), "validation": (2022, 2023), "test": (2024, 2025)}
FIRST_YEAR = SPLIT_YEARS["train"][0]

STATIC_FEATURES = (
    "rank_diff",
    "pts_diff",
    "round_order",
    "series_importance",
    "best_of",
)
FORM_FEATURES = (
    "p1_last5",
    "p2_last5",
    "form_diff",
    "p1_streak",
    "p2_streak",
    "streak_diff",
    "h2h_p1_wins",
    "h2h_p2_wins",
    "h2h_diff",
)
ELO_FEATURES = ("elo_1", "elo_2", "elo_diff")
NUMERIC_FEATURES = STATIC_FEATURES + FORM_FEATURES + ELO_FEATURES
INDICATOR_PREFIXES = {"court": "Court_", "surface": "Surface_", "series": "Series_"}
MAX_INDICATORS = 4096


def parse_matches(raw_matches: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse rows with a valid date and two distinct players into typed columns, retaining ``passthrough_cols``."""

    def trim_to_null(name: str) -> Column:
        return text.null_if_empty(text.trim(name))

    def parse_positive(name: str) -> Column:
        return F.nullif(
            F.greatest(text.plain_decimal(text.trim(name)), F.lit(0.0)), F.lit(0.0)
        )

    iso_date = F.regexp_substr(
        trim_to_null("match_date"), F.lit(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    )
    cleaned = with_columns_once(
        raw_matches,
        match_date=iso_date.try_cast("date"),
        **{
            name: trim_to_null(name)
            for name in (
                "player_1",
                "player_2",
                "winner",
                "round_name",
                *INDICATOR_PREFIXES,
            )
        },
    )
    player_1, player_2, winner, series = (
        F.col(name) for name in ("player_1", "player_2", "winner", "series")
    )
    best_of = text.plain_decimal(text.trim("best_of")).try_cast("int")
    return cleaned.filter(
        F.col("match_date").isNotNull() & (player_1 != player_2)
    ).select(
        "match_id",
        "circuit",
        "match_date",
        "tournament",
        "player_1",
        "player_2",
        "series",
        "court",
        "surface",
        winner.eqNullSafe(player_1).cast("int").alias("target"),
        (winner.eqNullSafe(player_1) | winner.eqNullSafe(player_2)).alias("decided"),
        (parse_positive("rank_2") - parse_positive("rank_1")).alias("rank_diff"),
        (parse_positive("pts_1") - parse_positive("pts_2")).alias("pts_diff"),
        text.lookup(F.col("round_name"), ROUND_ORDER, 1).alias("round_order"),
        text.lookup(series, SERIES_IMPORTANCE, 1).alias("series_importance"),
        F.coalesce(best_of, F.lit(DEFAULT_BEST_OF)).alias("best_of"),
        (BASE_K_FACTOR * text.lookup(series, SERIES_K_MULTIPLIER, 1.0)).alias(
            "k_factor"
        ),
        *passthrough_cols,
    )


def with_match_sequence(
    matches: DataFrame, columns: tuple[str, ...] | None = None
) -> DataFrame:
    """Add ``seq``, the chronological row number within each circuit. ``columns`` limits the other columns kept."""
    if columns is not None:
        matches = matches.select(
            "match_id", "circuit", "match_date", "tournament", *columns
        )
    sort_keys = ["match_date", F.asc_nulls_last("tournament"), "match_id"]
    return with_row_numbers(matches, ["circuit"], sort_keys, "seq").drop("tournament")


def split_for_year(year: Column) -> Column:
    """Map a year to 'train', 'validation' or 'test'; null if it is outside every split."""
    return F.coalesce(
        *[F.when(year.between(*years), name) for name, years in SPLIT_YEARS.items()]
    )


def build_pre_match_features(
    matches: DataFrame, rating_period: str = "match"
) -> DataFrame:
    """Build features from ordered matches. Warm-up years contribute to history but are excluded from the output."""
    if rating_period not in ("match", "month"):
        raise InputError("The rating period must be 'match' or 'month'.")
    elo_ratings = (
        ratings.compute_match_ratings(matches)
        if rating_period == "match"
        else ratings.with_monthly_ratings(matches)
    )
    year = F.year("match_date").alias("match_year")
    indicators = indicator_names().alias("indicators")
    return (
        matches.select("match_id", year, "target", *STATIC_FEATURES, indicators)
        .filter(F.col("match_year") >= FIRST_YEAR)
        .join(history.compute_form_and_streak(matches), "match_id")
        .join(history.compute_head_to_head(matches), "match_id")
        .join(elo_ratings.select("match_id", "elo_1", "elo_2"), "match_id")
        .withColumn("elo_diff", F.col("elo_1") - F.col("elo_2"))
        .select("match_id", "match_year", "target", *NUMERIC_FEATURES, "indicators")
    )


def indicator_names() -> Column:
    """Return the names of the one-hot indicators that are set for a match."""
    names = [
        F.concat(F.lit(prefix), column) for column, prefix in INDICATOR_PREFIXES.items()
    ]
    return F.array_compact(F.array(*names))


@dataclass(frozen=True)
class FeatureTable:
    """The stored feature rows with their ``split``, and the names of all one-hot indicators."""

    rows: DataFrame
    indicators: list[str]

    @classmethod
    def read(cls, spark: SparkSession, table_dir: str) -> FeatureTable:
        """Read the latest version that :meth:`build` committed to ``table_dir``."""
        store = CommitStore(spark, table_dir)
        schema = store.require_facts("feature table")["schema"]
        return cls(store.current("features", schema), store.facts()["indicators"])

    @classmethod
    def build(
        cls,
        spark: SparkSession,
        source: str,
        table_dir: str,
        rating_period: str = "match",
    ) -> FeatureTable:
        """Build and store the table from raw matches, replacing any previous version."""
        return cls.of(
            with_match_sequence(parse_matches(read_matches(spark, source))),
            table_dir,
            rating_period,
        )

    @classmethod
    def of(
        cls, matches: DataFrame, table_dir: str, rating_period: str = "match"
    ) -> FeatureTable:
        """Build and store the table from parsed matches that already have a ``seq`` column.

        The Parquet files have a 0/1 column per indicator as well as the ``indicators`` array. If two
        indicators differ only in case, reading those columns requires ``spark.sql.caseSensitive``.
        """
        spark = matches.sparkSession
        distinct_names = matches.select(
            F.explode(indicator_names()).alias("name")
        ).distinct()
        indicators = sorted(
            row["name"]
            for row in fetch(
                distinct_names, "courts, surfaces and series", MAX_INDICATORS
            )
        )
        features = build_pre_match_features(matches, rating_period).withColumn(
            "split", split_for_year(F.col("match_year"))
        )

        def write_features(output: Output) -> dict:
            split_counts = ObservedMetrics(
                features,
                **{name: F.count_if(F.col("split") == name) for name in SPLIT_YEARS},
            )
            one_hot_cols = [
                F.array_contains("indicators", name).cast("int").alias(name)
                for name in indicators
            ]
            with overridden(spark, {"spark.sql.caseSensitive": "true"}):
                encoded = split_counts.frame.select("*", *one_hot_cols)
                output.parquet(encoded, "features", partition_by=["split"])
            output.report(
                "report", {**split_counts.result(), "columns": len(encoded.columns)}
            )
            return {"indicators": indicators, "schema": features.schema.toDDL()}

        CommitStore(spark, table_dir).commit(write_features)
        return cls.read(spark, table_dir)


_RESULT_COLUMNS = ("player_1", "player_2", "target", "decided")


def _read_ordered_results(
    spark: SparkSession, source: str, *extra_cols: str
) -> DataFrame:
    matches = parse_matches(read_matches(spark, source))
    return with_match_sequence(matches, _RESULT_COLUMNS + extra_cols)


@job
def match_clean(spark: SparkSession, source: str) -> DataFrame:
    """Parse raw match rows, encode their static features and number them chronologically.

    ``source`` is a directory containing the ``match_results`` table, or CSV files with a header.
    """
    return with_match_sequence(
        parse_matches(read_matches(spark, source)).drop("k_factor")
    ).select(
        "match_id",
        "circuit",
        "seq",
        "match_date",
        "player_1",
        "player_2",
        "series",
        "court",
        "surface",
        "target",
        "decided",
        *STATIC_FEATURES,
    )


@job
def match_form_streak(spark: SparkSession, source: str) -> DataFrame:
    """Compute both players' pre-match winning streak and win rate over their last five matches."""
    return history.compute_form_and_streak(_read_ordered_results(spark, source))


@job
def match_head_to_head(spark: SparkSession, source: str) -> DataFrame:
    """Count both players' head-to-head wins before each match."""
    return history.compute_head_to_head(_read_ordered_results(spark, source))


@job
def match_elo(spark: SparkSession, source: str) -> DataFrame:
    """Compute both players' pre-match Elo ratings, updated after each match with a known winner."""
    elo_ratings = ratings.compute_match_ratings(
        _read_ordered_results(spark, source, "k_factor")
    )
    return elo_ratings.select("match_id", "elo_1", "elo_2", "expected_1")


@job
def match_elo_monthly(spark: SparkSession, source: str) -> DataFrame:
    """Compute Elo ratings with monthly updates, for histories too long to process match by match."""
    return ratings.compute_monthly_ratings(parse_matches(read_matches(spark, source)))


@job
def match_feature_table(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    rating_period: str = "match",
) -> DataFrame:
    """Build and store the pre-match feature table; features exclude odds and the match's own result.

    Rerunning with the same ``output_dir`` replaces the table. If ``rating_period`` is 'month', ratings update
    only between months, so even a single very large circuit can be processed in parallel. The model jobs accept
    either variant as ``features_dir``.
    """
    table_dir = Output(spark, output_dir, "match-features").folder
    return FeatureTable.build(spark, source, table_dir, rating_period).rows.drop(
        "split"
    )
