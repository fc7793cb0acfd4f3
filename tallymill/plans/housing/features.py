"""The housing feature table: ratios, distance and bands for every complete block group."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.geo import great_circle_km
from tallymill.functions.numeric import Bands, safe_divide, is_infinite, is_missing
from tallymill.functions.parsing import empty_as_null
from tallymill.operators.projection import alias_columns
from tallymill.sources.folders import resolve_output_folder
from tallymill.sources.schemas import BLOCK_GROUP_CELLS
from tallymill.sources.sinks import write_csv
from tallymill.sources.tables import read_table

# Latitude and longitude of central Los Angeles, from which `distancia_la` is measured.
LOS_ANGELES = (34.0522, -118.2437)

# Bands of house age in years, of income in tens of thousands, and of house value.
AGE_BANDS = Bands(((15, "novo"), (35, "estabelecido")), "maduro")
INCOME_BANDS = Bands(((3, "baixa"), (5, "media_baixa"), (7, "media_alta")), "alta")
VALUE_BANDS = Bands(
    (
        (100_000, "0_ate_100k"),
        (150_000, "1_100k_a_150k"),
        (200_000, "2_150k_a_200k"),
        (300_000, "3_200k_a_300k"),
        (400_000, "4_300k_a_400k"),
    ),
    "5_acima_400k",
)

# The sixteen model inputs, in the order of the feature vector.
NUMERIC_FEATURES = (
    "housing_median_age",
    "total_rooms",
    "total_bedrooms",
    "population",
    "households",
    "median_income",
    "quartos_por_household",
    "bedrooms_por_household",
    "pessoas_por_household",
    "ratio_bedrooms_rooms",
    "distancia_la",
    "densidade_populacional",
    "tamanho_medio_household",
)
CATEGORICAL_FEATURES = (
    "categoria_desenvolvimento",
    "categoria_renda",
    "ocean_proximity",
)

BAND = "faixa_valor"
VALUE = "median_house_value"

# The denominator columns of the ratio features, each mapped to its numerator columns.
_NUMERATORS_BY_DENOMINATOR = {
    "households": ("total_rooms", "total_bedrooms", "population"),
    "total_rooms": ("total_bedrooms", "population"),
}


def derived_columns() -> dict[str, Column]:
    """Return the engineered columns of a block group, keyed by name."""

    def ratio(denominator: str, numerator: str) -> Column:
        return safe_divide(F.col(numerator), F.col(denominator))

    coordinates = (F.col("latitude"), F.col("longitude"))
    household_size = ratio("households", "population")
    return {
        "quartos_por_household": ratio("households", "total_rooms"),
        "bedrooms_por_household": ratio("households", "total_bedrooms"),
        "pessoas_por_household": household_size,
        "ratio_bedrooms_rooms": ratio("total_rooms", "total_bedrooms"),
        "distancia_la": great_circle_km(*coordinates, *map(F.lit, LOS_ANGELES)),
        "densidade_populacional": ratio("total_rooms", "population"),
        "tamanho_medio_household": household_size,
        "categoria_desenvolvimento": AGE_BANDS.of(F.col("housing_median_age")),
        "categoria_renda": INCOME_BANDS.of(F.col("median_income")),
        BAND: VALUE_BANDS.of(F.col(VALUE)),
    }


def invalid_column_flags() -> dict[str, Column]:
    """Return a non-null flag per raw column, in schema order, that is true for invalid values.

    A value is invalid if it is missing, or if it is infinite and makes a feature NaN (as a
    coordinate, or in a ratio of two infinities). Flagged rows are excluded from the feature table.
    """
    invalid_flags = {name: is_missing(F.col(name)) for name in BLOCK_GROUP_CELLS.names}
    invalid_flags["ocean_proximity"] = empty_as_null(F.col("ocean_proximity")).isNull()
    for coordinate in ("longitude", "latitude"):
        invalid_flags[coordinate] |= is_infinite(F.col(coordinate))
    for denominator, numerators in _NUMERATORS_BY_DENOMINATOR.items():
        for numerator in numerators:
            is_undefined = F.col(denominator).eqNullSafe(float("inf")) & is_infinite(
                F.col(numerator)
            )
            invalid_flags[denominator] |= is_undefined
            invalid_flags[numerator] |= is_undefined
    return invalid_flags


def select_scorable_blocks(blocks: DataFrame) -> DataFrame:
    """Select block groups with valid numeric features. The band is null if the value is missing."""
    invalid_flags = invalid_column_flags()
    known_band = F.when(~invalid_flags.pop(VALUE), F.col(BAND)).alias(BAND)
    del invalid_flags["ocean_proximity"]
    return (
        blocks.filter(~reduce(or_, invalid_flags.values()))
        .withColumns(derived_columns())
        .select("block_id", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES, known_band, VALUE)
    )


def build_feature_table(blocks: DataFrame) -> DataFrame:
    """Build the feature table from scorable block groups with a house value and ocean proximity."""
    invalid_flags = invalid_column_flags()
    return select_scorable_blocks(blocks).filter(
        ~invalid_flags[VALUE] & ~invalid_flags["ocean_proximity"]
    )


def read_features(spark: SparkSession, tables: str) -> DataFrame:
    """Build the feature table from the Parquet data in `tables`, without exporting it."""
    return build_feature_table(read_table(spark, tables, "block_groups"))


def housing_derived_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Derive the ratios, the distance and the bands of every block group, complete or not."""
    return read_table(spark, tables, "block_groups").select(
        "block_id", *alias_columns(derived_columns())
    )


def housing_features(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    files: int | None = None,
) -> DataFrame:
    """Build the housing feature table and export it to `<output>/features`."""
    features = read_features(spark, tables)
    write_csv(
        features,
        f"{resolve_output_folder(spark, output, 'housing_features')}/features",
        files,
    )
    return features
