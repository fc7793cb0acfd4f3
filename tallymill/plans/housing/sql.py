"""DuckDB reference queries over the raw housing table, used for expected results in tests."""

from itertools import combinations

from tallymill.functions.sql import GREAT_CIRCLE_KM_SQL

_PASSTHROUGH_COLUMNS = "housing_median_age, total_rooms, total_bedrooms, population, households, median_income"
_RAW_NUMERIC_COLUMNS = (
    f"longitude, latitude, {_PASSTHROUGH_COLUMNS}, median_house_value"
)
_NUMERIC_FEATURES = (
    f"{_PASSTHROUGH_COLUMNS}, quartos_por_household, bedrooms_por_household, pessoas_por_household, "
    "ratio_bedrooms_rooms, distancia_la, densidade_populacional, tamanho_medio_household"
)
_CATEGORICAL_FEATURES = "categoria_desenvolvimento, categoria_renda, ocean_proximity"
_LOS_ANGELES_DISTANCE_SQL = GREAT_CIRCLE_KM_SQL.format(
    lat_a="latitude",
    lon_a="longitude",
    lat_b="34.0522::double",
    lon_b="-118.2437::double",
)
_COMPARABLE_DISTANCE_SQL = GREAT_CIRCLE_KM_SQL.format(
    lat_a="t.latitude", lon_a="t.longitude", lat_b="c.latitude", lon_b="c.longitude"
)
# Per column, the SQL condition under which an infinite value makes a derived feature NaN.
_UNDEFINED_IF = {
    "longitude": "true",
    "latitude": "true",
    "total_rooms": "households = 'inf' OR total_rooms > 0 AND 'inf' IN (abs(total_bedrooms), "
    "abs(population))",
    "total_bedrooms": "'inf' IN (households, total_rooms)",
    "population": "'inf' IN (households, total_rooms)",
    "households": "households > 0 AND 'inf' IN (abs(total_rooms), abs(total_bedrooms), "
    "abs(population))",
}
_MISSING_COLUMNS_SQL = ", ".join(
    f"if({name} IS NULL OR isnan({name}) OR isinf({name}) AND ({_UNDEFINED_IF.get(name, 'false')}),"
    f" '{name}', NULL)"
    for name in _RAW_NUMERIC_COLUMNS.split(", ")
)

DERIVED_COLUMNS_SQL = f"""
    SELECT block_id,
           if(households > 0, total_rooms / households, 0) AS quartos_por_household,
           if(households > 0, total_bedrooms / households, 0) AS bedrooms_por_household,
           if(households > 0, population / households, 0) AS pessoas_por_household,
           if(total_rooms > 0, total_bedrooms / total_rooms, 0) AS ratio_bedrooms_rooms,
           {_LOS_ANGELES_DISTANCE_SQL} AS distancia_la,
           if(total_rooms > 0, population / total_rooms, 0) AS densidade_populacional,
           pessoas_por_household AS tamanho_medio_household,
           CASE WHEN housing_median_age < 15 THEN 'novo'
                WHEN housing_median_age < 35 THEN 'estabelecido'
                ELSE 'maduro' END AS categoria_desenvolvimento,
           CASE WHEN median_income < 3 THEN 'baixa'
                WHEN median_income < 5 THEN 'media_baixa'
                WHEN median_income < 7 THEN 'media_alta'
                ELSE 'alta' END AS categoria_renda,
           CASE WHEN median_house_value < 100000 THEN '0_ate_100k'
                WHEN median_house_value < 150000 THEN '1_100k_a_150k'
                WHEN median_house_value < 200000 THEN '2_150k_a_200k'
                WHEN median_house_value < 300000 THEN '3_200k_a_300k'
                WHEN median_house_value < 400000 THEN '4_300k_a_400k'
                ELSE '5_acima_400k' END AS faixa_valor
    FROM block_groups"""

ROW_REJECTS_SQL = f"""
    SELECT block_id, array_to_string(gaps, ',') AS missing_columns,
           list_count(gaps)::int AS missing_count
    FROM (SELECT block_id, [{_MISSING_COLUMNS_SQL}, if(ocean_proximity <> '', NULL, 'ocean_proximity')] AS gaps
          FROM block_groups)
    WHERE missing_count > 0"""

HOUSING_FEATURES_SQL = f"""
    SELECT block_id, {_NUMERIC_FEATURES}, {_CATEGORICAL_FEATURES}, faixa_valor, median_house_value
    FROM block_groups JOIN ({DERIVED_COLUMNS_SQL}) USING (block_id)
    ANTI JOIN ({ROW_REJECTS_SQL}) USING (block_id)"""

BAND_DISTRIBUTION_SQL = f"""
    SELECT faixa_valor, count(*) AS block_count,
           100 * count(*) / sum(count(*)) OVER () AS block_percent
    FROM ({HOUSING_FEATURES_SQL}) GROUP BY faixa_valor ORDER BY faixa_valor"""

CATEGORY_INDEXES_SQL = f"""
    SELECT column_name, category_value, count(*) AS row_count,
           (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category_value)
            - 1)::int AS category_index
    FROM (UNPIVOT ({HOUSING_FEATURES_SQL}) ON {_CATEGORICAL_FEATURES}, faixa_valor
          INTO NAME column_name VALUE category_value)
    GROUP BY column_name, category_value"""


def _category_index_sql(column: str) -> str:
    from_clause = f"FROM indexes WHERE column_name = '{column}'"
    return f"(SELECT category_index {from_clause} AND category_value = {column})"


def _category_index_or_unseen_sql(column: str) -> str:
    category_count_sql = (
        f"(SELECT count(*) FROM indexes WHERE column_name = '{column}')"
    )
    return f"coalesce({_category_index_sql(column)}, {category_count_sql})"


FEATURE_VECTORS_SQL = f"""
    WITH indexes AS ({CATEGORY_INDEXES_SQL})
    SELECT block_id, features, label FROM (
        SELECT block_id, coalesce(isnan(median_house_value), true) AS unvalued,
               [{_NUMERIC_FEATURES}, {", ".join(map(_category_index_or_unseen_sql, _CATEGORICAL_FEATURES.split(", ")))}] AS features,
               if(NOT isnan(median_house_value), {_category_index_sql("faixa_valor")}, NULL) AS label
        FROM block_groups JOIN ({DERIVED_COLUMNS_SQL}) USING (block_id)
        WHERE {" AND ".join(f"NOT isnan({name})" for name in _NUMERIC_FEATURES.split(", "))})
    WHERE unvalued OR label IS NOT NULL"""

BASELINE_PREDICTIONS_SQL = f"""
    SELECT block_id, faixa_valor,
           first(faixa_valor) OVER (PARTITION BY categoria_renda, ocean_proximity
                                    ORDER BY alike DESC, faixa_valor) AS predicted_band
    FROM (SELECT *,
                 count(*) OVER (PARTITION BY categoria_renda, ocean_proximity, faixa_valor) AS alike
          FROM ({HOUSING_FEATURES_SQL}))"""

BASELINE_CONFUSION_SQL = f"""
    SELECT faixa_valor, predicted_band, count(*) AS block_count,
           count(*) / sum(count(*)) OVER (PARTITION BY faixa_valor) AS share_of_band
    FROM ({BASELINE_PREDICTIONS_SQL}) GROUP BY faixa_valor, predicted_band"""

BASELINE_METRICS_SQL = f"""
    WITH scored AS ({BASELINE_PREDICTIONS_SQL}),
    counts AS (
        SELECT faixa_valor, count(*) AS true_rows,
               (SELECT count(*) FROM scored other WHERE other.predicted_band = scored.faixa_valor)
                   AS predicted_rows,
               count(*) FILTER (predicted_band = faixa_valor) AS correct_rows
        FROM scored GROUP BY faixa_valor),
    bands AS (
        SELECT *, if(predicted_rows = 0, 0, correct_rows / predicted_rows) AS precision_score,
               correct_rows / true_rows AS recall_score,
               if(correct_rows = 0, 0, 2 / (1 / precision_score + 1 / recall_score)) AS f1_score
        FROM counts)
    SELECT * FROM bands
    UNION ALL
    SELECT 'weighted', sum(true_rows)::bigint, sum(predicted_rows)::bigint,
           sum(correct_rows)::bigint, weighted_avg(precision_score, true_rows),
           weighted_avg(recall_score, true_rows), weighted_avg(f1_score, true_rows)
    FROM bands HAVING count(*) > 0"""

INPUT_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) FILTER (x IS NULL) AS null_count,
           count(*) FILTER (NOT isfinite(x)) AS non_finite_count, count(finite) AS finite_count,
           count(*) FILTER (finite <= 0) AS non_positive_count, min(finite) AS min_value,
           max(finite) AS max_value, avg(finite) AS mean_value, stddev_samp(finite) AS stddev_value
    FROM (SELECT {name} AS x, if(isfinite(x), x, NULL) AS finite FROM block_groups)"""
    for name in _RAW_NUMERIC_COLUMNS.split(", ")
)

SEGMENT_SUMMARY_SQL = f"""
    SELECT {_CATEGORICAL_FEATURES}, count(*) AS block_count, sum(population) AS total_population,
           avg(median_house_value) AS mean_value, median(median_house_value) AS median_value,
           avg((faixa_valor = '5_acima_400k')::int) AS top_band_share
    FROM ({HOUSING_FEATURES_SQL}) GROUP BY ALL"""

DISTANCE_RINGS_SQL = f"""
    SELECT (floor(distancia_la / 25) * 25)::int AS ring_start_km, count(*) AS block_count,
           avg(median_house_value) AS mean_value, avg(median_income) AS mean_income,
           {", ".join(f"count(*) FILTER (faixa_valor[1]::int = {n}) AS band_{n}" for n in range(6))}
    FROM ({HOUSING_FEATURES_SQL}) GROUP BY ALL"""

FEATURE_CORRELATIONS_SQL = f"WITH features AS ({HOUSING_FEATURES_SQL})" + " UNION ALL ".join(
    f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS row_count,
           if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
    FROM features"""
    for a, b in combinations(
        sorted([*_NUMERIC_FEATURES.split(", "), "median_house_value"]), 2
    )
)

EXACT_FEATURE_AUC_SQL = f"""
    WITH ranked AS (
        SELECT feature, faixa_valor, count(*) OVER (PARTITION BY feature) AS all_rows,
               rank() OVER (PARTITION BY feature ORDER BY score)
               + (count(*) OVER (PARTITION BY feature, score) - 1) / 2 AS mid_rank
        FROM (UNPIVOT ({HOUSING_FEATURES_SQL}) ON {_NUMERIC_FEATURES} INTO NAME feature VALUE score))
    SELECT feature, faixa_valor, count(*) AS band_rows, max(all_rows) - band_rows AS other_rows,
           (sum(mid_rank) - band_rows * (band_rows + 1) / 2) / nullif(band_rows * other_rows, 0)
               AS auc
    FROM ranked GROUP BY feature, faixa_valor"""

NEAREST_COMPARABLES_SQL = f"""
    WITH located AS (
        SELECT *, coalesce(isnan(median_house_value), true) AS unvalued FROM block_groups
        WHERE abs(latitude) <= 90 AND abs(longitude) <= 180),
    measured AS (
        SELECT t.block_id, c.block_id AS comparable_id, c.median_house_value AS comparable_value,
               round(1000 * {_COMPARABLE_DISTANCE_SQL})::int AS distance_m
        FROM located t JOIN located c ON c.latitude BETWEEN t.latitude - 0.1 AND t.latitude + 0.1
        WHERE t.unvalued AND NOT c.unvalued)
    SELECT block_id, comparable_id,
           (row_number() OVER (PARTITION BY block_id ORDER BY distance_m, comparable_id))::int
               AS neighbour_rank,
           distance_m, comparable_value
    FROM measured WHERE distance_m <= 10000 QUALIFY neighbour_rank <= 5"""
