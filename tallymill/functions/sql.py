"""DuckDB SQL versions of the parsers and great-circle distance, as `str.format` templates."""

PARSE_INTEGER_SQL = """
    CASE WHEN regexp_full_match(trim({text}, ' '), '[+-]?[0-9]+')
         THEN try_cast(trim({text}, ' ') AS {type}) END"""

PARSE_DOUBLE_SQL = """
    CASE WHEN regexp_full_match(
                  trim({text}, ' '), 'NaN|[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN try_cast(trim({text}, ' ') AS double) END"""

PARSE_DATE_SQL = """
    try_cast(regexp_extract({text}, '^ *([0-9]{{4}}-[0-9][0-9]?-[0-9][0-9]?)([ T]|$)', 1)
             AS date)"""

GREAT_CIRCLE_KM_SQL = """
    CASE WHEN {lat_a} + {lon_a} + {lat_b} + {lon_b} IS NULL THEN NULL
         WHEN NOT isfinite({lat_a} + {lon_a} + {lat_b} + {lon_b}) THEN 'NaN'::double
         ELSE 2 * 6371 * asin(sqrt(least(1, greatest(0,
                  pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
                  + cos(radians({lat_a})) * cos(radians({lat_b}))
                    * pow(sin(radians({lon_b} - {lon_a}) / 2), 2))))) END"""
