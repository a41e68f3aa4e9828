-- One row per country code.
SELECT country_code AS code, country_name AS country, continent, true AS known
FROM stg_geography
QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY country_name, continent) = 1
