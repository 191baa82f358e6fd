-- Letter code row, then numeric code row, per distinct country of the cities table.
WITH c AS (SELECT DISTINCT country_id, country_name, iso_alpha3_code, iso_numeric_code FROM cities)
SELECT country_id, country_name, code FROM (
  SELECT country_id, country_name, iso_alpha3_code AS code, 1 AS kind FROM c WHERE iso_alpha3_code IS NOT NULL
  UNION ALL
  SELECT country_id, country_name, CAST(iso_numeric_code AS VARCHAR), 2 FROM c WHERE iso_numeric_code IS NOT NULL
)
ORDER BY country_id, kind
