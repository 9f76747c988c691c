-- Population totals and rounded shares per state from the pivoted city table.
WITH pivoted AS (
  SELECT city, state, median_age, male_population, female_population, total_population, number_of_veterans, foreign_born, average_household_size, state_code,
         coalesce(sum(TRY_CAST("count" AS BIGINT)) FILTER (WHERE race = 'American Indian and Alaska Native'), 0) AS american_indian_and_alaska_native,
         coalesce(sum(TRY_CAST("count" AS BIGINT)) FILTER (WHERE race = 'Asian'), 0) AS asian,
         coalesce(sum(TRY_CAST("count" AS BIGINT)) FILTER (WHERE race = 'Black or African-American'), 0) AS black_or_african_american,
         coalesce(sum(TRY_CAST("count" AS BIGINT)) FILTER (WHERE race = 'Hispanic or Latino'), 0) AS hispanic_or_latino,
         coalesce(sum(TRY_CAST("count" AS BIGINT)) FILTER (WHERE race = 'White'), 0) AS white
  FROM city_demographics GROUP BY city, state, median_age, male_population, female_population, total_population, number_of_veterans, foreign_born, average_household_size, state_code
), s AS (
  SELECT state_code, state, sum(TRY_CAST(total_population AS DOUBLE)) AS total_population,
         sum(TRY_CAST(male_population AS DOUBLE)) AS male_population,
         sum(TRY_CAST(female_population AS DOUBLE)) AS female_population,
         CAST(sum(american_indian_and_alaska_native) AS BIGINT) AS american_indian_and_alaska_native,
         CAST(sum(asian) AS BIGINT) AS asian,
         CAST(sum(black_or_african_american) AS BIGINT) AS black_or_african_american,
         CAST(sum(hispanic_or_latino) AS BIGINT) AS hispanic_or_latino,
         CAST(sum(white) AS BIGINT) AS white
  FROM pivoted GROUP BY state_code, state
)
SELECT state_code, state, total_population, male_population, female_population,
       american_indian_and_alaska_native, asian, black_or_african_american, hispanic_or_latino, white,
       CAST(round(CAST(CAST(CASE WHEN total_population = 0 THEN NULL ELSE male_population / total_population END AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS male_population_ratio,
       CAST(round(CAST(CAST(CASE WHEN total_population = 0 THEN NULL ELSE female_population / total_population END AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS female_population_ratio,
       CAST(round(CAST(CAST(CASE WHEN total_population = 0 THEN NULL ELSE american_indian_and_alaska_native / total_population END AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS american_indian_and_alaska_native_ratio,
       CAST(round(CAST(CAST(CASE WHEN total_population = 0 THEN NULL ELSE asian / total_population END AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS asian_ratio,
       CAST(round(CAST(CAST(CASE WHEN total_population = 0 THEN NULL ELSE black_or_african_american / total_population END AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS black_or_african_american_ratio,
       CAST(round(CAST(CAST(CASE WHEN total_population = 0 THEN NULL ELSE hispanic_or_latino / total_population END AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS hispanic_or_latino_ratio,
       CAST(round(CAST(CAST(CASE WHEN total_population = 0 THEN NULL ELSE white / total_population END AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS white_ratio
FROM s
