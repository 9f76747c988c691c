-- City attribute sets with the five race counts pivoted into columns.
WITH pivoted AS (
  SELECT city, state, median_age, male_population, female_population, total_population, number_of_veterans, foreign_born, average_household_size, state_code,
         coalesce(sum(TRY_CAST("count" AS BIGINT)) FILTER (WHERE race = 'American Indian and Alaska Native'), 0) AS american_indian_and_alaska_native,
         coalesce(sum(TRY_CAST("count" AS BIGINT)) FILTER (WHERE race = 'Asian'), 0) AS asian,
         coalesce(sum(TRY_CAST("count" AS BIGINT)) FILTER (WHERE race = 'Black or African-American'), 0) AS black_or_african_american,
         coalesce(sum(TRY_CAST("count" AS BIGINT)) FILTER (WHERE race = 'Hispanic or Latino'), 0) AS hispanic_or_latino,
         coalesce(sum(TRY_CAST("count" AS BIGINT)) FILTER (WHERE race = 'White'), 0) AS white
  FROM city_demographics GROUP BY city, state, median_age, male_population, female_population, total_population, number_of_veterans, foreign_born, average_household_size, state_code
)
SELECT * FROM pivoted
