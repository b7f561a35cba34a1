-- What the athlete_id_collisions job returns, stated in portable SQL over the raw tables.
SELECT source_athlete_id,
       count(DISTINCT {'b': athlete_year_of_birth, 'g': gender_key, 'c': athlete_country}) AS athlete_ids,
       count(*) AS results, count(DISTINCT athlete_year_of_birth) AS birth_years,
       count(DISTINCT athlete_gender) AS genders, count(DISTINCT athlete_country) AS countries
FROM clean GROUP BY source_athlete_id
HAVING count(DISTINCT {'b': athlete_year_of_birth, 'g': gender_key, 'c': athlete_country}) >= 2
