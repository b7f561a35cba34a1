-- Parse, clean and star schema of the race results in portable SQL (DuckDB).
-- Common table expressions only; each check query selects from them.
-- Hash keys are replaced by the natural keys they hash: an athlete is
-- (source id, birth year, gender, upper-cased country), a country is its
-- code, an event is its name; event_id uses SHA-256 exactly as the engine.
raw AS (
    SELECT * FROM race_results
    UNION ALL
    SELECT * FROM late_results
),
p0 AS (
    SELECT
        r.*,
        upper(athlete_country) AS country_u,
        TRY_CAST(NULLIF(regexp_extract(event_distancelength, '^([0-9.]+)', 1), '') AS DOUBLE) AS event_value,
        regexp_extract(event_distancelength, '([a-z]+)$', 1) AS event_unit,
        str_split(regexp_extract(athlete_performance, '^([0-9:.]+)', 1), ':') AS perf_parts,
        regexp_extract(athlete_performance, '^([0-9:.]+)', 1) AS perf_token,
        CASE
            WHEN regexp_full_match(split_part(event_dates, '-', 1), '[0-9]{2}\.[0-9]{2}\.[0-9]{4}')
            THEN TRY_CAST(TRY_STRPTIME(split_part(event_dates, '-', 1), '%d.%m.%Y') AS DATE)
        END AS event_start_date
    FROM raw r
),
p1 AS (
    SELECT
        *,
        CASE WHEN event_unit IN ('km', 'mi') THEN
            TRY_CAST(trunc(
                TRY_CAST(NULLIF(perf_parts[1], '') AS DOUBLE) * 3600
                + TRY_CAST(NULLIF(perf_parts[2], '') AS DOUBLE) * 60
                + TRY_CAST(NULLIF(perf_parts[3], '') AS DOUBLE)) AS BIGINT)
        END AS performance_seconds,
        CASE WHEN event_unit = 'h' THEN TRY_CAST(NULLIF(perf_token, '') AS DOUBLE) END AS performance_km,
        CASE WHEN event_unit IN ('km', 'mi') THEN 'distance' ELSE 'duration' END AS event_type,
        TRY_CAST(trunc(year_of_event - athlete_year_of_birth) AS INTEGER) AS athlete_age,
        ('0x' || substr(sha256(event_name), 1, 15))::BIGINT AS event_id,
        CAST(year(event_start_date) * 10000 + month(event_start_date) * 100 + day(event_start_date) AS INTEGER) AS date_id
    FROM p0
),
parsed AS (
    SELECT
        *,
        CASE
            WHEN event_unit IN ('km', 'mi') AND performance_seconds > 0
                THEN event_value / (performance_seconds::DOUBLE / 3600.0::DOUBLE)
            WHEN event_unit = 'h' AND event_value > 0
                THEN performance_km / event_value
        END AS athlete_avg_speed_kmh
    FROM p1
),
kept AS (
    SELECT * FROM parsed
    WHERE ((event_unit IN ('km', 'mi') AND regexp_matches(athlete_performance, '^[0-9]+:[0-9]{2}:[0-9]{2}'))
           OR (event_unit = 'h' AND regexp_matches(athlete_performance, '^[0-9.]+ km')))
      AND year_of_event >= 2000
      AND NOT regexp_matches(lower(event_name), 'etappe|etape|étape|\bstage\s+[0-9]')
      AND athlete_avg_speed_kmh > 0 AND athlete_avg_speed_kmh <= 30
      AND country_u <> 'XXX' AND athlete_year_of_birth IS NOT NULL
),
clean AS (
    SELECT DISTINCT ON (
        source_athlete_id, athlete_year_of_birth, coalesce(athlete_gender, ''), country_u,
        event_name, event_dates, performance_seconds, performance_km)
        year_of_event, event_dates, event_name, event_number_of_finishers,
        country_u AS athlete_country, athlete_year_of_birth, athlete_gender, athlete_age_category,
        source_athlete_id, coalesce(athlete_gender, '') AS gender_key,
        event_value, event_unit, performance_seconds, performance_km, event_type,
        athlete_avg_speed_kmh, athlete_age, event_start_date, event_id, date_id,
        athlete_performance
    FROM kept
),
dim_country AS (
    SELECT country_code, country_name, continent FROM country_codes
),
dim_date AS (
    SELECT
        CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_id,
        CAST(d AS DATE) AS date,
        CAST(year(d) AS INTEGER) AS year
    FROM range(DATE '2000-01-01', DATE '2031-01-01', INTERVAL 1 DAY) t(d)
),
event_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY event_name
        ORDER BY event_start_date DESC NULLS LAST, event_name DESC NULLS LAST,
                 event_type DESC NULLS LAST, event_unit DESC NULLS LAST,
                 event_value DESC NULLS LAST, event_number_of_finishers DESC NULLS LAST) AS rn
    FROM clean
),
dim_event AS (
    SELECT
        event_id,
        event_name AS name_key,
        CASE WHEN event_start_date IS NOT NULL THEN event_name END AS event_name,
        CASE WHEN event_start_date IS NOT NULL THEN event_type END AS event_type,
        CASE WHEN event_start_date IS NOT NULL THEN event_unit END AS event_unit,
        CASE WHEN event_start_date IS NOT NULL THEN event_value END AS event_value,
        CASE WHEN event_start_date IS NOT NULL THEN event_number_of_finishers END AS number_of_finishers
    FROM event_ranked WHERE rn = 1
),
athlete_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY source_athlete_id, athlete_year_of_birth, gender_key, athlete_country
        ORDER BY event_start_date DESC NULLS LAST, athlete_gender DESC NULLS LAST,
                 athlete_age_category DESC NULLS LAST, athlete_year_of_birth DESC NULLS LAST,
                 athlete_country DESC NULLS LAST) AS rn
    FROM clean
),
dim_athlete AS (
    SELECT
        a.source_athlete_id, a.athlete_year_of_birth AS birth_key, a.gender_key,
        a.athlete_country AS country_key,
        CASE WHEN a.event_start_date IS NOT NULL THEN a.athlete_gender END AS athlete_gender,
        CASE WHEN a.event_start_date IS NOT NULL THEN a.athlete_age_category END AS athlete_age_category,
        CASE WHEN a.event_start_date IS NOT NULL THEN a.athlete_year_of_birth END AS athlete_year_of_birth,
        CASE WHEN a.event_start_date IS NOT NULL THEN a.athlete_country END AS athlete_country
    FROM athlete_ranked a WHERE rn = 1
),
fct AS (
    SELECT c.*, k.country_code
    FROM clean c LEFT JOIN dim_country k ON c.athlete_country = k.country_code
)
