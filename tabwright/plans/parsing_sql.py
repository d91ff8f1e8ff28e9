"""The results of :mod:`tabwright.plans.parsing`, stated in DuckDB SQL."""

from tabwright.plans.shared_sql import DECIMAL_PATTERN, blank, parse_list_sql

PARSE_PERCENT = f"""
SELECT id, CASE WHEN regexp_full_match(COLUMNS('_rate$'), '{DECIMAL_PATTERN}')
                     AND isfinite(try_cast(COLUMNS('_rate$') AS DOUBLE))
                THEN try_cast(COLUMNS('_rate$') AS DOUBLE) END
FROM (SELECT id, trim(rtrim(COLUMNS('_rate$'), '%'), ' ') FROM train_listings)
"""

QUANTITY_SCORE = rf"""
SELECT id, {blank("bathrooms_text")} AS is_blank,
       coalesce(try_cast(regexp_extract(bathrooms_text, '[0-9]+(\.[0-9]+)?') AS DOUBLE), 0)
           AS quantity,
       CASE WHEN bathrooms_text LIKE '%shared%' THEN 1
            WHEN bathrooms_text LIKE '%private%' THEN 2 ELSE 1.5 END::DOUBLE AS weight,
       if(is_blank, 1.5, quantity * weight) AS bathrooms_text_score
FROM train_listings
"""

ORDINAL_SCORES = f"""
SELECT id,
       CASE host_response_time WHEN 'within an hour' THEN 4 WHEN 'within a few hours' THEN 3
                               WHEN 'within a day' THEN 2 WHEN 'a few days or more' THEN 1
                               ELSE 2.5 END::DOUBLE AS host_response_time_score,
       CASE WHEN {blank("room_type")} THEN 0.5 WHEN room_type = 'Entire home/apt' THEN 3
            WHEN room_type = 'Shared room' THEN 1 ELSE 2 END::DOUBLE AS room_type_score
FROM train_listings
"""

HOST_TENURE = """
WITH tenure AS (
    SELECT id,
           if(regexp_full_match(host_since, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND host_since > '0001',
              try_cast(host_since AS DATE), NULL) AS since_date,
           (DATE '2023-07-01' - since_date)::INT AS tenure_days,
           coalesce(tenure_days::DOUBLE, 0.5) AS x
    FROM train_listings
)
SELECT id, since_date, tenure_days,
       coalesce((x - min(x) OVER ()) / nullif(max(x) OVER () - min(x) OVER (), 0), 0)
           AS tenure_scaled
FROM tenure
"""

PARSE_LIST = f"""
SELECT id, amenity_list, coalesce(len(amenity_list), 0)::INT AS amenity_count,
       verification_list, coalesce(len(verification_list), 0)::INT AS verification_count
FROM (
    SELECT id, {parse_list_sql("amenities")} AS amenity_list,
           {parse_list_sql("host_verifications")} AS verification_list
    FROM train_listings
)
"""

EXPLODE_LIST = f"""
WITH lists AS (SELECT id, {parse_list_sql("amenities")} AS items FROM train_listings)
SELECT id, generate_subscripts(items, 1)::INT AS position, unnest(items) AS amenity FROM lists
UNION ALL
SELECT id, 0, NULL FROM lists WHERE coalesce(len(items), 0) = 0
"""
