SELECT md5(concat_ws('-', coalesce(country_region, '_null_'), coalesce(state, '_null_'),
    coalesce(city, '_null_'), coalesce(postal_code, '_null_'), coalesce(region, '_null_')))
    AS location_surr_id, *
FROM {{stg_location}}
