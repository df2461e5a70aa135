SELECT date_id, release_year, decade_index FROM dim_date
