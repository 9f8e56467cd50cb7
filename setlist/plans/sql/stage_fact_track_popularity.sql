select md5(concat_ws('-', coalesce(cast(track_id as varchar), '_dbt_utils_surrogate_key_null_'), coalesce(cast(date as varchar), '_dbt_utils_surrogate_key_null_'))) as table_id,
       track_id, date, track_popularity, last_updated_at
from fact_track_popularity
