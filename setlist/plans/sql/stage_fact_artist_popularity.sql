select md5(concat_ws('-', coalesce(cast(artist_id as varchar), '_dbt_utils_surrogate_key_null_'), coalesce(cast(date as varchar), '_dbt_utils_surrogate_key_null_'))) as table_id,
       artist_id, date, artist_popularity, artist_total_followers, last_updated_at
from fact_artist_popularity
