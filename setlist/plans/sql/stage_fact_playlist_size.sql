select md5(concat_ws('-', coalesce(cast(playlist_id as varchar), '_dbt_utils_surrogate_key_null_'), coalesce(cast(date as varchar), '_dbt_utils_surrogate_key_null_'))) as table_id,
       playlist_id, date, playlist_total_tracks, playlist_total_followers, last_updated_at
from fact_playlist_popularity_and_size
