select md5(concat_ws('-', coalesce(cast(track_id as varchar), '_dbt_utils_surrogate_key_null_'), coalesce(cast(track_artist_id as varchar), '_dbt_utils_surrogate_key_null_'))) as table_id,
       track_id, track_name, track_artist_id, track_artist_name, track_artist_order, last_updated_at
from dim_track_artists
