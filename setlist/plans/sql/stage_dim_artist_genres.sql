select md5(concat_ws('-', coalesce(cast(artist_id as varchar), '_dbt_utils_surrogate_key_null_'), coalesce(cast(artist_genre as varchar), '_dbt_utils_surrogate_key_null_'))) as table_id,
       artist_id, artist_name, artist_genre, artist_genre_order, last_updated_at
from dim_artist_genres
