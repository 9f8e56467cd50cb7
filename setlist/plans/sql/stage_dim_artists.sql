select artist_id, artist_name, artist_genres, artist_popularity, artist_total_followers,
       artist_external_url, last_updated_at
from dim_artists
