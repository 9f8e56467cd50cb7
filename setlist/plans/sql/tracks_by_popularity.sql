-- with: _genre_models
select cast(row_number() over (order by track_popularity desc nulls first, track_id asc) as integer) as position,
       playlist_name, track_name, track_artist_name, track_album_name, genre_categories,
       genre_category_sub_genres, track_popularity
from track_sum
