-- with: _genre_models
select cast(row_number() over (order by artist_popularity desc nulls first, artist_id asc nulls first,
                                        playlist_id asc nulls first, playlist_name asc nulls first) as integer) as position,
       playlist_name, artist_name, genre_categories, genre_category_sub_genres, artist_popularity
from artist_sum
