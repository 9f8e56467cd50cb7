with g as (select distinct artist_id, artist_genre from dim_artist_genres where artist_genre is not null)
select a.artist_genre as genre_a, b.artist_genre as genre_b, cast(count(*) as bigint) as artists
from g a join g b on a.artist_id = b.artist_id and a.artist_genre < b.artist_genre
group by a.artist_genre, b.artist_genre
