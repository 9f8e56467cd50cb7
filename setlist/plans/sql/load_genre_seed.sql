with seed as (select distinct playlist_id, track_genre, genre_category from genre_categories),
per_key as (
    select playlist_id, track_genre,
           count(distinct genre_category) + max(case when genre_category is null then 1 else 0 end) as c
    from seed group by playlist_id, track_genre
)
select s.playlist_id, s.track_genre, s.genre_category, k.c > 1 as repeated_key
from seed s join per_key k
  on s.playlist_id is not distinct from k.playlist_id and s.track_genre is not distinct from k.track_genre
