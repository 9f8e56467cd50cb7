-- with: _genre_models
g as (select distinct playlist_id, track_genre from tg),
m as (
    select g.playlist_id, g.track_genre,
           exists (select 1 from genre_categories s where s.playlist_id = g.playlist_id and s.track_genre = g.track_genre) as mapped
    from g
)
select playlist_id, cast(count(*) as bigint) as genres, cast(count(*) filter (where mapped) as bigint) as mapped,
       cast(count(*) filter (where mapped) as double) / count(*) as coverage,
       coalesce(list_sort(list(track_genre) filter (where not mapped)), []) as unmapped_genres
from m group by playlist_id
