-- with: _genre_models
per_cat as (
    select playlist_id, genre_category, count(*) as c,
           list_sort(list_distinct(list(track_genre))) as genre_category_sub_genres
    from cat group by playlist_id, genre_category
),
totals as (select playlist_id, count(*) as t from cat group by playlist_id)
select p.playlist_id, p.genre_category, cast(p.c as bigint) as genre_category_count, cast(t.t as bigint) as total_genres_count,
       cast(((2000 * p.c + t.t) // (2 * t.t)) / 1000.0 as decimal(4,3)) as genre_category_pct,
       p.genre_category_sub_genres
from per_cat p join totals t on p.playlist_id is not distinct from t.playlist_id
