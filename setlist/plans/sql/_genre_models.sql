track_genre_rows as (
    select t.playlist_id, t.playlist_name, t.track_id, b.track_artist_id,
           coalesce(g.artist_genre, '(blank)') as track_genre
    from dim_tracks t
    left join dim_track_artists b on b.track_id = t.track_id
    left join dim_artist_genres g on g.artist_id = b.track_artist_id
),
tg as (
    select md5(concat_ws('-', coalesce(cast(playlist_id as varchar), '_dbt_utils_surrogate_key_null_'), coalesce(cast(track_id as varchar), '_dbt_utils_surrogate_key_null_'),
                         coalesce(cast(track_artist_id as varchar), '_dbt_utils_surrogate_key_null_'), coalesce(cast(track_genre as varchar), '_dbt_utils_surrogate_key_null_'))) as table_id,
           playlist_id, playlist_name, track_id, track_genre, track_artist_id
    from track_genre_rows
),
cat as (
    select tg.table_id, tg.playlist_id, tg.playlist_name, tg.track_id, tg.track_genre, tg.track_artist_id,
           coalesce(s.genre_category, '(uncategorized)') as genre_category
    from tg left join genre_categories s on s.playlist_id = tg.playlist_id and s.track_genre = tg.track_genre
),
counts as (
    select playlist_id, playlist_name, track_genre, genre_category, count(*) as genre_count
    from cat group by all
),
counts_t as (
    select md5(concat_ws('-', coalesce(cast(playlist_id as varchar), '_dbt_utils_surrogate_key_null_'), coalesce(cast(track_genre as varchar), '_dbt_utils_surrogate_key_null_'))) as table_id,
           playlist_name, track_genre, genre_category, cast(genre_count as bigint) as genre_count,
           cast(sum(genre_count) over (partition by genre_category) as bigint) as genre_category_count,
           cast(sum(genre_count) over () as bigint) as total_genres_count
    from counts
),
rollup as (
    select md5(concat_ws('-', coalesce(cast(playlist_name as varchar), '_dbt_utils_surrogate_key_null_'), coalesce(cast(genre_category as varchar), '_dbt_utils_surrogate_key_null_'))) as table_id,
           playlist_name, genre_category, genre_category_count, total_genres_count,
           list_sort(list_distinct(list(track_genre))) as genre_category_sub_genres
    from counts_t
    group by playlist_name, genre_category, genre_category_count, total_genres_count
),
summary as (
    select table_id, playlist_name, genre_category, genre_category_count,
           cast(((2000 * genre_category_count + total_genres_count) // (2 * total_genres_count)) / 1000.0 as decimal(4,3))
               as genre_category_pct,
           genre_category_sub_genres
    from rollup
),
track_sets as (
    select playlist_id, playlist_name, track_id,
           list_sort(list_distinct(list(genre_category))) as genre_categories,
           list_sort(list_distinct(list(track_genre))) as genre_category_sub_genres
    from cat group by playlist_id, playlist_name, track_id
),
artist_sets as (
    select playlist_id, playlist_name, track_artist_id as artist_id,
           list_sort(list_distinct(list(genre_category))) as genre_categories,
           list_sort(list_distinct(list(track_genre))) as genre_category_sub_genres
    from cat group by playlist_id, playlist_name, track_artist_id
),
track_sum as (
    select t.playlist_id, t.playlist_name, t.track_id, t.track_name, t.track_artist_name, t.track_album_name,
           s.genre_categories, s.genre_category_sub_genres, t.track_popularity
    from dim_tracks t left join track_sets s on s.track_id = t.track_id
),
artist_sum as (
    select s.playlist_id, s.playlist_name, s.artist_id, a.artist_name, s.genre_categories,
           s.genre_category_sub_genres, a.artist_popularity
    from artist_sets s left join dim_artists a on a.artist_id = s.artist_id
)
