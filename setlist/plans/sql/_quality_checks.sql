-- with: _genre_models
stg_ag as (select md5(concat_ws('-', coalesce(cast(artist_id as varchar), '_dbt_utils_surrogate_key_null_'), coalesce(cast(artist_genre as varchar), '_dbt_utils_surrogate_key_null_'))) as table_id from dim_artist_genres),
stg_ta as (select md5(concat_ws('-', coalesce(cast(track_id as varchar), '_dbt_utils_surrogate_key_null_'), coalesce(cast(track_artist_id as varchar), '_dbt_utils_surrogate_key_null_'))) as table_id from dim_track_artists),
stg_tp as (select md5(concat_ws('-', coalesce(cast(track_id as varchar), '_dbt_utils_surrogate_key_null_'), coalesce(cast(date as varchar), '_dbt_utils_surrogate_key_null_'))) as table_id from fact_track_popularity),
stg_ap as (select md5(concat_ws('-', coalesce(cast(artist_id as varchar), '_dbt_utils_surrogate_key_null_'), coalesce(cast(date as varchar), '_dbt_utils_surrogate_key_null_'))) as table_id from fact_artist_popularity),
stg_ps as (select md5(concat_ws('-', coalesce(cast(playlist_id as varchar), '_dbt_utils_surrogate_key_null_'), coalesce(cast(date as varchar), '_dbt_utils_surrogate_key_null_'))) as table_id from fact_playlist_popularity_and_size),
checks as (
select 'dim_playlists' as table_name, cast(null as varchar) as column_name, 'not_empty' as check_name, cast(case when (select count(*) from (select 1 from dim_playlists limit 1)) > 0 then 0 else 1 end as bigint) as failures
union all
select 'fact_playlist_popularity_and_size' as table_name, cast(null as varchar) as column_name, 'not_empty' as check_name, cast(case when (select count(*) from (select 1 from fact_playlist_popularity_and_size limit 1)) > 0 then 0 else 1 end as bigint) as failures
union all
select 'dim_tracks' as table_name, cast(null as varchar) as column_name, 'not_empty' as check_name, cast(case when (select count(*) from (select 1 from dim_tracks limit 1)) > 0 then 0 else 1 end as bigint) as failures
union all
select 'dim_track_artists' as table_name, cast(null as varchar) as column_name, 'not_empty' as check_name, cast(case when (select count(*) from (select 1 from dim_track_artists limit 1)) > 0 then 0 else 1 end as bigint) as failures
union all
select 'fact_track_popularity' as table_name, cast(null as varchar) as column_name, 'not_empty' as check_name, cast(case when (select count(*) from (select 1 from fact_track_popularity limit 1)) > 0 then 0 else 1 end as bigint) as failures
union all
select 'dim_artists' as table_name, cast(null as varchar) as column_name, 'not_empty' as check_name, cast(case when (select count(*) from (select 1 from dim_artists limit 1)) > 0 then 0 else 1 end as bigint) as failures
union all
select 'dim_artist_genres' as table_name, cast(null as varchar) as column_name, 'not_empty' as check_name, cast(case when (select count(*) from (select 1 from dim_artist_genres limit 1)) > 0 then 0 else 1 end as bigint) as failures
union all
select 'fact_artist_popularity' as table_name, cast(null as varchar) as column_name, 'not_empty' as check_name, cast(case when (select count(*) from (select 1 from fact_artist_popularity limit 1)) > 0 then 0 else 1 end as bigint) as failures
union all
select 'stage_dim_artist_genres', 'table_id', 'unique', cast((select count(*) from (select table_id from stg_ag where table_id is not null group by table_id having count(*) > 1)) as bigint)
union all
select 'stage_dim_artist_genres', 'table_id', 'not_null', cast((select count(*) from stg_ag where table_id is null) as bigint)
union all
select 'stage_dim_track_artists', 'table_id', 'unique', cast((select count(*) from (select table_id from stg_ta where table_id is not null group by table_id having count(*) > 1)) as bigint)
union all
select 'stage_dim_track_artists', 'table_id', 'not_null', cast((select count(*) from stg_ta where table_id is null) as bigint)
union all
select 'stage_fact_track_popularity', 'table_id', 'unique', cast((select count(*) from (select table_id from stg_tp where table_id is not null group by table_id having count(*) > 1)) as bigint)
union all
select 'stage_fact_track_popularity', 'table_id', 'not_null', cast((select count(*) from stg_tp where table_id is null) as bigint)
union all
select 'stage_fact_artist_popularity', 'table_id', 'unique', cast((select count(*) from (select table_id from stg_ap where table_id is not null group by table_id having count(*) > 1)) as bigint)
union all
select 'stage_fact_artist_popularity', 'table_id', 'not_null', cast((select count(*) from stg_ap where table_id is null) as bigint)
union all
select 'stage_fact_playlist_size', 'table_id', 'unique', cast((select count(*) from (select table_id from stg_ps where table_id is not null group by table_id having count(*) > 1)) as bigint)
union all
select 'stage_fact_playlist_size', 'table_id', 'not_null', cast((select count(*) from stg_ps where table_id is null) as bigint)
union all
select 'stage_dim_playlists', 'playlist_id', 'unique', cast((select count(*) from (select playlist_id from dim_playlists where playlist_id is not null group by playlist_id having count(*) > 1)) as bigint)
union all
select 'stage_dim_playlists', 'playlist_id', 'not_null', cast((select count(*) from dim_playlists where playlist_id is null) as bigint)
union all
select 'stage_dim_tracks', 'track_id', 'unique', cast((select count(*) from (select track_id from dim_tracks where track_id is not null group by track_id having count(*) > 1)) as bigint)
union all
select 'stage_dim_tracks', 'track_id', 'not_null', cast((select count(*) from dim_tracks where track_id is null) as bigint)
union all
select 'stage_dim_artists', 'artist_id', 'unique', cast((select count(*) from (select artist_id from dim_artists where artist_id is not null group by artist_id having count(*) > 1)) as bigint)
union all
select 'stage_dim_artists', 'artist_id', 'not_null', cast((select count(*) from dim_artists where artist_id is null) as bigint)
union all
select 'track_genres', 'table_id', 'unique', cast((select count(*) from (select table_id from tg where table_id is not null group by table_id having count(*) > 1)) as bigint)
union all
select 'track_genres', 'table_id', 'not_null', cast((select count(*) from tg where table_id is null) as bigint)
union all
select 'categorized_track_genres', 'table_id', 'unique', cast((select count(*) from (select table_id from cat where table_id is not null group by table_id having count(*) > 1)) as bigint)
union all
select 'categorized_track_genres', 'table_id', 'not_null', cast((select count(*) from cat where table_id is null) as bigint)
union all
select 'playlist_genre_counts', 'table_id', 'unique', cast((select count(*) from (select table_id from counts_t where table_id is not null group by table_id having count(*) > 1)) as bigint)
union all
select 'playlist_genre_counts', 'table_id', 'not_null', cast((select count(*) from counts_t where table_id is null) as bigint)
union all
select 'playlist_category_rollup', 'table_id', 'unique', cast((select count(*) from (select table_id from rollup where table_id is not null group by table_id having count(*) > 1)) as bigint)
union all
select 'playlist_category_rollup', 'table_id', 'not_null', cast((select count(*) from rollup where table_id is null) as bigint)
union all
select 'track_genre_sets', 'track_id', 'unique', cast((select count(*) from (select track_id from track_sets where track_id is not null group by track_id having count(*) > 1)) as bigint)
union all
select 'track_genre_sets', 'track_id', 'not_null', cast((select count(*) from track_sets where track_id is null) as bigint)
union all
select 'artist_genre_sets', 'artist_id', 'unique', cast((select count(*) from (select artist_id from artist_sets where artist_id is not null group by artist_id having count(*) > 1)) as bigint)
union all
select 'artist_genre_sets', 'artist_id', 'not_null', cast((select count(*) from artist_sets where artist_id is null) as bigint)
union all
select 'playlist_genre_summary', 'table_id', 'unique', cast((select count(*) from (select table_id from summary where table_id is not null group by table_id having count(*) > 1)) as bigint)
union all
select 'playlist_genre_summary', 'table_id', 'not_null', cast((select count(*) from summary where table_id is null) as bigint)
union all
select 'track_summary', 'track_id', 'unique', cast((select count(*) from (select track_id from track_sum where track_id is not null group by track_id having count(*) > 1)) as bigint)
union all
select 'track_summary', 'track_id', 'not_null', cast((select count(*) from track_sum where track_id is null) as bigint)
union all
select 'artist_summary', 'artist_id', 'unique', cast((select count(*) from (select artist_id from artist_sum where artist_id is not null group by artist_id having count(*) > 1)) as bigint)
union all
select 'artist_summary', 'artist_id', 'not_null', cast((select count(*) from artist_sum where artist_id is null) as bigint)
)
