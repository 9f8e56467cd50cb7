-- with: _upserted_tables
table_sizes as (
select 'dim_playlists' as table_name, cast(count(*) as bigint) as rows from dim_playlists
union all
select 'fact_playlist_popularity_and_size' as table_name, cast(count(*) as bigint) as rows from fact_playlist_popularity_and_size
union all
select 'dim_tracks' as table_name, cast(count(*) as bigint) as rows from dim_tracks
union all
select 'dim_track_artists' as table_name, cast(count(*) as bigint) as rows from dim_track_artists
union all
select 'fact_track_popularity' as table_name, cast(count(*) as bigint) as rows from fact_track_popularity
union all
select 'dim_artists' as table_name, cast(count(*) as bigint) as rows from dim_artists
union all
select 'dim_artist_genres' as table_name, cast(count(*) as bigint) as rows from dim_artist_genres
union all
select 'fact_artist_popularity' as table_name, cast(count(*) as bigint) as rows from fact_artist_popularity
)
