-- with: _upserted_tables, _genre_models
loaded_sizes as (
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
union all
select 'stage_dim_playlists', cast(count(*) as bigint) from dim_playlists
union all
select 'stage_dim_tracks', cast(count(*) as bigint) from dim_tracks
union all
select 'stage_dim_artists', cast(count(*) as bigint) from dim_artists
union all
select 'stage_dim_artist_genres', cast(count(*) as bigint) from dim_artist_genres
union all
select 'stage_dim_track_artists', cast(count(*) as bigint) from dim_track_artists
union all
select 'stage_fact_track_popularity', cast(count(*) as bigint) from fact_track_popularity
union all
select 'stage_fact_artist_popularity', cast(count(*) as bigint) from fact_artist_popularity
union all
select 'stage_fact_playlist_size', cast(count(*) as bigint) from fact_playlist_popularity_and_size
union all
select 'track_genres', cast(count(*) as bigint) from tg
union all
select 'categorized_track_genres', cast(count(*) as bigint) from cat
union all
select 'playlist_genre_counts', cast(count(*) as bigint) from counts_t
union all
select 'playlist_category_rollup', cast(count(*) as bigint) from rollup
union all
select 'track_genre_sets', cast(count(*) as bigint) from track_sets
union all
select 'artist_genre_sets', cast(count(*) as bigint) from artist_sets
union all
select 'playlist_genre_summary', cast(count(*) as bigint) from summary
union all
select 'track_summary', cast(count(*) as bigint) from track_sum
union all
select 'artist_summary', cast(count(*) as bigint) from artist_sum
union all
select 'playlist_genre_view', cast(count(*) as bigint) from summary
union all
select 'tracks_by_popularity', cast(count(*) as bigint) from track_sum
union all
select 'artists_by_popularity', cast(count(*) as bigint) from artist_sum
)
