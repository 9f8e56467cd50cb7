-- with: _genre_models
select 'stage_dim_playlists' as model_name, cast(count(*) as bigint) as rows from dim_playlists
union all
select 'stage_dim_tracks' as model_name, cast(count(*) as bigint) as rows from dim_tracks
union all
select 'stage_dim_artists' as model_name, cast(count(*) as bigint) as rows from dim_artists
union all
select 'stage_dim_artist_genres' as model_name, cast(count(*) as bigint) as rows from dim_artist_genres
union all
select 'stage_dim_track_artists' as model_name, cast(count(*) as bigint) as rows from dim_track_artists
union all
select 'stage_fact_track_popularity' as model_name, cast(count(*) as bigint) as rows from fact_track_popularity
union all
select 'stage_fact_artist_popularity' as model_name, cast(count(*) as bigint) as rows from fact_artist_popularity
union all
select 'stage_fact_playlist_size' as model_name, cast(count(*) as bigint) as rows from fact_playlist_popularity_and_size
union all
select 'track_genres' as model_name, cast(count(*) as bigint) as rows from tg
union all
select 'categorized_track_genres' as model_name, cast(count(*) as bigint) as rows from cat
union all
select 'playlist_genre_counts' as model_name, cast(count(*) as bigint) as rows from counts_t
union all
select 'playlist_category_rollup' as model_name, cast(count(*) as bigint) as rows from rollup
union all
select 'track_genre_sets' as model_name, cast(count(*) as bigint) as rows from track_sets
union all
select 'artist_genre_sets' as model_name, cast(count(*) as bigint) as rows from artist_sets
union all
select 'playlist_genre_summary' as model_name, cast(count(*) as bigint) as rows from summary
union all
select 'track_summary' as model_name, cast(count(*) as bigint) as rows from track_sum
union all
select 'artist_summary' as model_name, cast(count(*) as bigint) as rows from artist_sum
union all
select 'playlist_genre_view' as model_name, cast(count(*) as bigint) as rows from summary
union all
select 'tracks_by_popularity' as model_name, cast(count(*) as bigint) as rows from track_sum
union all
select 'artists_by_popularity' as model_name, cast(count(*) as bigint) as rows from artist_sum
