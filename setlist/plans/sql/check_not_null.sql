select 'dim_playlists' as table_name, 'playlist_id' as column_name, cast(count(*) filter (where playlist_id is null) as bigint) as failures, count(*) filter (where playlist_id is null) = 0 as passed from dim_playlists
union all
select 'dim_playlists' as table_name, 'playlist_name' as column_name, cast(count(*) filter (where playlist_name is null) as bigint) as failures, count(*) filter (where playlist_name is null) = 0 as passed from dim_playlists
union all
select 'dim_playlists' as table_name, 'playlist_description' as column_name, cast(count(*) filter (where playlist_description is null) as bigint) as failures, count(*) filter (where playlist_description is null) = 0 as passed from dim_playlists
union all
select 'dim_playlists' as table_name, 'playlist_owner_id' as column_name, cast(count(*) filter (where playlist_owner_id is null) as bigint) as failures, count(*) filter (where playlist_owner_id is null) = 0 as passed from dim_playlists
union all
select 'dim_playlists' as table_name, 'playlist_total_tracks' as column_name, cast(count(*) filter (where playlist_total_tracks is null) as bigint) as failures, count(*) filter (where playlist_total_tracks is null) = 0 as passed from dim_playlists
union all
select 'dim_playlists' as table_name, 'playlist_total_followers' as column_name, cast(count(*) filter (where playlist_total_followers is null) as bigint) as failures, count(*) filter (where playlist_total_followers is null) = 0 as passed from dim_playlists
union all
select 'dim_playlists' as table_name, 'playlist_external_url' as column_name, cast(count(*) filter (where playlist_external_url is null) as bigint) as failures, count(*) filter (where playlist_external_url is null) = 0 as passed from dim_playlists
union all
select 'dim_playlists' as table_name, 'last_updated_at' as column_name, cast(count(*) filter (where last_updated_at is null) as bigint) as failures, count(*) filter (where last_updated_at is null) = 0 as passed from dim_playlists
union all
select 'fact_playlist_popularity_and_size' as table_name, 'playlist_id' as column_name, cast(count(*) filter (where playlist_id is null) as bigint) as failures, count(*) filter (where playlist_id is null) = 0 as passed from fact_playlist_popularity_and_size
union all
select 'fact_playlist_popularity_and_size' as table_name, 'date' as column_name, cast(count(*) filter (where date is null) as bigint) as failures, count(*) filter (where date is null) = 0 as passed from fact_playlist_popularity_and_size
union all
select 'fact_playlist_popularity_and_size' as table_name, 'playlist_total_tracks' as column_name, cast(count(*) filter (where playlist_total_tracks is null) as bigint) as failures, count(*) filter (where playlist_total_tracks is null) = 0 as passed from fact_playlist_popularity_and_size
union all
select 'fact_playlist_popularity_and_size' as table_name, 'playlist_total_followers' as column_name, cast(count(*) filter (where playlist_total_followers is null) as bigint) as failures, count(*) filter (where playlist_total_followers is null) = 0 as passed from fact_playlist_popularity_and_size
union all
select 'fact_playlist_popularity_and_size' as table_name, 'last_updated_at' as column_name, cast(count(*) filter (where last_updated_at is null) as bigint) as failures, count(*) filter (where last_updated_at is null) = 0 as passed from fact_playlist_popularity_and_size
union all
select 'dim_tracks' as table_name, 'track_id' as column_name, cast(count(*) filter (where track_id is null) as bigint) as failures, count(*) filter (where track_id is null) = 0 as passed from dim_tracks
union all
select 'dim_tracks' as table_name, 'track_name' as column_name, cast(count(*) filter (where track_name is null) as bigint) as failures, count(*) filter (where track_name is null) = 0 as passed from dim_tracks
union all
select 'dim_tracks' as table_name, 'track_album_id' as column_name, cast(count(*) filter (where track_album_id is null) as bigint) as failures, count(*) filter (where track_album_id is null) = 0 as passed from dim_tracks
union all
select 'dim_tracks' as table_name, 'track_album_name' as column_name, cast(count(*) filter (where track_album_name is null) as bigint) as failures, count(*) filter (where track_album_name is null) = 0 as passed from dim_tracks
union all
select 'dim_tracks' as table_name, 'track_artist_id' as column_name, cast(count(*) filter (where track_artist_id is null) as bigint) as failures, count(*) filter (where track_artist_id is null) = 0 as passed from dim_tracks
union all
select 'dim_tracks' as table_name, 'track_artist_name' as column_name, cast(count(*) filter (where track_artist_name is null) as bigint) as failures, count(*) filter (where track_artist_name is null) = 0 as passed from dim_tracks
union all
select 'dim_tracks' as table_name, 'track_additional_artists' as column_name, cast(count(*) filter (where track_additional_artists is null) as bigint) as failures, count(*) filter (where track_additional_artists is null) = 0 as passed from dim_tracks
union all
select 'dim_tracks' as table_name, 'playlist_id' as column_name, cast(count(*) filter (where playlist_id is null) as bigint) as failures, count(*) filter (where playlist_id is null) = 0 as passed from dim_tracks
union all
select 'dim_tracks' as table_name, 'playlist_name' as column_name, cast(count(*) filter (where playlist_name is null) as bigint) as failures, count(*) filter (where playlist_name is null) = 0 as passed from dim_tracks
union all
select 'dim_tracks' as table_name, 'track_added_to_playlist_at' as column_name, cast(count(*) filter (where track_added_to_playlist_at is null) as bigint) as failures, count(*) filter (where track_added_to_playlist_at is null) = 0 as passed from dim_tracks
union all
select 'dim_tracks' as table_name, 'track_popularity' as column_name, cast(count(*) filter (where track_popularity is null) as bigint) as failures, count(*) filter (where track_popularity is null) = 0 as passed from dim_tracks
union all
select 'dim_tracks' as table_name, 'track_external_url' as column_name, cast(count(*) filter (where track_external_url is null) as bigint) as failures, count(*) filter (where track_external_url is null) = 0 as passed from dim_tracks
union all
select 'dim_tracks' as table_name, 'last_updated_at' as column_name, cast(count(*) filter (where last_updated_at is null) as bigint) as failures, count(*) filter (where last_updated_at is null) = 0 as passed from dim_tracks
union all
select 'dim_track_artists' as table_name, 'track_id' as column_name, cast(count(*) filter (where track_id is null) as bigint) as failures, count(*) filter (where track_id is null) = 0 as passed from dim_track_artists
union all
select 'dim_track_artists' as table_name, 'track_name' as column_name, cast(count(*) filter (where track_name is null) as bigint) as failures, count(*) filter (where track_name is null) = 0 as passed from dim_track_artists
union all
select 'dim_track_artists' as table_name, 'track_artist_id' as column_name, cast(count(*) filter (where track_artist_id is null) as bigint) as failures, count(*) filter (where track_artist_id is null) = 0 as passed from dim_track_artists
union all
select 'dim_track_artists' as table_name, 'track_artist_name' as column_name, cast(count(*) filter (where track_artist_name is null) as bigint) as failures, count(*) filter (where track_artist_name is null) = 0 as passed from dim_track_artists
union all
select 'dim_track_artists' as table_name, 'track_artist_order' as column_name, cast(count(*) filter (where track_artist_order is null) as bigint) as failures, count(*) filter (where track_artist_order is null) = 0 as passed from dim_track_artists
union all
select 'dim_track_artists' as table_name, 'last_updated_at' as column_name, cast(count(*) filter (where last_updated_at is null) as bigint) as failures, count(*) filter (where last_updated_at is null) = 0 as passed from dim_track_artists
union all
select 'fact_track_popularity' as table_name, 'track_id' as column_name, cast(count(*) filter (where track_id is null) as bigint) as failures, count(*) filter (where track_id is null) = 0 as passed from fact_track_popularity
union all
select 'fact_track_popularity' as table_name, 'date' as column_name, cast(count(*) filter (where date is null) as bigint) as failures, count(*) filter (where date is null) = 0 as passed from fact_track_popularity
union all
select 'fact_track_popularity' as table_name, 'track_popularity' as column_name, cast(count(*) filter (where track_popularity is null) as bigint) as failures, count(*) filter (where track_popularity is null) = 0 as passed from fact_track_popularity
union all
select 'fact_track_popularity' as table_name, 'last_updated_at' as column_name, cast(count(*) filter (where last_updated_at is null) as bigint) as failures, count(*) filter (where last_updated_at is null) = 0 as passed from fact_track_popularity
union all
select 'dim_artists' as table_name, 'artist_id' as column_name, cast(count(*) filter (where artist_id is null) as bigint) as failures, count(*) filter (where artist_id is null) = 0 as passed from dim_artists
union all
select 'dim_artists' as table_name, 'artist_name' as column_name, cast(count(*) filter (where artist_name is null) as bigint) as failures, count(*) filter (where artist_name is null) = 0 as passed from dim_artists
union all
select 'dim_artists' as table_name, 'artist_genres' as column_name, cast(count(*) filter (where artist_genres is null) as bigint) as failures, count(*) filter (where artist_genres is null) = 0 as passed from dim_artists
union all
select 'dim_artists' as table_name, 'artist_popularity' as column_name, cast(count(*) filter (where artist_popularity is null) as bigint) as failures, count(*) filter (where artist_popularity is null) = 0 as passed from dim_artists
union all
select 'dim_artists' as table_name, 'artist_total_followers' as column_name, cast(count(*) filter (where artist_total_followers is null) as bigint) as failures, count(*) filter (where artist_total_followers is null) = 0 as passed from dim_artists
union all
select 'dim_artists' as table_name, 'artist_external_url' as column_name, cast(count(*) filter (where artist_external_url is null) as bigint) as failures, count(*) filter (where artist_external_url is null) = 0 as passed from dim_artists
union all
select 'dim_artists' as table_name, 'last_updated_at' as column_name, cast(count(*) filter (where last_updated_at is null) as bigint) as failures, count(*) filter (where last_updated_at is null) = 0 as passed from dim_artists
union all
select 'dim_artist_genres' as table_name, 'artist_id' as column_name, cast(count(*) filter (where artist_id is null) as bigint) as failures, count(*) filter (where artist_id is null) = 0 as passed from dim_artist_genres
union all
select 'dim_artist_genres' as table_name, 'artist_name' as column_name, cast(count(*) filter (where artist_name is null) as bigint) as failures, count(*) filter (where artist_name is null) = 0 as passed from dim_artist_genres
union all
select 'dim_artist_genres' as table_name, 'artist_genre' as column_name, cast(count(*) filter (where artist_genre is null) as bigint) as failures, count(*) filter (where artist_genre is null) = 0 as passed from dim_artist_genres
union all
select 'dim_artist_genres' as table_name, 'artist_genre_order' as column_name, cast(count(*) filter (where artist_genre_order is null) as bigint) as failures, count(*) filter (where artist_genre_order is null) = 0 as passed from dim_artist_genres
union all
select 'dim_artist_genres' as table_name, 'last_updated_at' as column_name, cast(count(*) filter (where last_updated_at is null) as bigint) as failures, count(*) filter (where last_updated_at is null) = 0 as passed from dim_artist_genres
union all
select 'fact_artist_popularity' as table_name, 'artist_id' as column_name, cast(count(*) filter (where artist_id is null) as bigint) as failures, count(*) filter (where artist_id is null) = 0 as passed from fact_artist_popularity
union all
select 'fact_artist_popularity' as table_name, 'date' as column_name, cast(count(*) filter (where date is null) as bigint) as failures, count(*) filter (where date is null) = 0 as passed from fact_artist_popularity
union all
select 'fact_artist_popularity' as table_name, 'artist_popularity' as column_name, cast(count(*) filter (where artist_popularity is null) as bigint) as failures, count(*) filter (where artist_popularity is null) = 0 as passed from fact_artist_popularity
union all
select 'fact_artist_popularity' as table_name, 'artist_total_followers' as column_name, cast(count(*) filter (where artist_total_followers is null) as bigint) as failures, count(*) filter (where artist_total_followers is null) = 0 as passed from fact_artist_popularity
union all
select 'fact_artist_popularity' as table_name, 'last_updated_at' as column_name, cast(count(*) filter (where last_updated_at is null) as bigint) as failures, count(*) filter (where last_updated_at is null) = 0 as passed from fact_artist_popularity
