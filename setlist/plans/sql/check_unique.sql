select 'dim_playlists' as table_name, 'playlist_id' as column_name, cast(count(*) as bigint) as failures, count(*) = 0 as passed
from (select playlist_id from dim_playlists where playlist_id is not null group by playlist_id having count(*) > 1)
union all
select 'fact_playlist_popularity_and_size' as table_name, 'playlist_id' as column_name, cast(count(*) as bigint) as failures, count(*) = 0 as passed
from (select playlist_id from fact_playlist_popularity_and_size where playlist_id is not null group by playlist_id having count(*) > 1)
union all
select 'dim_tracks' as table_name, 'track_id' as column_name, cast(count(*) as bigint) as failures, count(*) = 0 as passed
from (select track_id from dim_tracks where track_id is not null group by track_id having count(*) > 1)
union all
select 'dim_track_artists' as table_name, 'track_id' as column_name, cast(count(*) as bigint) as failures, count(*) = 0 as passed
from (select track_id from dim_track_artists where track_id is not null group by track_id having count(*) > 1)
union all
select 'fact_track_popularity' as table_name, 'track_id' as column_name, cast(count(*) as bigint) as failures, count(*) = 0 as passed
from (select track_id from fact_track_popularity where track_id is not null group by track_id having count(*) > 1)
union all
select 'dim_artists' as table_name, 'artist_id' as column_name, cast(count(*) as bigint) as failures, count(*) = 0 as passed
from (select artist_id from dim_artists where artist_id is not null group by artist_id having count(*) > 1)
union all
select 'dim_artist_genres' as table_name, 'artist_id' as column_name, cast(count(*) as bigint) as failures, count(*) = 0 as passed
from (select artist_id from dim_artist_genres where artist_id is not null group by artist_id having count(*) > 1)
union all
select 'fact_artist_popularity' as table_name, 'artist_id' as column_name, cast(count(*) as bigint) as failures, count(*) = 0 as passed
from (select artist_id from fact_artist_popularity where artist_id is not null group by artist_id having count(*) > 1)
