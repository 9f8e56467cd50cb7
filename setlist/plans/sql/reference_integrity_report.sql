select 'tracks_without_bridge' as check_name, cast(count(distinct track_id) as bigint) as orphans
from dim_tracks t where track_id is not null and not exists (select 1 from dim_track_artists b where b.track_id = t.track_id)
union all
select 'bridge_without_track', cast(count(distinct track_id) as bigint)
from dim_track_artists b where track_id is not null and not exists (select 1 from dim_tracks t where t.track_id = b.track_id)
union all
select 'bridge_artist_unknown', cast(count(distinct track_artist_id) as bigint)
from dim_track_artists b where track_artist_id is not null and not exists (select 1 from dim_artists a where a.artist_id = b.track_artist_id)
union all
select 'genre_artist_unknown', cast(count(distinct artist_id) as bigint)
from dim_artist_genres g where artist_id is not null and not exists (select 1 from dim_artists a where a.artist_id = g.artist_id)
union all
select 'track_playlist_unknown', cast(count(distinct playlist_id) as bigint)
from dim_tracks t where playlist_id is not null and not exists (select 1 from dim_playlists p where p.playlist_id = t.playlist_id)
union all
select 'primary_artist_mismatch', cast(count(distinct track_id) as bigint)
from dim_tracks t where track_artist_id is not null
  and not exists (select 1 from dim_track_artists b where b.track_id = t.track_id and b.track_artist_id = t.track_artist_id and b.track_artist_order = 1)
