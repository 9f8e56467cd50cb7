-- with: _landed_documents
select id as playlist_id, ds, position, cast(k as integer) as track_artist_order,
       item.track.id as track_id, item.track.name as track_name,
       item.track.album.artists[k].id as track_artist_id,
       item.track.album.artists[k].name as track_artist_name,
       last_landed_at at time zone 'UTC' as last_updated_at
from (select *, unnest(generate_series(1, len(item.track.album.artists))) as k from good_items)
