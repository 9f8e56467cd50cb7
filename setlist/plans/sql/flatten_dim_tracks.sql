-- with: _landed_documents
select id as playlist_id, ds, position,
       item.track.id as track_id, item.track.name as track_name,
       item.track.album.id as track_album_id, item.track.album.name as track_album_name,
       item.track.album.artists[1].id as track_artist_id,
       item.track.album.artists[1].name as track_artist_name,
       case when len(item.track.album.artists) <= 1 then '{}'
            else '{' || array_to_string(list_transform(
                     generate_series(2, len(item.track.album.artists)),
                     lambda k: to_json(cast(k as varchar)) || ':' || to_json({
                         'track_artist_id': item.track.album.artists[k].id,
                         'track_artist_name': item.track.album.artists[k].name})), ',') || '}'
       end as track_additional_artists,
       playlist_name,
       try_strptime(item.added_at, '%Y-%m-%dT%H:%M:%SZ') at time zone 'UTC' as track_added_to_playlist_at,
       item.track.popularity as track_popularity,
       item.track.external_urls.web as track_external_url,
       last_landed_at at time zone 'UTC' as last_updated_at
from good_items
