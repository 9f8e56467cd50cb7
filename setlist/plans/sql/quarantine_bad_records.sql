-- with: _landed_documents
errors as (
    select distinct id, ds, ts, name, description, owner.id as o, followers.total as f, external_urls.web as w
    from playlist_pages where tracks is null
),
item_reasons as (
    select i.id, i.ds, i.position, i.item.track.id as track_id, h.last_landed_at,
           case when i.item is null or i.item.track is null or i.item.track.id is null then 'null_track'
                when i.item.track.album.artists is null or len(i.item.track.album.artists) = 0 then 'empty_artists'
                when len(list_filter(i.item.track.album.artists, lambda a: a is null or a.id is null)) > 0 then 'null_artist'
           end as reason
    from doc_items i join doc_headers h using (id, ds)
)
select 'pages' as source, id as playlist_id, ds, ts, cast(null as integer) as position, 'error_body' as reason,
       cast(null as varchar) as track_id
from errors
union all
select 'pages', id, ds, last_landed_at, position, reason, track_id from item_reasons where reason is not null
union all
select 'artists', e.playlist_id, e.ds, h.last_landed_at, e.position, 'null_artist_entry', cast(null as varchar)
from artist_entries e join artist_headers h using (playlist_id, ds)
where e.artist is null or e.artist.id is null
