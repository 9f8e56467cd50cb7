with items as (
    select p.id, p.ds, p.ts, coalesce(p.tracks."offset", 0) + idx as pos, item.track.id as track_id,
           item.track.popularity as popularity
    from (select *, unnest(tracks.items) as item, unnest(generate_series(0, len(tracks.items) - 1)) as idx
          from playlist_pages where tracks is not null and len(tracks.items) > 0) p
    where item.track.id is not null
)
select track_id, ds, popularity
from (select *, row_number() over (partition by track_id order by ds desc, ts desc, id desc, pos desc) as rn from items)
where rn = 1
