-- with: _merged_track_popularity
memberships as (
    select id as playlist_id, item.track.id as track_id, min(try_cast(item.added_at as timestamptz)) as added_at
    from doc_items where item.track.id is not null group by all
),
measured as (select track_id, date, track_popularity as p from merged_track_popularity where track_popularity is not null),
judged as (
    select m.*,
           (select max(date) from measured x where x.track_id = m.track_id and x.date <= cast(m.added_at at time zone 'UTC' as date)) as measured_on,
           (select max(date) from measured x where x.track_id = m.track_id) as last_on
    from memberships m
)
select j.playlist_id, j.track_id, j.added_at, j.measured_on, a.p as popularity_then, b.p as popularity_now, b.p - a.p as change
from judged j
left join measured a on a.track_id = j.track_id and a.date = j.measured_on
left join measured b on b.track_id = j.track_id and b.date = j.last_on
