-- with: _landed_documents
latest as (select id, max(ds) as ds from doc_headers group by id),
sets as (
    select distinct i.id, i.item.track.id as track_id
    from doc_items i join latest l on l.id = i.id and l.ds = i.ds
    where i.item.track.id is not null
),
sizes as (select id, count(*) as n from sets group by id),
shared as (
    select a.id as playlist_a, b.id as playlist_b, count(*) as shared
    from sets a join sets b on a.track_id = b.track_id and a.id < b.id
    group by a.id, b.id
)
select s.playlist_a, s.playlist_b, cast(s.shared as bigint) as shared,
       s.shared / cast(na.n + nb.n - s.shared as double) as jaccard
from shared s join sizes na on na.id = s.playlist_a join sizes nb on nb.id = s.playlist_b
where s.shared / cast(na.n + nb.n - s.shared as double) >= 0.5
