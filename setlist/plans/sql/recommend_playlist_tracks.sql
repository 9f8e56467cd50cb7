-- with: _landed_documents
latest as (select id, max(ds) as ds from doc_headers group by id),
sets as (select distinct id, item.track.id as track_id from doc_items join latest using (id, ds) where item.track.id is not null),
sizes as (select id, count(*) as n from sets group by id),
likeness as (
    select s.a, s.b, 1000 * s.shared // (x.n + y.n - s.shared) as likeness
    from (select a.id as a, b.id as b, count(*) as shared from sets a join sets b on a.track_id = b.track_id and a.id <> b.id group by all) s
    join sizes x on x.id = s.a join sizes y on y.id = s.b
),
scores as (
    select l.a as playlist_id, h.track_id, cast(sum(l.likeness) as bigint) as score
    from likeness l join sets h on h.id = l.b
    where not exists (select 1 from sets o where o.id = l.a and o.track_id = h.track_id)
    group by all having sum(l.likeness) > 0
)
select playlist_id, cast(rank as integer) as rank, track_id, score
from (select *, row_number() over (partition by playlist_id order by score desc, track_id) as rank from scores)
where rank <= 10
