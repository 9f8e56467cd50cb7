-- with: _landed_documents
sets as (select distinct id, ds, item.track.id as track_id from doc_items where item.track.id is not null),
docs as (select id, ds, lag(ds) over (partition by id order by ds) as prev_ds from doc_headers)
select d.id as playlist_id, d.ds, d.prev_ds,
       cast((select count(*) from sets c where c.id = d.id and c.ds = d.ds
             and not exists (select 1 from sets p where p.id = d.id and p.ds = d.prev_ds and p.track_id = c.track_id)) as bigint) as added,
       cast((select count(*) from sets p where p.id = d.id and p.ds = d.prev_ds
             and not exists (select 1 from sets c where c.id = d.id and c.ds = d.ds and c.track_id = p.track_id)) as bigint) as removed,
       cast((select count(*) from sets c where c.id = d.id and c.ds = d.ds
             and exists (select 1 from sets p where p.id = d.id and p.ds = d.prev_ds and p.track_id = c.track_id)) as bigint) as kept
from docs d where d.prev_ds is not null
