-- with: _completeness
listed as (select distinct id, ds, item.track.id as track_id from doc_items where item.track.id is not null),
gone as (
    select t.id, t.track_id, c.ds
    from (select distinct id, track_id from listed) t join completeness c on c.id = t.id and c.missing_pages = 0
    where not exists (select 1 from listed l where l.id = t.id and l.track_id = t.track_id and l.ds = c.ds)
),
numbered as (
    select l.*, 1 + (select count(distinct b.ds) from listed b
                     where b.id = l.id and b.track_id = l.track_id and b.ds < l.ds
                       and exists (select 1 from gone g where g.id = l.id and g.track_id = l.track_id and g.ds > b.ds
                                   and g.ds < (select min(n.ds) from listed n where n.id = l.id and n.track_id = l.track_id and n.ds > b.ds))) as stint
    from listed l
)
select id as playlist_id, track_id, cast(stint as integer) as stint, min(ds) as first_ds, max(ds) as last_ds, cast(count(*) as integer) as days_listed,
       (select min(g.ds) from gone g where g.id = n.id and g.track_id = n.track_id and g.ds > max(n.ds)) as removed_on
from numbered n group by id, track_id, stint
