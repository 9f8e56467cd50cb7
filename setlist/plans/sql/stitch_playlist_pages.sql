-- with: _landed_documents
select h.id, h.ds, h.h.name as name, h.h.description as description, h.h.owner_id as owner_id,
       h.h.followers_total as followers_total, h.h.total as total, h.h.lim as "limit",
       cast(case when h.h.total is null or h.h.lim is null then null
                 when h.h.total = 0 then 0
                 when h.h.lim = 0 then null
                 else ceil(h.h.total / h.h.lim) end as integer) as total_number_of_requests,
       h.n_items,
       coalesce((select list(i.item order by i.position) from doc_items i where i.id = h.id and i.ds = h.ds), []) as items,
       h.last_landed_at
from doc_headers h
