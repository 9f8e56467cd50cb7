-- with: _landed_documents
latest as (
    select id, arg_max({'ds': ds, 'owner_id': h.owner_id, 'total': h.total, 'n_items': n_items,
                        'followers_total': h.followers_total}, ds) as d
    from doc_headers group by id
)
select d.owner_id as owner_id, cast(count(*) as bigint) as playlists, cast(sum(d.total) as bigint) as total_tracks,
       cast(sum(d.n_items) as bigint) as items_landed, cast(sum(d.followers_total) as bigint) as followers,
       max(d.ds) as latest_ds
from latest group by d.owner_id
