-- with: _landed_documents
errs as (
    select id, ds, count(*) as n
    from (select distinct id, ds, ts, name, description, owner.id as o, followers.total as f, external_urls.web as w
          from playlist_pages where tracks is null)
    group by id, ds
),
expected as (
    select id, ds, h.total as total, h.lim as lim,
           case when h.total is null or h.lim is null then null
                else greatest(1, coalesce(case when h.total = 0 then 0 when h.lim = 0 then null else ceil(h.total / h.lim) end, 1)) end as expected_pages,
           landed_pages, n_items
    from doc_headers
),
on_grid as (
    select e.id, e.ds, count(*) as c
    from expected e join pages_counted p on p.id = e.id and p.ds = e.ds
    where e.lim > 0 and p.page_offset >= 0 and p.page_offset % e.lim = 0 and p.page_offset < e.expected_pages * e.lim
    group by e.id, e.ds
),
completeness as (
    select e.id, e.ds, e.total, e.lim as "limit", cast(e.expected_pages as integer) as expected_pages,
           cast(e.landed_pages as integer) as landed_pages,
           cast(e.expected_pages - coalesce(g.c, 0) as integer) as missing_pages,
           e.n_items, cast(coalesce(x.n, 0) as integer) as error_bodies,
           coalesce(e.expected_pages - coalesce(g.c, 0) = 0 and e.n_items = e.total, false) as complete
    from expected e
    left join on_grid g on g.id = e.id and g.ds = e.ds
    left join errs x on x.id = e.id and x.ds = e.ds
)
