with needs as (
    select id, ds, min(ts) as page_at from playlist_pages
    where tracks."offset" = 0 and len(list_filter(flatten(list_transform(tracks.items, lambda i: coalesce(i.track.album.artists, []))), lambda a: a.id is not null)) > 0
    group by id, ds
),
responses as (select playlist_id, ds, batch_no, min(ts) as answered_at from artist_batches group by all),
pairs as (
    select r.*, n.page_at from responses r
    left join needs n on n.id = r.playlist_id and n.ds = r.ds and abs(epoch_us(r.answered_at) - epoch_us(n.page_at)) <= 86400000000
)
select playlist_id, ds, batch_no, case when page_at is null then 'response_only' else 'matched' end as status, page_at, answered_at from pairs
union all
select id, ds, null, 'unanswered', page_at, null from needs n
where not exists (select 1 from pairs p where p.playlist_id = n.id and p.ds = n.ds and p.page_at is not null)
