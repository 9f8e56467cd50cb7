pages_counted as (
    select * exclude (rn)
    from (
        select p.*, p.tracks."offset" as page_offset,
               row_number() over (partition by p.id, p.ds, p.tracks."offset" order by p.ts desc) as rn
        from playlist_pages p
        where p.tracks is not null
    )
    where rn = 1
),
pages_started as (
    select *,
           coalesce(len(tracks.items), 0) as n,
           coalesce(sum(coalesce(len(tracks.items), 0)) over (
               partition by id, ds order by page_offset rows between unbounded preceding and 1 preceding), 0)
               as first_position
    from pages_counted
),
doc_headers as (
    select id, ds,
           arg_min({'name': name, 'description': description, 'owner_id': owner.id,
                    'followers_total': followers.total, 'external_url': external_urls.web,
                    'total': tracks.total, 'lim': tracks."limit"}, page_offset) as h,
           cast(sum(n) as integer) as n_items,
           max(ts) as last_landed_at,
           count(*) as landed_pages
    from pages_started
    group by id, ds
),
doc_items as (
    select id, ds, cast(first_position + idx as integer) as position, item
    from (
        select id, ds, first_position,
               unnest(tracks.items) as item,
               unnest(generate_series(0, len(tracks.items) - 1)) as idx
        from pages_started
        where len(tracks.items) > 0
    )
),
good_items as (
    select i.*, h.h.name as playlist_name, h.last_landed_at
    from doc_items i
    join doc_headers h using (id, ds)
    where i.item.track is not null and i.item.track.id is not null
      and i.item.track.album.artists is not null and len(i.item.track.album.artists) > 0
      and len(list_filter(i.item.track.album.artists, lambda a: a is null or a.id is null)) = 0
),
batches_counted as (
    select b.* exclude (rn)
    from (
        select *, row_number() over (partition by playlist_id, ds, batch_no order by ts desc) as rn
        from artist_batches
    ) b
    semi join doc_headers h on b.playlist_id = h.id and b.ds = h.ds
    where rn = 1
),
batches_started as (
    select *,
           coalesce(sum(coalesce(len(artists), 0)) over (
               partition by playlist_id, ds order by batch_no rows between unbounded preceding and 1 preceding), 0)
               as first_position
    from batches_counted
),
artist_headers as (
    select h.id as playlist_id, h.ds,
           cast(coalesce(sum(coalesce(len(b.artists), 0)), 0) as integer) as n_artists,
           cast(count(b.batch_no) as integer) as total_number_of_requests,
           max(b.ts) as last_landed_at
    from doc_headers h
    left join batches_counted b on b.playlist_id = h.id and b.ds = h.ds
    group by h.id, h.ds
),
artist_entries as (
    select playlist_id, ds, cast(first_position + idx as integer) as position, artist
    from (
        select playlist_id, ds, first_position,
               unnest(artists) as artist,
               unnest(generate_series(0, len(artists) - 1)) as idx
        from batches_started
        where len(artists) > 0
    )
),
good_entries as (
    select e.*, h.last_landed_at
    from artist_entries e
    join artist_headers h using (playlist_id, ds)
    where e.artist is not null and e.artist.id is not null
)
