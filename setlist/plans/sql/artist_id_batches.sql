-- with: _landed_documents
entries as (
    select id, ds, position, k - 1 as aidx, item.track.album.artists[k].id as artist_id
    from (select *, unnest(generate_series(1, len(item.track.album.artists))) as k
          from doc_items where item.track is not null and len(item.track.album.artists) > 0)
),
firsts as (
    select id, ds, artist_id, min(position * 1000000 + aidx) as first_seen
    from entries where artist_id is not null
    group by id, ds, artist_id
),
ranked as (
    select id, ds, artist_id, row_number() over (partition by id, ds order by first_seen) as artist_rank
    from firsts
)
select id as playlist_id, ds, cast((artist_rank - 1) // 50 as integer) as batch_no,
       string_agg(artist_id, ',' order by artist_rank) as ids, cast(count(*) as integer) as n_ids
from ranked
group by id, ds, (artist_rank - 1) // 50
