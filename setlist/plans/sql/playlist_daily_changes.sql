-- with: _landed_documents
incoming as (
    select id as playlist_id, ds as date, h.total as playlist_total_tracks,
           h.followers_total as playlist_total_followers, last_landed_at at time zone 'UTC' as last_updated_at
    from doc_headers
),
winners as (
    select * exclude (rn)
    from (select *, row_number() over (partition by playlist_id, date order by date desc, last_updated_at desc, playlist_id desc) as rn
          from incoming where playlist_id is not null and date is not null)
    where rn = 1
),
series as (
    select playlist_id, date, playlist_total_tracks, playlist_total_followers from fact_playlist_popularity_and_size t
    where not exists (select 1 from winners w where w.playlist_id = t.playlist_id and w.date = t.date)
    union all
    select playlist_id, date, playlist_total_tracks, playlist_total_followers from winners
),
lagged as (
    select *, lag(date) over w as prev_date, lag(playlist_total_tracks) over w as pt, lag(playlist_total_followers) over w as pf
    from series window w as (partition by playlist_id order by date)
)
select playlist_id, date, prev_date, cast(playlist_total_tracks - pt as integer) as delta_tracks,
       cast(playlist_total_followers - pf as integer) as delta_followers
from lagged where prev_date is not null
