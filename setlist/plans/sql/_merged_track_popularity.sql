-- with: _landed_documents
incoming as (
    select id as playlist_id, ds, position, item.track.id as track_id, ds as date,
           item.track.popularity as track_popularity,
           last_landed_at at time zone 'UTC' as last_updated_at
    from good_items
),
winners as (
    select * exclude (rn)
    from (select *, row_number() over (partition by track_id, date order by ds desc, last_updated_at desc, playlist_id desc, position desc) as rn
          from incoming where track_id is not null and date is not null)
    where rn = 1
),
merged_track_popularity as (
    select track_id, date, track_popularity, last_updated_at from fact_track_popularity t
    where not exists (select 1 from winners w where w.track_id = t.track_id and w.date = t.date)
    union all
    select track_id, date, track_popularity, last_updated_at from winners
)
