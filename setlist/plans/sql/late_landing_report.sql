with rows_ as (
    select 'pages' as source, ds, cast(ts at time zone 'UTC' as date) - ds as delay, md5(cast(to_json(p) as varchar)) as d
    from playlist_pages p
    union all
    select 'artists', ds, cast(ts at time zone 'UTC' as date) - ds, md5(cast(to_json(b) as varchar))
    from artist_batches b
)
select source, ds, cast(count(*) as bigint) as rows, cast(count(*) filter (where delay > 0) as bigint) as late_rows,
       cast(greatest(0, coalesce(max(delay), 0)) as integer) as max_delay_days,
       cast(count(*) - count(distinct d) as bigint) as repeated_rows
from rows_ group by source, ds
