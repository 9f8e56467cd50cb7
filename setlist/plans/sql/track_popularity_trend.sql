select track_id, min(date) as first_date, max(date) as last_date,
       cast(arg_min(track_popularity, date) as integer) as first_popularity,
       cast(arg_max(track_popularity, date) as integer) as last_popularity,
       cast(arg_max(track_popularity, date) - arg_min(track_popularity, date) as integer) as change,
       cast(count(*) as bigint) as days_observed,
       cast(avg(track_popularity) as double) as avg_popularity
from fact_track_popularity
where track_popularity is not null
group by track_id
