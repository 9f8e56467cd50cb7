select artist_id, min(date) as first_date, max(date) as last_date,
       cast(arg_min(artist_total_followers, date) as bigint) as first_followers,
       cast(arg_max(artist_total_followers, date) as bigint) as last_followers,
       cast(arg_max(artist_total_followers, date) as bigint) - cast(arg_min(artist_total_followers, date) as bigint) as growth,
       case when arg_min(artist_total_followers, date) = 0 then null
            else (cast(arg_max(artist_total_followers, date) as bigint) - cast(arg_min(artist_total_followers, date) as bigint))
                 / cast(arg_min(artist_total_followers, date) as double) end as growth_pct
from fact_artist_popularity
where artist_total_followers is not null
group by artist_id
