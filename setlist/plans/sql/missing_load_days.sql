select table_name, cast(d as date) as date
from (
    select 'fact_playlist_popularity_and_size' as table_name, min(date) as lo, max(date) as hi from fact_playlist_popularity_and_size
    union all select 'fact_track_popularity', min(date), max(date) from fact_track_popularity
    union all select 'fact_artist_popularity', min(date), max(date) from fact_artist_popularity
) r, lateral (select unnest(generate_series(r.lo, r.hi, interval 1 day)) as d) g
where r.lo is not null
  and not exists (
      select 1 from (
          select 'fact_playlist_popularity_and_size' as t, date from fact_playlist_popularity_and_size
          union all select 'fact_track_popularity', date from fact_track_popularity
          union all select 'fact_artist_popularity', date from fact_artist_popularity
      ) f where f.t = r.table_name and f.date = cast(g.d as date))
