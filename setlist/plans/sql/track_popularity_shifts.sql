-- with: _merged_track_popularity
series as (
    select track_id, date, cast(track_popularity as hugeint) as v, row_number() over w as k, sum(v) over w as a,
           count(*) over (partition by track_id) as n, sum(v) over (partition by track_id) as total, sum(v * v) over (partition by track_id) as squares
    from (select track_id, date, track_popularity, cast(track_popularity as hugeint) as v from merged_track_popularity where track_popularity is not null)
    window w as (partition by track_id order by date)
),
splits as (
    select s.*, (select min(x.date) from series x where x.track_id = s.track_id and x.k = s.k + 1) as shift_date,
           cast(a * a * (n - k) + (total - a) * (total - a) * k as hugeint) as part, cast(k * (n - k) as hugeint) as ways
    from series s where k >= 3 and n - k >= 3
),
best as (
    select * from splits s
    where not exists (select 1 from splits o where o.track_id = s.track_id and (o.part * s.ways > s.part * o.ways or o.part * s.ways = s.part * o.ways and o.k < s.k))
)
select track_id, shift_date, a / k as avg_before, (total - a) / (n - k) as avg_after, (total - a) / (n - k) - a / k as shift,
       1 - (squares - part / ways) / (squares - total * total / n) as clarity
from best where a * (n - k) <> (total - a) * k
