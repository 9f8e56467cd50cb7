with recursive ta as (
    select distinct track_id, track_artist_id as a from dim_track_artists where track_artist_id is not null
),
edges as (
    select x.a as src, y.a as dst from ta x join ta y on x.track_id = y.track_id and x.a <> y.a
),
reach(v, c) as (
    select a, a from (select distinct a from ta)
    union
    select r.v, e.dst from reach r join edges e on e.src = r.c
),
comp as (select v, min(c) as component_id from reach group by v)
select v as artist_id, component_id, cast(count(*) over (partition by component_id) as bigint) as component_size
from comp
