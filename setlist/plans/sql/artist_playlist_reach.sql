with b as (select distinct track_artist_id, track_id from dim_track_artists),
j as (
    select b.track_artist_id, b.track_id, t.playlist_id, t.track_popularity, t.track_id is not null as matched
    from b left join dim_tracks t on t.track_id = b.track_id
)
select track_artist_id, cast(count(distinct track_id) as bigint) as tracks,
       cast(count(distinct case when matched then playlist_id end) as bigint) as playlists,
       cast(avg(case when matched then track_popularity end) as double) as avg_track_popularity
from j group by track_artist_id
