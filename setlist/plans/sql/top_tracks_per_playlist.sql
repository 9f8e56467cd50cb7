select playlist_id, cast(rank as integer) as rank, track_id, track_name, track_popularity
from (
    select playlist_id, track_id, track_name, track_popularity,
           row_number() over (partition by playlist_id order by track_popularity desc, track_id asc) as rank
    from dim_tracks
    where playlist_id is not null and track_popularity is not null
)
where rank <= 10
