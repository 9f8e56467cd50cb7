-- with: _landed_documents
select id as playlist_id, ds, position, item.track.id as track_id, ds as date,
       item.track.popularity as track_popularity,
       last_landed_at at time zone 'UTC' as last_updated_at
from good_items
