-- with: _landed_documents
select id as playlist_id, ds as date, h.total as playlist_total_tracks,
       h.followers_total as playlist_total_followers,
       last_landed_at at time zone 'UTC' as last_updated_at
from doc_headers
