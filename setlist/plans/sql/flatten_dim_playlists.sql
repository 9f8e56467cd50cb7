-- with: _landed_documents
select id as playlist_id, ds, h.name as playlist_name, h.description as playlist_description,
       h.owner_id as playlist_owner_id, h.total as playlist_total_tracks,
       h.followers_total as playlist_total_followers, h.external_url as playlist_external_url,
       last_landed_at at time zone 'UTC' as last_updated_at
from doc_headers
