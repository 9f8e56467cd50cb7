-- with: _landed_documents
select playlist_id, ds, position, artist.id as artist_id, ds as date,
       artist.popularity as artist_popularity, artist.followers.total as artist_total_followers,
       last_landed_at at time zone 'UTC' as last_updated_at
from good_entries
