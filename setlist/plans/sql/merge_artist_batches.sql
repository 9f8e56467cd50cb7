-- with: _landed_documents
select h.playlist_id, h.ds, h.n_artists, h.total_number_of_requests,
       coalesce((select flatten(list(coalesce(b.artists, []) order by b.batch_no)) from batches_counted b
                 where b.playlist_id = h.playlist_id and b.ds = h.ds), []) as artists,
       h.last_landed_at
from artist_headers h
