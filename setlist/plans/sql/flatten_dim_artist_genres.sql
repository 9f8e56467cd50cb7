-- with: _landed_documents
select playlist_id, ds, position, cast(k as integer) as artist_genre_order,
       artist.id as artist_id, artist.name as artist_name, artist.genres[k] as artist_genre,
       last_landed_at at time zone 'UTC' as last_updated_at
from (select *, unnest(generate_series(1, len(artist.genres))) as k
      from good_entries where artist.genres is not null and len(artist.genres) > 0)
