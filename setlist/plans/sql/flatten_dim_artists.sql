-- with: _landed_documents
select playlist_id, ds, position, artist.id as artist_id, artist.name as artist_name,
       case when artist.genres is null or len(artist.genres) = 0 then '{}'
            else '{' || array_to_string(list_transform(
                     generate_series(1, len(artist.genres)),
                     lambda k: to_json(cast(k as varchar)) || ':' || coalesce(to_json(artist.genres[k]), 'null')), ',') || '}'
       end as artist_genres,
       artist.popularity as artist_popularity, artist.followers.total as artist_total_followers,
       artist.external_urls.web as artist_external_url,
       last_landed_at at time zone 'UTC' as last_updated_at
from good_entries
