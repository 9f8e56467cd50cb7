-- with: _landed_documents
dim_playlists as (
    with incoming as (
        select id as playlist_id, ds, h.name as playlist_name, h.description as playlist_description,
               h.owner_id as playlist_owner_id, h.total as playlist_total_tracks,
               h.followers_total as playlist_total_followers, h.external_url as playlist_external_url,
               last_landed_at at time zone 'UTC' as last_updated_at
        from doc_headers
    ),
    winners as (
        select * exclude (rn)
        from (select *, row_number() over (partition by playlist_id order by ds desc, last_updated_at desc, playlist_id desc) as rn
              from incoming where playlist_id is not null)
        where rn = 1
    )
    select playlist_id, playlist_name, playlist_description, playlist_owner_id, playlist_total_tracks, playlist_total_followers, playlist_external_url, last_updated_at from dim_playlists t
    where not exists (select 1 from winners w where w.playlist_id = t.playlist_id)
    union all
    select playlist_id, playlist_name, playlist_description, playlist_owner_id, playlist_total_tracks, playlist_total_followers, playlist_external_url, last_updated_at from winners
),
fact_playlist_popularity_and_size as (
    with incoming as (
        select id as playlist_id, ds as date, h.total as playlist_total_tracks,
               h.followers_total as playlist_total_followers,
               last_landed_at at time zone 'UTC' as last_updated_at
        from doc_headers
    ),
    winners as (
        select * exclude (rn)
        from (select *, row_number() over (partition by playlist_id, date order by date desc, last_updated_at desc, playlist_id desc) as rn
              from incoming where playlist_id is not null and date is not null)
        where rn = 1
    )
    select playlist_id, date, playlist_total_tracks, playlist_total_followers, last_updated_at from fact_playlist_popularity_and_size t
    where not exists (select 1 from winners w where w.playlist_id = t.playlist_id and w.date = t.date)
    union all
    select playlist_id, date, playlist_total_tracks, playlist_total_followers, last_updated_at from winners
),
dim_tracks as (
    with incoming as (
        select id as playlist_id, ds, position,
               item.track.id as track_id, item.track.name as track_name,
               item.track.album.id as track_album_id, item.track.album.name as track_album_name,
               item.track.album.artists[1].id as track_artist_id,
               item.track.album.artists[1].name as track_artist_name,
               case when len(item.track.album.artists) <= 1 then '{}'
                    else '{' || array_to_string(list_transform(
                             generate_series(2, len(item.track.album.artists)),
                             lambda k: to_json(cast(k as varchar)) || ':' || to_json({
                                 'track_artist_id': item.track.album.artists[k].id,
                                 'track_artist_name': item.track.album.artists[k].name})), ',') || '}'
               end as track_additional_artists,
               playlist_name,
               try_strptime(item.added_at, '%Y-%m-%dT%H:%M:%SZ') at time zone 'UTC' as track_added_to_playlist_at,
               item.track.popularity as track_popularity,
               item.track.external_urls.web as track_external_url,
               last_landed_at at time zone 'UTC' as last_updated_at
        from good_items
    ),
    winners as (
        select * exclude (rn)
        from (select *, row_number() over (partition by track_id order by ds desc, last_updated_at desc, playlist_id desc, position desc) as rn
              from incoming where track_id is not null)
        where rn = 1
    )
    select track_id, track_name, track_album_id, track_album_name, track_artist_id, track_artist_name, track_additional_artists, playlist_id, playlist_name, track_added_to_playlist_at, track_popularity, track_external_url, last_updated_at from dim_tracks t
    where not exists (select 1 from winners w where w.track_id = t.track_id)
    union all
    select track_id, track_name, track_album_id, track_album_name, track_artist_id, track_artist_name, track_additional_artists, playlist_id, playlist_name, track_added_to_playlist_at, track_popularity, track_external_url, last_updated_at from winners
),
dim_track_artists as (
    with incoming as (
        select id as playlist_id, ds, position, cast(k as integer) as track_artist_order,
               item.track.id as track_id, item.track.name as track_name,
               item.track.album.artists[k].id as track_artist_id,
               item.track.album.artists[k].name as track_artist_name,
               last_landed_at at time zone 'UTC' as last_updated_at
        from (select *, unnest(generate_series(1, len(item.track.album.artists))) as k from good_items)
    ),
    winners as (
        select * exclude (rn)
        from (select *, row_number() over (partition by track_id, track_artist_id order by ds desc, last_updated_at desc, playlist_id desc, position desc, track_artist_order desc) as rn
              from incoming where track_id is not null and track_artist_id is not null)
        where rn = 1
    )
    select track_id, track_name, track_artist_id, track_artist_name, track_artist_order, last_updated_at from dim_track_artists t
    where not exists (select 1 from winners w where w.track_id = t.track_id and w.track_artist_id = t.track_artist_id)
    union all
    select track_id, track_name, track_artist_id, track_artist_name, track_artist_order, last_updated_at from winners
),
fact_track_popularity as (
    with incoming as (
        select id as playlist_id, ds, position, item.track.id as track_id, ds as date,
               item.track.popularity as track_popularity,
               last_landed_at at time zone 'UTC' as last_updated_at
        from good_items
    ),
    winners as (
        select * exclude (rn)
        from (select *, row_number() over (partition by track_id, date order by ds desc, last_updated_at desc, playlist_id desc, position desc) as rn
              from incoming where track_id is not null and date is not null)
        where rn = 1
    )
    select track_id, date, track_popularity, last_updated_at from fact_track_popularity t
    where not exists (select 1 from winners w where w.track_id = t.track_id and w.date = t.date)
    union all
    select track_id, date, track_popularity, last_updated_at from winners
),
dim_artists as (
    with incoming as (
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
    ),
    winners as (
        select * exclude (rn)
        from (select *, row_number() over (partition by artist_id order by ds desc, last_updated_at desc, playlist_id desc, position desc) as rn
              from incoming where artist_id is not null)
        where rn = 1
    )
    select artist_id, artist_name, artist_genres, artist_popularity, artist_total_followers, artist_external_url, last_updated_at from dim_artists t
    where not exists (select 1 from winners w where w.artist_id = t.artist_id)
    union all
    select artist_id, artist_name, artist_genres, artist_popularity, artist_total_followers, artist_external_url, last_updated_at from winners
),
dim_artist_genres as (
    with incoming as (
        select playlist_id, ds, position, cast(k as integer) as artist_genre_order,
               artist.id as artist_id, artist.name as artist_name, artist.genres[k] as artist_genre,
               last_landed_at at time zone 'UTC' as last_updated_at
        from (select *, unnest(generate_series(1, len(artist.genres))) as k
              from good_entries where artist.genres is not null and len(artist.genres) > 0)
    ),
    winners as (
        select * exclude (rn)
        from (select *, row_number() over (partition by artist_id, artist_genre order by ds desc, last_updated_at desc, playlist_id desc, position desc, artist_genre_order desc) as rn
              from incoming where artist_id is not null and artist_genre is not null)
        where rn = 1
    )
    select artist_id, artist_name, artist_genre, artist_genre_order, last_updated_at from dim_artist_genres t
    where not exists (select 1 from winners w where w.artist_id = t.artist_id and w.artist_genre = t.artist_genre)
    union all
    select artist_id, artist_name, artist_genre, artist_genre_order, last_updated_at from winners
),
fact_artist_popularity as (
    with incoming as (
        select playlist_id, ds, position, artist.id as artist_id, ds as date,
               artist.popularity as artist_popularity, artist.followers.total as artist_total_followers,
               last_landed_at at time zone 'UTC' as last_updated_at
        from good_entries
    ),
    winners as (
        select * exclude (rn)
        from (select *, row_number() over (partition by artist_id, date order by ds desc, last_updated_at desc, playlist_id desc, position desc) as rn
              from incoming where artist_id is not null and date is not null)
        where rn = 1
    )
    select artist_id, date, artist_popularity, artist_total_followers, last_updated_at from fact_artist_popularity t
    where not exists (select 1 from winners w where w.artist_id = t.artist_id and w.date = t.date)
    union all
    select artist_id, date, artist_popularity, artist_total_followers, last_updated_at from winners
)
