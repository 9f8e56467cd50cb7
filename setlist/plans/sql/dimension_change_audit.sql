-- with: _landed_documents
select * from (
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
    select 'dim_playlists' as table_name, coalesce(cast(w.playlist_id as varchar), '') as key_text,
           case when not (t.playlist_id is not null) then 'insert'
                when len(list_filter([case when w.playlist_name is distinct from t.playlist_name then 'playlist_name' end, case when w.playlist_description is distinct from t.playlist_description then 'playlist_description' end, case when w.playlist_owner_id is distinct from t.playlist_owner_id then 'playlist_owner_id' end, case when w.playlist_total_tracks is distinct from t.playlist_total_tracks then 'playlist_total_tracks' end, case when w.playlist_total_followers is distinct from t.playlist_total_followers then 'playlist_total_followers' end, case when w.playlist_external_url is distinct from t.playlist_external_url then 'playlist_external_url' end], lambda x: x is not null)) = 0 then 'unchanged'
                else 'update' end as change,
           case when not (t.playlist_id is not null) then []::varchar[]
                else list_sort(list_filter([case when w.playlist_name is distinct from t.playlist_name then 'playlist_name' end, case when w.playlist_description is distinct from t.playlist_description then 'playlist_description' end, case when w.playlist_owner_id is distinct from t.playlist_owner_id then 'playlist_owner_id' end, case when w.playlist_total_tracks is distinct from t.playlist_total_tracks then 'playlist_total_tracks' end, case when w.playlist_total_followers is distinct from t.playlist_total_followers then 'playlist_total_followers' end, case when w.playlist_external_url is distinct from t.playlist_external_url then 'playlist_external_url' end], lambda x: x is not null)) end as changed_columns
    from winners w left join dim_playlists t on t.playlist_id = w.playlist_id
)
union all
select * from (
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
    select 'dim_tracks' as table_name, coalesce(cast(w.track_id as varchar), '') as key_text,
           case when not (t.track_id is not null) then 'insert'
                when len(list_filter([case when w.track_name is distinct from t.track_name then 'track_name' end, case when w.track_album_id is distinct from t.track_album_id then 'track_album_id' end, case when w.track_album_name is distinct from t.track_album_name then 'track_album_name' end, case when w.track_artist_id is distinct from t.track_artist_id then 'track_artist_id' end, case when w.track_artist_name is distinct from t.track_artist_name then 'track_artist_name' end, case when json(w.track_additional_artists) is distinct from json(t.track_additional_artists) then 'track_additional_artists' end, case when w.playlist_id is distinct from t.playlist_id then 'playlist_id' end, case when w.playlist_name is distinct from t.playlist_name then 'playlist_name' end, case when w.track_added_to_playlist_at is distinct from t.track_added_to_playlist_at then 'track_added_to_playlist_at' end, case when w.track_popularity is distinct from t.track_popularity then 'track_popularity' end, case when w.track_external_url is distinct from t.track_external_url then 'track_external_url' end], lambda x: x is not null)) = 0 then 'unchanged'
                else 'update' end as change,
           case when not (t.track_id is not null) then []::varchar[]
                else list_sort(list_filter([case when w.track_name is distinct from t.track_name then 'track_name' end, case when w.track_album_id is distinct from t.track_album_id then 'track_album_id' end, case when w.track_album_name is distinct from t.track_album_name then 'track_album_name' end, case when w.track_artist_id is distinct from t.track_artist_id then 'track_artist_id' end, case when w.track_artist_name is distinct from t.track_artist_name then 'track_artist_name' end, case when json(w.track_additional_artists) is distinct from json(t.track_additional_artists) then 'track_additional_artists' end, case when w.playlist_id is distinct from t.playlist_id then 'playlist_id' end, case when w.playlist_name is distinct from t.playlist_name then 'playlist_name' end, case when w.track_added_to_playlist_at is distinct from t.track_added_to_playlist_at then 'track_added_to_playlist_at' end, case when w.track_popularity is distinct from t.track_popularity then 'track_popularity' end, case when w.track_external_url is distinct from t.track_external_url then 'track_external_url' end], lambda x: x is not null)) end as changed_columns
    from winners w left join dim_tracks t on t.track_id = w.track_id
)
union all
select * from (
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
    select 'dim_track_artists' as table_name, coalesce(cast(w.track_id as varchar), '') || '|' || coalesce(cast(w.track_artist_id as varchar), '') as key_text,
           case when not (t.track_id is not null) then 'insert'
                when len(list_filter([case when w.track_name is distinct from t.track_name then 'track_name' end, case when w.track_artist_name is distinct from t.track_artist_name then 'track_artist_name' end, case when w.track_artist_order is distinct from t.track_artist_order then 'track_artist_order' end], lambda x: x is not null)) = 0 then 'unchanged'
                else 'update' end as change,
           case when not (t.track_id is not null) then []::varchar[]
                else list_sort(list_filter([case when w.track_name is distinct from t.track_name then 'track_name' end, case when w.track_artist_name is distinct from t.track_artist_name then 'track_artist_name' end, case when w.track_artist_order is distinct from t.track_artist_order then 'track_artist_order' end], lambda x: x is not null)) end as changed_columns
    from winners w left join dim_track_artists t on t.track_id = w.track_id and t.track_artist_id = w.track_artist_id
)
union all
select * from (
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
    select 'dim_artists' as table_name, coalesce(cast(w.artist_id as varchar), '') as key_text,
           case when not (t.artist_id is not null) then 'insert'
                when len(list_filter([case when w.artist_name is distinct from t.artist_name then 'artist_name' end, case when json(w.artist_genres) is distinct from json(t.artist_genres) then 'artist_genres' end, case when w.artist_popularity is distinct from t.artist_popularity then 'artist_popularity' end, case when w.artist_total_followers is distinct from t.artist_total_followers then 'artist_total_followers' end, case when w.artist_external_url is distinct from t.artist_external_url then 'artist_external_url' end], lambda x: x is not null)) = 0 then 'unchanged'
                else 'update' end as change,
           case when not (t.artist_id is not null) then []::varchar[]
                else list_sort(list_filter([case when w.artist_name is distinct from t.artist_name then 'artist_name' end, case when json(w.artist_genres) is distinct from json(t.artist_genres) then 'artist_genres' end, case when w.artist_popularity is distinct from t.artist_popularity then 'artist_popularity' end, case when w.artist_total_followers is distinct from t.artist_total_followers then 'artist_total_followers' end, case when w.artist_external_url is distinct from t.artist_external_url then 'artist_external_url' end], lambda x: x is not null)) end as changed_columns
    from winners w left join dim_artists t on t.artist_id = w.artist_id
)
union all
select * from (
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
    select 'dim_artist_genres' as table_name, coalesce(cast(w.artist_id as varchar), '') || '|' || coalesce(cast(w.artist_genre as varchar), '') as key_text,
           case when not (t.artist_id is not null) then 'insert'
                when len(list_filter([case when w.artist_name is distinct from t.artist_name then 'artist_name' end, case when w.artist_genre_order is distinct from t.artist_genre_order then 'artist_genre_order' end], lambda x: x is not null)) = 0 then 'unchanged'
                else 'update' end as change,
           case when not (t.artist_id is not null) then []::varchar[]
                else list_sort(list_filter([case when w.artist_name is distinct from t.artist_name then 'artist_name' end, case when w.artist_genre_order is distinct from t.artist_genre_order then 'artist_genre_order' end], lambda x: x is not null)) end as changed_columns
    from winners w left join dim_artist_genres t on t.artist_id = w.artist_id and t.artist_genre = w.artist_genre
)
