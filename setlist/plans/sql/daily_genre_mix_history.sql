-- with: _landed_documents
t as (
    select * from (
        select id as playlist_id, ds, item.track.id as track_id,
               row_number() over (partition by ds, item.track.id order by ds desc, last_landed_at desc, id desc, position desc) as rn
        from good_items where item.track.id is not null)
    where rn = 1
),
b as (
    select distinct ds, item.track.id as track_id, item.track.album.artists[k].id as track_artist_id
    from (select *, unnest(generate_series(1, len(item.track.album.artists))) as k from good_items)
),
g as (
    select distinct ds, artist.id as artist_id, artist.genres[k] as artist_genre
    from (select *, unnest(generate_series(1, len(artist.genres))) as k
          from good_entries where artist.genres is not null and len(artist.genres) > 0)
    where artist.genres[k] is not null
),
rows_ as (
    select t.ds, t.playlist_id, coalesce(g.artist_genre, '(blank)') as track_genre
    from t left join b on b.ds = t.ds and b.track_id = t.track_id
    left join g on g.ds = t.ds and g.artist_id = b.track_artist_id
),
cat as (
    select r.ds, r.playlist_id, coalesce(s.genre_category, '(uncategorized)') as genre_category
    from rows_ r left join genre_categories s on s.playlist_id = r.playlist_id and s.track_genre = r.track_genre
),
per as (select ds, playlist_id, genre_category, count(*) as c from cat group by all),
tot as (select ds, playlist_id, count(*) as n from cat group by all)
select p.ds, p.playlist_id, p.genre_category, cast(p.c as bigint) as genre_category_count, cast(t.n as bigint) as total_genres_count,
       cast(((2000 * p.c + t.n) // (2 * t.n)) / 1000.0 as decimal(4,3)) as genre_category_pct
from per p join tot t on p.ds = t.ds and p.playlist_id is not distinct from t.playlist_id
