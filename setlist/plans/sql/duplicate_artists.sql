with names as (
    select artist_id, lower(trim(regexp_replace(artist_name, '[ \t\n\r]+', ' ', 'g'))) as name from dim_artists
),
titles as (
    select distinct track_artist_id as artist_id, lower(trim(regexp_replace(track_name, '[ \t\n\r]+', ' ', 'g'))) as title from dim_track_artists
),
held as (select * from names join titles using (artist_id) where name <> '' and title <> ''),
pairs as (
    select a.artist_id as artist_a, b.artist_id as artist_b, a.name as x, b.name as y, count(*) as shared_titles
    from held a join held b on a.title = b.title and a.artist_id < b.artist_id group by all
)
select artist_a, artist_b, distance, shared_titles
from (
    -- the distance in code points: each gets a byte of its own first, as names use few different ones
    select p.*, cast(levenshtein(
        array_to_string(list_transform(string_split(x, ''), lambda c: chr(cast(33 + list_position(list_distinct(string_split(x || y, '')), c) as integer))), ''),
        array_to_string(list_transform(string_split(y, ''), lambda c: chr(cast(33 + list_position(list_distinct(string_split(x || y, '')), c) as integer))), '')) as integer) as distance
    from pairs p
)
where 5 * distance <= greatest(length(x), length(y))
