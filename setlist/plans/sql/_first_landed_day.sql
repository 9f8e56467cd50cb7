run_day as (
    select min(ds) as d from (select ds from playlist_pages union all select ds from artist_batches)
),
playlist_pages as (select * from playlist_pages where ds = (select d from run_day)),
artist_batches as (select * from artist_batches where ds = (select d from run_day))
